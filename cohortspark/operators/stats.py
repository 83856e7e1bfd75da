"""Group comparisons on an analysis table (one row per subject, a group
column, numeric and categorical variables).

Subjects are read once and reduced to a table of counts per variable, group and
value (:func:`tally`), from which moments, ranks, cells and all tests follow;
test statistics and p-values are columns of that small result. Operators take
subjects or such a table, so a report makes one and hands it to each. Subject rows
never reach the driver. Tests are two-sided; rows without a group are left out;
NULL values are dropped per variable; a test that cannot run returns NULLs with a
``status`` saying why (else ``ok``). Operators that take ``by`` do all this for
each value of that column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortspark.functions import distributions as D
from cohortspark.operators.series import join_on_keys
from cohortspark.session import materialize

OK = "ok"


# ----------------------------------------------------------------- shapes

@dataclass
class Tally:
    """How often each value occurs: ``counts`` has ``variable, is_number, group,
    value, level, count``, where numbers have a ``value`` and categories a
    ``level``; both are NULL for missing values.

    With a split column, each of its values has variables of its own:
    ``variable`` is then a struct of ``split`` and ``variable``, and every
    statistic keyed on it is computed per split.
    """

    counts: DataFrame
    numeric: list[str]
    categorical: list[str]
    is_split: bool

    def numbers(self) -> DataFrame:
        return self.counts.filter("is_number").drop("is_number", "level")

    def levels(self) -> DataFrame:
        return self.counts.filter("NOT is_number").drop("is_number", "value")

    def variables(self, numeric: bool) -> DataFrame:
        """A row per variable, also for those without values."""
        if self.is_split:
            return (self.numbers() if numeric else self.levels()).select("variable").distinct()
        names = self.numeric if numeric else self.categorical
        return self.counts.sparkSession.createDataFrame([(v,) for v in names], "variable string")

    def two_groups(self) -> tuple[str, str] | None:
        """The labels in order if there are exactly two."""
        rows = self.counts.select("group").distinct().limit(3).collect()
        return tuple(sorted(r.group for r in rows)) if len(rows) == 2 else None


def tally(df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = (), group_col: str = "group",
          by: str | None = None) -> Tally:
    """Count the values of all variables in one pass over the subjects; the
    counts are written to the shared folder."""
    def entry(name: str, is_number: bool) -> Column:
        value = F.col(name).cast("double") if is_number else F.lit(None).cast("double")
        level = F.lit(None).cast("string") if is_number else F.col(name).cast("string")
        return F.struct(F.lit(name).alias("variable"), F.lit(is_number).alias("is_number"), value.alias("value"), level.alias("level"))

    entries = [entry(v, True) for v in numeric] + [entry(v, False) for v in categorical]
    ids = {"group": F.col(group_col).cast("string")} | ({"_split": F.col(by).cast("string")} if by else {})
    rows = df.select(*[c.alias(n) for n, c in ids.items()], F.explode(F.array(*entries)).alias("_e")).dropna(subset=list(ids))
    rows = rows.select(*ids, "_e.*")
    if by:
        rows = rows.withColumn("variable", F.struct(F.col("_split").alias("split"), "variable"))
    counts = rows.groupBy("variable", "is_number", "group", "value", "level").count()
    return Tally(materialize(counts, "value_counts"), list(numeric), list(categorical), by is not None)


def _numbers_of(data: DataFrame | Tally, variables: Sequence[str], group_col: str, by: str | None = None) -> Tally:
    return data if isinstance(data, Tally) else tally(data, variables, (), group_col, by)


def _levels_of(data: DataFrame | Tally, variables: Sequence[str], group_col: str, by: str | None = None) -> Tally:
    return data if isinstance(data, Tally) else tally(data, (), variables, group_col, by)


def poly(coefs: Sequence[float], x: Column) -> Column:
    """``c0 + c1 x + c2 x^2 + ...`` as a column."""
    out = F.lit(0.0)
    for c in reversed(coefs):
        out = out * x + F.lit(c)
    return out


# ----------------------------------------------------------- descriptives

def running_counts(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add ``_cum``, the running sum of ``count_col`` over a key's values, to rows
    of one count per (key, value).

    The rows are range-partitioned by key and value, so a key of any size spreads
    over as many tasks as it needs; each task's sums start from the totals of the
    key's earlier ranges. The ranges are written once, so both steps see the same.
    """
    keys = list(keys)
    ranged = materialize(counts.repartitionByRange(*keys, "value").withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys, "_range").agg(F.sum(count_col).alias("_total"))
              .select(*keys, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*keys, "_range").orderBy("value")
    summed = ranged.withColumn("_part", F.sum(count_col).over(within))
    return (join_on_keys(summed, starts, [*keys, "_range"], "inner")
            .withColumn("_cum", F.col("_start") + F.col("_part")).drop("_start", "_part", "_range"))


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per key, interpolating linearly between
    order statistics at ``(n - 1) p`` (R's type 7).

    Values are reduced to counts per distinct value, which are then ranked by
    :func:`running_counts`. NULL keys form their own group. Returns the keys and
    one column per name in ``probs``.
    """
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("count"))
    return quantiles_of_counts(counts, keys, probs)


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """:func:`exact_quantiles` from rows of one ``count`` per key and value."""
    keys = list(keys)
    counts = counts.filter(F.col("value").isNotNull()).select(*keys, "value", F.col("count").alias("_c"))
    ranked = running_counts(counts, keys, "_c")
    c = join_on_keys(ranked, ranked.groupBy(*keys).agg(F.max("_cum").alias("_n")), keys, "inner")
    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * p + 1
        for tag, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            holds = (F.col("_cum") - F.col("_c") < pos) & (pos <= F.col("_cum"))
            aggs.append(F.max(F.when(holds, F.col("value"))).alias(f"_{name}_{tag}"))
    out = c.groupBy(*keys).agg(F.first("_n").alias("_n"), *aggs)
    cols = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * p + 1
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return out.select(*keys, *cols)


def numeric_summary(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group") -> DataFrame:
    """Per (variable, group): ``n`` (rows of the group), ``valid_n``, mean,
    sample sd, min, quartiles (linear interpolation between order statistics),
    max and ``perc_zero`` (percent of valid values equal to 0).

    Quartiles are exact and computed from distributed ranks
    (:func:`quantiles_of_counts`).
    """
    t = _numbers_of(df, variables, group_col)
    zero = F.sum(F.when(F.col("value") == 0, F.col("count")).otherwise(0))
    base = _sizes(t.numbers(), "value").join(
        t.numbers().groupBy("variable", "group").agg(F.min("value").alias("min"), F.max("value").alias("max"), zero.alias("_zero")),
        ["variable", "group"])
    moments = group_moments(t).select("variable", "group", "mean", F.sqrt("var").alias("sd"))
    q = quantiles_of_counts(t.numbers(), ["variable", "group"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = base.join(moments, ["variable", "group"], "left").join(q, ["variable", "group"], "left")
    return out.select("variable", "group", F.col("rows").alias("n"), "valid_n", "mean", "sd", "min", "q1", "median", "q3", "max",
                      F.try_divide(F.col("_zero") * 100.0, F.col("valid_n")).alias("perc_zero"))


def _sizes(counts: DataFrame, of: str) -> DataFrame:
    """``rows`` and ``valid_n`` (those with a value) per variable and group."""
    return counts.groupBy("variable", "group").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col(of).isNotNull(), F.col("count")).otherwise(0)).alias("valid_n"))


def crosstab(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group",
             by: str | None = None) -> DataFrame:
    """Level-by-group counts with the percent of the group's non-NULL values.

    Every level seen in a variable meets every group seen, so empty cells are
    0; NULL levels are left out. Returns ``variable, level, group, count,
    percent``.
    """
    counts = _levels_of(df, variables, group_col, by).levels()
    seen = _sizes(counts, "level").select("variable", "group", F.col("valid_n").alias("_total"))
    cells = counts.filter(F.col("level").isNotNull())
    levels = cells.select("variable", "level").distinct()
    grid = levels.join(seen, "variable")
    out = (grid.join(cells, ["variable", "level", "group"], "left")
               .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))
    return out.select("variable", "level", "group", "count",
                      F.try_divide(F.col("count") * 100.0, F.col("_total")).alias("percent"))


# ------------------------------------------------------------ chi-square

def _chi_square_from_cells(cells: DataFrame) -> DataFrame:
    """Pearson chi-square per variable from ``variable, level, group, count``."""
    by_var = Window.partitionBy("variable")
    x = cells.withColumns({
        "_rt": F.sum("count").over(Window.partitionBy("variable", "level")),
        "_ct": F.sum("count").over(Window.partitionBy("variable", "group")),
        "_n": F.sum("count").over(by_var),
        "_nl": F.size(F.collect_set("level").over(by_var)),
        "_ng": F.size(F.collect_set("group").over(by_var)),
    })
    e = F.col("_rt") * F.col("_ct") / F.col("_n")
    dev = F.abs(F.col("count") - e)
    yates = (F.col("_nl") == 2) & (F.col("_ng") == 2)
    c = F.when(yates, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
    x = x.withColumn("_term", F.try_divide(F.pow(dev - c, 2), e))
    agg = x.groupBy("variable").agg(
        F.sum("_term").alias("_stat"), F.first("_nl").alias("_nl"), F.first("_ng").alias("_ng"))
    status = (F.when(F.col("_nl") < 2, F.lit("fewer than two levels"))
               .when(F.col("_ng") < 2, F.lit("fewer than two groups"))
               .otherwise(F.lit(OK)))
    runs = status == OK
    df_ = ((F.col("_nl") - 1) * (F.col("_ng") - 1)).cast("int")
    return agg.select(
        "variable",
        F.when(runs, F.col("_stat")).alias("statistic"),
        F.when(runs, df_).alias("df"),
        F.when(runs, D.chi2_upper(F.col("_stat"), df_)).alias("p_value"),
        status.alias("status"))


def chi_square(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group",
               by: str | None = None) -> DataFrame:
    """Pearson test of independence of each categorical variable and the group.

    ``statistic`` sums ``(|O - E| - c)^2 / E`` over all cells, with the Yates
    correction ``c = min(0.5, |O - E|)`` for a 2x2 table, else 0. Returns
    ``variable, statistic, df, p_value, status``.
    """
    t = _levels_of(df, variables, group_col, by)
    out = _chi_square_from_cells(crosstab(t).select("variable", "level", "group", "count"))
    return (t.variables(numeric=False).join(out, "variable", "left")
            .withColumn("status", F.coalesce(F.col("status"), F.lit("no values"))))


# ------------------------------------------------------------ moments

def group_moments(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group",
                  by: str | None = None) -> DataFrame:
    """Per (variable, group) over non-NULL values: n, mean, sample variance,
    population variance, skewness and kurtosis."""
    keys = ["variable", "group"]
    counts = _numbers_of(df, variables, group_col, by).numbers().filter(F.col("value").isNotNull())
    means = counts.groupBy(*keys).agg(F.sum("count").alias("n"),
                                      (F.sum(F.col("count") * F.col("value")) / F.sum("count")).alias("mean"))
    off = F.col("value") - F.col("mean")
    sums = counts.join(means, keys).groupBy(*keys, "n", "mean").agg(
        *(F.sum(F.col("count") * F.pow(off, F.lit(k))).alias(f"_m{k}") for k in (2, 3, 4)))
    n, m2 = F.col("n").cast("double"), F.col("_m2")
    return sums.select(*keys, "n", "mean", F.try_divide(m2, n - 1).alias("var"), (m2 / n).alias("var_pop"),
                       F.try_divide(F.sqrt(n) * F.col("_m3"), F.pow(m2, F.lit(1.5))).alias("skew_pop"),
                       (F.try_divide(n * F.col("_m4"), m2 * m2) - 3).alias("kurt_pop"))


def _two_groups(df: DataFrame | Tally, variables: Sequence[str], group_col: str) -> tuple[DataFrame, bool]:
    """One row per variable with ``n1, m1, v1, n2, m2, v2`` of the two groups in
    label order, and whether there are exactly two."""
    t = _numbers_of(df, variables, group_col)
    labels = t.two_groups()
    of = lambda i, c: F.max(F.when(F.col("group") == (labels[i] if labels else None), F.col(c)))
    wide = group_moments(t).groupBy("variable").agg(
        *(of(i, c).alias(f"{name}{i + 1}") for i in (0, 1) for c, name in (("n", "n"), ("mean", "m"), ("var", "v"))))
    return t.variables(numeric=True).join(wide, "variable", "left").fillna(0, subset=["n1", "n2"]), labels is not None


def variance_test(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group") -> DataFrame:
    """Two-sided F test of the variances of two groups (first over second in
    label order). Returns ``variable, F, df1, df2, p_value, status``."""
    w, comparable = _two_groups(df, variables, group_col)
    status = (F.when(F.lit(not comparable), F.lit("needs exactly two groups"))
               .when((F.col("n1") < 2) | (F.col("n2") < 2), F.lit("fewer than two values in a group"))
               .when((F.col("v1") == 0) | (F.col("v2") == 0), F.lit("zero variance"))
               .otherwise(F.lit(OK)))
    runs = status == OK
    f = F.col("v1") / F.col("v2")
    d1, d2 = F.col("n1") - 1, F.col("n2") - 1
    p = F.least(F.lit(1.0), 2 * F.least(D.f_lower(f, d1, d2), D.f_upper(f, d1, d2)))
    return w.select("variable", F.when(runs, f).alias("F"), d1.cast("long").alias("df1"),
                    d2.cast("long").alias("df2"), F.when(runs, p).alias("p_value"), status.alias("status"))


def t_test(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group") -> DataFrame:
    """Welch and pooled two-sample t tests between two groups.

    Returns ``variable, method ('welch' or 'pooled'), t, df, p_value, status``.
    """
    w, comparable = _two_groups(df, variables, group_col)
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ["n1", "n2", "m1", "m2", "v1", "v2"])
    base = (F.when(F.lit(not comparable), F.lit("needs exactly two groups"))
             .when((n1 < 2) | (n2 < 2), F.lit("fewer than two values in a group")))
    se2_w = v1 / n1 + v2 / n2
    df_w = F.try_divide(se2_w * se2_w, F.pow(v1 / n1, 2) / (n1 - 1) + F.pow(v2 / n2, 2) / (n2 - 1))
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
    se2_p = sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)
    rows = []
    for method, se2, dof in [("welch", se2_w, df_w), ("pooled", se2_p, (n1 + n2 - 2).cast("double"))]:
        status = base.when(se2 == 0, F.lit("zero variance")).otherwise(F.lit(OK))
        t = F.try_divide(m1 - m2, F.sqrt(se2))
        runs = status == OK
        rows.append(w.select("variable", F.lit(method).alias("method"),
                             F.when(runs, t).alias("t"), F.when(runs, dof).alias("df"),
                             F.when(runs, D.t_two_sided(t, dof)).alias("p_value"),
                             status.alias("status")))
    return rows[0].unionByName(rows[1])


def anova(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group",
          by: str | None = None) -> DataFrame:
    """One-way analysis of variance with equal variances across all groups.

    Returns ``variable, F, df_between, df_within, p_value, status``.
    """
    t = _numbers_of(df, variables, group_col, by)
    mom = group_moments(t)
    tot = mom.groupBy("variable").agg(
        F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_gm"))
    x = mom.join(tot, "variable")
    agg = x.groupBy("variable").agg(
        F.first("_N").alias("_N"), F.first("_k").alias("_k"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_gm"), 2)).alias("_ssb"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("_ssw"))
    out = t.variables(numeric=True).join(agg, "variable", "left")
    k, n = F.col("_k"), F.col("_N")
    status = (F.when(F.coalesce(k, F.lit(0)) < 2, F.lit("fewer than two groups"))
               .when(n - k < 1, F.lit("no within-group degrees of freedom"))
               .when(F.col("_ssw") == 0, F.lit("no within-group variance"))
               .otherwise(F.lit(OK)))
    runs = status == OK
    f = (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (n - k))
    return out.select("variable", F.when(runs, f).alias("F"),
                      F.when(runs, k - 1).cast("long").alias("df_between"),
                      F.when(runs, n - k).cast("long").alias("df_within"),
                      F.when(runs, D.f_upper(f, k - 1, n - k)).alias("p_value"),
                      status.alias("status"))


# --------------------------------------------------------------- ranks

def midranks(counts: DataFrame) -> DataFrame:
    """Joint midranks per variable from rows of ``variable, value, count``.

    The running count of the distinct values (:func:`running_counts`) gives the
    ranks. Returns ``variable, value, ties, rank``.
    """
    ties = counts.filter(F.col("value").isNotNull()).groupBy("variable", "value").agg(F.sum("count").alias("ties"))
    return running_counts(ties, ["variable"], "ties").select(
        "variable", "value", "ties", (F.col("_cum") - (F.col("ties") - 1) / 2.0).alias("rank"))


def _rank_sums(t: Tally) -> tuple[DataFrame, DataFrame]:
    """Per (variable, group) rank sums and counts, and per variable N and tie term."""
    ranks = midranks(t.numbers())
    per_group = (t.numbers().join(ranks, ["variable", "value"]).groupBy("variable", "group")
                 .agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("rank")).alias("rank_sum")))
    per_var = ranks.groupBy("variable").agg(
        F.sum("ties").alias("N"),
        F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("tie_term"),
        F.max("ties").alias("max_tie"))
    return per_group, per_var


#: Both groups must have fewer values than this for the exact rank-sum p-value.
EXACT_LIMIT = 50


def _wilcox_cdf(n1: int, n2: int, q: float, upper: bool) -> float:
    """P(U <= q) (or P(U >= q) when ``upper``) under the exact null distribution
    of the Mann-Whitney U for group sizes n1, n2 without ties."""
    total = n1 + n2
    dp = np.zeros((n1 + 1, n1 * total + 1))
    dp[0, 0] = 1.0
    for item in range(1, total + 1):
        dp[1:, item:] += dp[:-1, :-item].copy()
    counts = dp[n1, :]
    u = np.arange(counts.size) - n1 * (n1 + 1) // 2
    probs = counts / counts.sum()
    mask = (u >= q) if upper else (u <= q)
    return float(probs[mask & (u >= 0)].sum())


@F.pandas_udf(DoubleType())
def wilcox_exact_p(n1: pd.Series, n2: pd.Series, w: pd.Series) -> pd.Series:
    """Two-sided exact p-value of the rank-sum W (one call per test row)."""
    out = []
    for a, b, stat in zip(n1, n2, w):
        if pd.isna(a) or pd.isna(b) or pd.isna(stat):
            out.append(None)
            continue
        a, b = int(a), int(b)
        if a >= EXACT_LIMIT or b >= EXACT_LIMIT or a < 1 or b < 1:
            out.append(None)
            continue
        if stat > a * b / 2:
            p = _wilcox_cdf(a, b, stat, upper=True)
        else:
            p = _wilcox_cdf(a, b, stat, upper=False)
        out.append(min(2 * p, 1.0))
    return pd.Series(out, dtype="float64")


def rank_sum(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group") -> DataFrame:
    """Wilcoxon-Mann-Whitney test between two groups.

    ``W = R1 - n1(n1 + 1)/2`` with R1 the midrank sum of the first group. The
    p-value is exact when both groups have under 50 values and there are no
    ties, else the normal approximation with tie-corrected variance and a 0.5
    continuity correction. Returns ``variable, W, p_value, status``.
    """
    t = _numbers_of(df, variables, group_col)
    labels, vars_ = t.two_groups(), t.variables(numeric=True)
    if not labels:
        return vars_.select("variable", F.lit(None).cast("double").alias("W"),
                            F.lit(None).cast("double").alias("p_value"),
                            F.lit("needs exactly two groups").alias("status"))
    g1, g2 = labels
    per_group, per_var = _rank_sums(t)
    wide = per_group.groupBy("variable").agg(
        F.max(F.when(F.col("group") == g1, F.col("n"))).alias("n1"),
        F.max(F.when(F.col("group") == g2, F.col("n"))).alias("n2"),
        F.max(F.when(F.col("group") == g1, F.col("rank_sum"))).alias("r1"))
    x = vars_.join(wide, "variable", "left").join(per_var, "variable", "left")
    n1, n2 = F.coalesce(F.col("n1"), F.lit(0)), F.coalesce(F.col("n2"), F.lit(0))
    w = F.col("r1") - n1 * (n1 + 1) / 2
    z0 = w - n1 * n2 / 2.0
    n = F.col("N")
    sigma = F.sqrt((n1 * n2 / 12.0) * ((n + 1) - F.col("tie_term") / (n * (n - 1))))
    z = F.try_divide(z0 - F.signum(z0) * 0.5, sigma)
    approx = 2 * F.least(D.normal_upper(z), 1 - D.normal_upper(z))
    exact = (n1 < EXACT_LIMIT) & (n2 < EXACT_LIMIT) & (F.col("max_tie") <= 1)
    status = (F.when((n1 < 1) | (n2 < 1), F.lit("a group has no values"))
               .when(~exact & (sigma == 0), F.lit("all values equal"))
               .otherwise(F.lit(OK)))
    x = x.withColumns({"_w": w, "_status": status, "_exact": exact, "_approx": approx})
    x = x.withColumn("_p", F.when(F.col("_status") != OK, F.lit(None).cast("double"))
                           .when(F.col("_exact"), wilcox_exact_p(n1, n2, F.col("_w")))
                           .otherwise(F.least(F.lit(1.0), F.col("_approx"))))
    return x.select("variable", F.when(F.col("_status") == OK, F.col("_w")).alias("W"),
                    F.col("_p").alias("p_value"), F.col("_status").alias("status"))


def kruskal_wallis(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group",
                   by: str | None = None) -> DataFrame:
    """Kruskal-Wallis test across all groups, corrected for ties.

    Returns ``variable, H, df, p_value, status``.
    """
    t = _numbers_of(df, variables, group_col, by)
    per_group, per_var = _rank_sums(t)
    agg = per_group.groupBy("variable").agg(
        F.sum(F.pow(F.col("rank_sum"), 2) / F.col("n")).alias("_s"), F.count(F.lit(1)).alias("_k"))
    x = t.variables(numeric=True).join(agg, "variable", "left").join(per_var, "variable", "left")
    n, k = F.col("N").cast("double"), F.col("_k")
    h = (12.0 / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)) / (1 - F.col("tie_term") / (n * n * n - n))
    status = (F.when(F.coalesce(k, F.lit(0)) < 2, F.lit("fewer than two groups"))
               .when(F.col("tie_term") == n * n * n - n, F.lit("all values equal"))
               .otherwise(F.lit(OK)))
    runs = status == OK
    return x.select("variable", F.when(runs, h).alias("H"), F.when(runs, k - 1).cast("long").alias("df"),
                    F.when(runs, D.chi2_upper(h, k - 1)).alias("p_value"), status.alias("status"))


# --------------------------------------------------------- Shapiro-Wilk

_SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
_SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SW_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
_SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_C6 = [-0.4803, -0.082676, 0.0030302]
_SW_G = [-2.273, 0.459]
SW_MAX_N = 5000


def normality(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str | None = "group") -> DataFrame:
    """Shapiro-Wilk W and p-value per numeric variable, groups pooled.

    Follows Royston's approximation (1995, AS R94). The test needs 3 to 5,000
    values that are not all equal; only variables that qualify are ranked, so
    no task sees more than 5,000 values. Returns ``variable, n, W, p_value,
    status``.
    """
    if group_col is None:
        df = df.withColumn("_all", F.lit("all"))
        group_col = "_all"
    t = _numbers_of(df, variables, group_col)
    vals = t.numbers().filter(F.col("value").isNotNull()).select("variable", "value", "count")
    stats = vals.groupBy("variable").agg(
        F.sum("count").alias("n"), F.min("value").alias("_min"), F.max("value").alias("_max"),
        (F.sum(F.col("count") * F.col("value")) / F.sum("count")).alias("_mean"))
    status = (F.when(F.coalesce(F.col("n"), F.lit(0)) < 3, F.lit("fewer than 3 values"))
               .when(F.col("n") > SW_MAX_N, F.lit(f"more than {SW_MAX_N} values"))
               .when(F.col("_max") == F.col("_min"), F.lit("all values equal"))
               .otherwise(F.lit(OK)))
    stats = t.variables(numeric=True).join(stats, "variable", "left").withColumn("status", status)
    ok = stats.filter(F.col("status") == OK).select("variable", "n", "_mean")
    r = vals.join(ok, "variable").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    r = r.withColumn("i", F.row_number().over(Window.partitionBy("variable").orderBy("value")))
    n = F.col("n").cast("double")
    r = r.withColumn("m", D.normal_quantile((F.col("i") - 0.375) / (n + 0.25)))
    per = r.groupBy("variable").agg(
        F.first("n").alias("n"),
        F.sum(F.col("m") * F.col("m")).alias("summ2"),
        F.max(F.when(F.col("i") == 1, F.col("m"))).alias("m1"),
        F.max(F.when(F.col("i") == 2, F.col("m"))).alias("m2"),
        F.sum(F.pow(F.col("value") - F.col("_mean"), 2)).alias("ssx"))
    nn = F.col("n").cast("double")
    rsn = 1 / F.sqrt(nn)
    ssumm2 = F.sqrt(F.col("summ2"))
    a1 = poly(_SW_C1, rsn) - F.col("m1") / ssumm2
    a2 = -F.col("m2") / ssumm2 + poly(_SW_C2, rsn)
    fac = F.when(F.col("n") > 5, F.sqrt((F.col("summ2") - 2 * F.pow("m1", 2) - 2 * F.pow("m2", 2))
                                        / (1 - 2 * F.pow(a1, 2) - 2 * F.pow(a2, 2)))) \
           .otherwise(F.sqrt((F.col("summ2") - 2 * F.pow("m1", 2)) / (1 - 2 * F.pow(a1, 2))))
    per = per.withColumns({"a1": a1, "a2": a2, "fac": fac})
    r = r.join(per.select("variable", "a1", "a2", "fac", "ssx"), "variable")
    j = F.least(F.col("i"), F.col("n") + 1 - F.col("i"))
    sign = F.when(F.col("i") < F.col("n") + 1 - F.col("i"), -1.0) \
            .when(F.col("i") > F.col("n") + 1 - F.col("i"), 1.0).otherwise(0.0)
    coef = (F.when(F.col("n") == 3, sign * math.sqrt(0.5))
             .when(j == 1, sign * F.col("a1"))
             .when((j == 2) & (F.col("n") > 5), sign * F.col("a2"))
             .otherwise(F.col("m") / F.col("fac")))
    wstat = r.groupBy("variable").agg(
        (F.pow(F.sum(coef * F.col("value")), 2) / F.first("ssx")).alias("_w"))
    wv = F.least(F.col("_w"), F.lit(1.0))
    y = F.log(1 - wv)
    gamma = poly(_SW_G, nn)
    small_y = -F.log(gamma - y)
    small_p = F.when(y >= gamma, F.lit(1e-99)).otherwise(
        D.normal_upper((small_y - poly(_SW_C3, nn)) / F.exp(poly(_SW_C4, nn))))
    lx = F.log(nn)
    large_p = D.normal_upper((y - poly(_SW_C5, lx)) / F.exp(poly(_SW_C6, lx)))
    three_p = F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt(wv)) - math.pi / 3))
    p = F.when(F.col("n") == 3, three_p).when(F.col("n") <= 11, small_p).otherwise(large_p)
    out = stats.join(wstat, "variable", "left")
    return out.select("variable", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.when(F.col("status") == OK, wv).alias("W"),
                      F.when(F.col("status") == OK, p).alias("p_value"), "status")


# ------------------------------------------------------------ composites

#: Tests of a numeric variable between two groups that a caller can name.
NUMERIC_TESTS = ("rank_sum", "pooled_t", "welch_t")


def compare_groups(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   group_col: str = "group", alpha: float = 0.05, tests: Mapping[str, str] | None = None) -> DataFrame:
    """Compare two groups on every variable, choosing each numeric test.

    ``tests`` names the test of numeric variables, one of ``NUMERIC_TESTS``. A
    variable it does not name gets the rank-sum test if its normality p-value is
    below ``alpha`` or normality cannot be tested; otherwise the pooled t test if
    the variance test p-value is at least ``alpha``, else Welch's. Categorical
    variables get the chi-square test. Returns ``variable, kind, test, statistic,
    p_value, status``.
    """
    tests = dict(tests or {})
    for variable, name in tests.items():
        if name not in NUMERIC_TESTS:
            raise ValueError(f"unknown test {name!r}; use one of {', '.join(NUMERIC_TESTS)}")
        if variable not in numeric:
            raise ValueError(f"a test is named for {variable!r}, which is no numeric variable")
    t = tally(df, numeric, categorical, group_col)
    parts = []
    if numeric:
        chosen = (F.when((F.col("_sn") != OK) | (F.col("_pn") < alpha), "rank_sum").when(F.col("_pv") >= alpha, "pooled_t")
                  .otherwise("welch_t"))
        for variable, name in tests.items():
            chosen = F.when(F.col("variable") == variable, name).otherwise(chosen)
        choice = (normality(t).select("variable", F.col("p_value").alias("_pn"), F.col("status").alias("_sn"))
                  .join(variance_test(t).select("variable", F.col("p_value").alias("_pv")), "variable")
                  .select("variable", chosen.alias("test")))
        results = rank_sum(t).select("variable", F.lit("rank_sum").alias("test"), F.col("W").alias("statistic"), "p_value", "status").unionByName(
            t_test(t).select("variable", F.concat("method", F.lit("_t")).alias("test"), F.col("t").alias("statistic"), "p_value", "status"))
        parts.append(choice.join(results, ["variable", "test"]).select(
            "variable", F.lit("numeric").alias("kind"), "test", "statistic", "p_value", "status"))
    if categorical:
        parts.append(chi_square(t).select("variable", F.lit("categorical").alias("kind"), F.lit("chi_square").alias("test"),
                                          "statistic", "p_value", "status"))
    return reduce(DataFrame.unionByName, parts)


def numeric_detail(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group",
                   by: str | None = None) -> DataFrame:
    """Per (variable, group): missingness, moments, quantiles, sample skewness
    and kurtosis; repeated per variable: the ANOVA and Kruskal-Wallis p-values
    and the standardised mean difference averaged over pairs of groups."""
    t = _numbers_of(df, variables, group_col, by)
    keys = ["variable", "group"]
    n = F.col("valid_n").cast("double")
    spread = F.col("var_pop") > 0
    skew = F.when((n > 2) & spread, F.sqrt(n * (n - 1)) / (n - 2) * F.col("skew_pop"))
    kurt = F.when((n > 3) & spread, ((n + 1) * F.col("kurt_pop") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    missing = F.col("rows") - F.col("valid_n")
    base = (_sizes(t.numbers(), "value").join(group_moments(t).drop("n"), keys, "left")
            .join(t.numbers().groupBy(*keys).agg(F.min("value").alias("min"), F.max("value").alias("max")), keys)
            .select(*keys, F.col("valid_n").alias("n"), missing.alias("miss"), F.try_divide(missing * 100.0, F.col("rows")).alias("p_miss"),
                    "mean", F.sqrt("var").alias("sd"), "min", "max", skew.alias("skew"), kurt.alias("kurt"), F.col("var").alias("_var")))
    quant = quantiles_of_counts(t.numbers(), keys, {"median": 0.5, "p25": 0.25, "p75": 0.75})
    base = base.join(quant, ["variable", "group"], "left")
    a = base.select("variable", F.col("group").alias("_g1"), F.col("mean").alias("_m1"), F.col("_var").alias("_v1"))
    b = base.select("variable", F.col("group").alias("_g2"), F.col("mean").alias("_m2"), F.col("_var").alias("_v2"))
    pairs = a.join(b, "variable").filter(F.col("_g1") < F.col("_g2"))
    smd = pairs.groupBy("variable").agg(F.avg(
        F.try_divide(F.abs(F.col("_m1") - F.col("_m2")), F.sqrt((F.col("_v1") + F.col("_v2")) / 2))).alias("smd"))
    pn = anova(t).select("variable", F.col("p_value").alias("p_normal"))
    pk = kruskal_wallis(t).select("variable", F.col("p_value").alias("p_nonnormal"))
    out = base.join(pn, "variable", "left").join(pk, "variable", "left").join(smd, "variable", "left")
    return out.select("variable", "group", "n", "miss", "p_miss", "mean", "sd", "median", "p25", "p75",
                      "min", "max", "skew", "kurt", "p_normal", "p_nonnormal", "smd")


def _fisher_2x2(cells: DataFrame) -> DataFrame:
    """Two-sided Fisher exact p-value per variable with a 2x2 table."""
    by = Window.partitionBy("variable")
    x = cells.withColumns({"_nl": F.size(F.collect_set("level").over(by)),
                           "_ng": F.size(F.collect_set("group").over(by)),
                           "_li": F.dense_rank().over(by.orderBy("level")),
                           "_gi": F.dense_rank().over(by.orderBy("group"))})
    x = x.filter((F.col("_nl") == 2) & (F.col("_ng") == 2))
    t = x.groupBy("variable").agg(
        F.sum(F.when((F.col("_li") == 1) & (F.col("_gi") == 1), F.col("count"))).alias("a"),
        F.sum(F.when(F.col("_li") == 1, F.col("count"))).alias("r1"),
        F.sum(F.when(F.col("_gi") == 1, F.col("count"))).alias("c1"),
        F.sum("count").alias("N"))

    def lchoose(nn, kk):
        return D.log_gamma(nn + 1) - D.log_gamma(kk + 1) - D.log_gamma(nn - kk + 1)

    lo = F.greatest(F.lit(0), F.col("c1") - (F.col("N") - F.col("r1")))
    hi = F.least(F.col("r1"), F.col("c1"))
    # Enumerate the possible tables in chunks spread over tasks, so a large
    # cohort's table does not expand inside one task.
    chunk = 100_000
    t = t.withColumns({"_lo": lo, "_hi": hi})
    t = t.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_hi") - F.col("_lo")) / chunk))))
    t = t.repartition("variable", "_chunk")
    start = F.col("_lo") + F.col("_chunk") * chunk
    t = t.withColumn("_x", F.explode(F.sequence(start, F.least(F.col("_hi"), start + chunk - 1))))
    def logp(v: Column) -> Column:
        return (lchoose(F.col("r1"), v) + lchoose(F.col("N") - F.col("r1"), F.col("c1") - v)
                - lchoose(F.col("N"), F.col("c1")))

    t = t.withColumns({"_lp": logp(F.col("_x")), "_lobs": logp(F.col("a"))})
    return t.groupBy("variable").agg(F.least(F.lit(1.0), F.sum(
        F.when(F.col("_lp") <= F.col("_lobs") + 1e-7, F.exp("_lp")))).alias("p_exact"))


def _multinomial_smd(pdf: pd.DataFrame) -> pd.DataFrame:
    """Standardised difference of two groups' level distributions (one variable)."""
    groups = sorted(pdf["group"].unique())
    levels = sorted(pdf["level"].unique())
    value = None
    if len(groups) == 2 and len(levels) >= 2:
        p = []
        for g in groups:
            sub = pdf[pdf["group"] == g].set_index("level")["freq"].reindex(levels).fillna(0)
            tot = sub.sum()
            p.append((sub / tot).to_numpy()[1:] if tot > 0 else None)
        if p[0] is not None and p[1] is not None:
            s = sum(np.diag(q) - np.outer(q, q) for q in p) / 2
            d = p[0] - p[1]
            try:
                if np.linalg.matrix_rank(s) == s.shape[0]:
                    value = float(np.sqrt(d @ np.linalg.solve(s, d)))
            except np.linalg.LinAlgError:
                value = None
    return pd.DataFrame({"variable": [pdf["variable"].iloc[0]], "smd": [value]})


def categorical_detail(df: DataFrame | Tally, variables: Sequence[str] = (), group_col: str = "group") -> DataFrame:
    """Per (variable, level, group): counts, missingness, percent and
    cumulative percent over levels in label order; repeated per variable: the
    chi-square p-value (Yates for 2x2), Fisher's exact p-value for 2x2 tables
    and the multinomial standardised difference of two groups."""
    t = _levels_of(df, variables, group_col)
    miss = _sizes(t.levels(), "level").select(
        "variable", "group", F.col("valid_n").alias("n"), (F.col("rows") - F.col("valid_n")).alias("miss"), F.col("rows").alias("_rows"))
    cells = crosstab(t).select("variable", "level", "group", F.col("count").alias("freq"))
    x = cells.join(miss, ["variable", "group"], "left")
    x = x.withColumns({
        "p_miss": F.try_divide(F.col("miss") * 100.0, F.col("_rows")),
        "percent": F.try_divide(F.col("freq") * 100.0, F.col("n")),
    })
    cum = Window.partitionBy("variable", "group").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("cum_percent", F.sum("percent").over(cum))
    counts = cells.withColumnRenamed("freq", "count")
    pa = _chi_square_from_cells(counts).select("variable", F.col("p_value").alias("p_approx"))
    pe = _fisher_2x2(counts)
    smd = cells.groupBy("variable").applyInPandas(_multinomial_smd, "variable string, smd double")
    out = x.join(pa, "variable", "left").join(pe, "variable", "left").join(smd, "variable", "left")
    return out.select("variable", "level", "group", "n", "miss", "p_miss", "freq", "percent",
                      "cum_percent", "p_approx", "p_exact", "smd")
