"""Report tables: baseline characteristics and stacked comparison tables.

These return rows, ready for any document or dashboard; rendering is left
to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortspark.operators import stats as S

OVERALL = "Overall"


def split_columns(df: DataFrame, ident: str, strata: str | None) -> tuple[list[str], list[str]]:
    """Numeric and categorical columns of an analysis table, leaving out the
    id and strata columns; non-numeric columns are categorical."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in (ident, strata):
            continue
        (numeric if isinstance(f.dataType, NumericType) else categorical).append(f.name)
    return numeric, categorical


def table_one(df: DataFrame, strata: str | None = None, ident: str = "pie_id") -> DataFrame:
    """Baseline characteristics, overall or by strata, for every column but
    the id and strata.

    Numeric columns get n, mean, sd, median and quartiles with the ANOVA
    (``p_value``) and Kruskal-Wallis (``p_nonnormal``) p-values; other columns
    get counts and percents per level with the chi-square p-value. Returns
    ``variable, kind, level, group, n, mean, sd, median, p25, p75, count,
    percent, p_value, p_nonnormal``.
    """
    numeric, categorical = split_columns(df, ident, strata)
    if strata is None:
        data = df.withColumn("_strata", F.lit(OVERALL))
        group_col = "_strata"
    else:
        data, group_col = df, strata
    t = S.tally(data, numeric, categorical, group_col)
    parts = []
    if numeric:
        d = S.numeric_detail(t)
        parts.append(d.select(
            "variable", F.lit("numeric").alias("kind"), F.lit(None).cast("string").alias("level"), "group",
            "n", "mean", "sd", "median", "p25", "p75", F.lit(None).cast("long").alias("count"),
            F.lit(None).cast("double").alias("percent"),
            F.col("p_normal").alias("p_value"), "p_nonnormal"))
    if categorical:
        c = S.crosstab(t)
        p = S.chi_square(t).select("variable", "p_value")
        n = c.groupBy("variable", "group").agg(F.sum("count").alias("n"))
        parts.append(c.join(n, ["variable", "group"], "left").join(p, "variable", "left").select(
            "variable", F.lit("categorical").alias("kind"), "level", "group", "n",
            *[F.lit(None).cast("double").alias(x) for x in ["mean", "sd", "median", "p25", "p75"]],
            "count", "percent", "p_value", F.lit(None).cast("double").alias("p_nonnormal")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if strata is None:
        out = out.withColumns({"p_value": F.lit(None).cast("double"),
                               "p_nonnormal": F.lit(None).cast("double")})
    return out


def _fmt(x, digits: int = 2):
    return F.format_number(x, digits)


def summary_table(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                  group_col: str = "group", cram: bool | Sequence[str] = False) -> DataFrame:
    """Stacked report rows for a comparison of groups.

    Blocks, in order: ``n`` (subjects per group), ``n (%)`` per categorical
    level (two-level variables show only their second level unless ``cram``
    is true or names them) with the chi-square p-value, ``mean (sd)`` with the
    ANOVA p-value, and ``median [IQR]`` with the Kruskal-Wallis p-value, so
    each numeric variable appears twice. Returns ``block, position, variable,
    level, group, cell, p_value``.
    """
    return _report_rows(df, numeric, categorical, group_col, cram, None)


def summary_table_by(df: DataFrame, split_col: str, numeric: Sequence[str], categorical: Sequence[str],
                     group_col: str = "group", cram: bool | Sequence[str] = False) -> DataFrame:
    """:func:`summary_table` for each value of ``split_col``, all in one pass with
    the split as a grouping key. Returns the :func:`summary_table` columns plus
    ``split``; rows without a split are left out."""
    return _report_rows(df, numeric, categorical, group_col, cram, split_col)


def _report_rows(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], group_col: str,
                 cram: bool | Sequence[str], by: str | None) -> DataFrame:
    parts = []
    name = F.col("variable.variable") if by else F.col("variable")
    split = [F.col("variable.split").alias("split")] if by else []
    t = S.tally(df, numeric, categorical, group_col, by)
    # every subject has a row, with or without a value, for any one variable
    sizes = t.counts.filter(name == [*numeric, *categorical][0]).groupBy("group", *split).agg(F.sum("count").alias("_n"))
    parts.append(sizes.select(F.lit("n").alias("block"), F.lit(0).alias("position"),
                              F.lit("n").alias("variable"), F.lit(None).cast("string").alias("level"),
                              "group", F.col("_n").cast("string").alias("cell"),
                              F.lit(None).cast("double").alias("p_value"), *(["split"] if by else [])))
    if categorical:
        ct = S.crosstab(t)
        p = S.chi_square(t).select("variable", "p_value")
        lv = ct.groupBy("variable").agg(F.count_distinct("level").alias("_nl"),
                                        F.max("level").alias("_second"))
        crammed = (F.lit(True) if cram is True else
                   name.isin(list(cram)) if cram else F.lit(False))
        ct = ct.join(lv, "variable").filter((F.col("_nl") != 2) | crammed | (F.col("level") == F.col("_second")))
        pos = {v: i + 1 for i, v in enumerate(categorical)}
        posc = F.create_map(*[x for k, v in pos.items() for x in (F.lit(k), F.lit(v))])
        parts.append(ct.join(p, "variable", "left").select(
            F.lit("n (%)").alias("block"), posc[name].alias("position"), name.alias("variable"), "level", "group",
            F.concat(F.col("count").cast("string"), F.lit(" ("), _fmt(F.col("percent"), 1), F.lit(")")).alias("cell"),
            "p_value", *split))
    if numeric:
        d = S.numeric_detail(t)
        base = len(categorical) + 1
        pos = {v: base + i for i, v in enumerate(numeric)}
        posc = F.create_map(*[x for k, v in pos.items() for x in (F.lit(k), F.lit(v))])
        parts.append(d.select(
            F.lit("mean (sd)").alias("block"), posc[name].alias("position"), name.alias("variable"),
            F.lit(None).cast("string").alias("level"), "group",
            F.concat(_fmt(F.col("mean")), F.lit(" ("), _fmt(F.col("sd")), F.lit(")")).alias("cell"),
            F.col("p_normal").alias("p_value"), *split))
        parts.append(d.select(
            F.lit("median [IQR]").alias("block"), (posc[name] + len(numeric)).alias("position"),
            name.alias("variable"), F.lit(None).cast("string").alias("level"), "group",
            F.concat(_fmt(F.col("median")), F.lit(" ["), _fmt(F.col("p25")), F.lit(", "), _fmt(F.col("p75")),
                     F.lit("]")).alias("cell"),
            F.col("p_nonnormal").alias("p_value"), *split))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
