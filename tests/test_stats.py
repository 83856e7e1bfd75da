import itertools
import math

import pytest

from cohortspark.operators import stats as S


@pytest.fixture(scope="module")
def two_groups(spark):
    rows = [("A", float(v)) for v in (1, 2, 3, 4)] + [("B", float(v)) for v in (3, 5, 7, 9)]
    rows += [(None, 100.0), ("A", None)]  # no group, and a missing value: both left out
    return spark.createDataFrame(rows, "group string, x double")


def _one(df, **filters):
    rows = [r for r in df.collect() if all(getattr(r, k) == v for k, v in filters.items())]
    assert len(rows) == 1
    return rows[0]


def test_variance_and_t_tests(two_groups):
    f = _one(S.variance_test(two_groups, ["x"]))
    assert f.F == pytest.approx(0.25) and (f.df1, f.df2) == (3, 3) and f.status == "ok"
    pooled = _one(S.t_test(two_groups, ["x"]), method="pooled")
    welch = _one(S.t_test(two_groups, ["x"]), method="welch")
    assert pooled.t == pytest.approx(-2.424871, abs=1e-6) and pooled.df == 6
    assert welch.t == pytest.approx(-2.424871, abs=1e-6) and welch.df == pytest.approx(4.411765, abs=1e-6)
    # two-sided p of t = -2.424871 on 6 df
    assert pooled.p_value == pytest.approx(0.05159, abs=1e-4)


def test_anova_rank_tests_and_smd(two_groups):
    a = _one(S.anova(two_groups, ["x"]))
    assert a.F == pytest.approx(5.88) and (a.df_between, a.df_within) == (1, 6)
    w = _one(S.rank_sum(two_groups, ["x"]))
    assert w.W == pytest.approx(1.5)
    sigma = math.sqrt(16 / 12 * (9 - 6 / 56))
    z = (1.5 - 8 + 0.5) / sigma
    assert w.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-9)
    h = _one(S.kruskal_wallis(two_groups, ["x"]))
    assert h.H == pytest.approx(3.563253, abs=1e-6) and h.df == 1
    d = S.numeric_detail(two_groups, ["x"]).collect()
    assert d and all(r.smd == pytest.approx(1.714643, abs=1e-6) for r in d)


def test_exact_rank_sum_matches_enumeration(spark):
    a, b = [1.0, 4.0, 6.0], [2.0, 3.0, 5.0, 7.0, 8.0]
    df = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b], "group string, x double")
    r = _one(S.rank_sum(df, ["x"]))
    pool = sorted(a + b)
    w_obs = sum(pool.index(v) + 1 for v in a) - 6
    us = [sum(c) - 6 for c in itertools.combinations(range(1, 9), 3)]
    lower = sum(u <= w_obs for u in us) / len(us)
    upper = sum(u >= w_obs for u in us) / len(us)
    p = min(1.0, 2 * (upper if w_obs > 7.5 else lower))
    assert r.W == w_obs and r.p_value == pytest.approx(p)


def test_chi_square_yates(spark):
    rows = [("g1", "x")] * 20 + [("g1", "y")] * 10 + [("g2", "x")] * 10 + [("g2", "y")] * 20
    df = spark.createDataFrame(rows, "group string, v string")
    c = _one(S.chi_square(df, ["v"]))
    assert c.statistic == pytest.approx(5.4) and c.df == 1
    assert c.p_value == pytest.approx(math.erfc(math.sqrt(5.4 / 2)), abs=1e-9)


def test_shapiro_wilk_published_value(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(1, 11)], "group string, x double")
    r = _one(S.normality(df, ["x"]))
    assert r.W == pytest.approx(0.97016, abs=1e-5) and r.p_value == pytest.approx(0.8924, abs=1e-3)
    few = spark.createDataFrame([("g", 1.0), ("g", 2.0)], "group string, x double")
    assert _one(S.normality(few, ["x"])).status == "fewer than 3 values"
    same = spark.createDataFrame([("g", 1.0)] * 5, "group string, x double")
    assert _one(S.normality(same, ["x"])).status == "all values equal"


def test_crosstab_fills_empty_cells(spark):
    rows = [("g1", "a"), ("g1", "a"), ("g1", None), ("g2", "b")]
    df = spark.createDataFrame(rows, "group string, v string")
    got = sorted((r.level, r.group, r["count"], r.percent) for r in S.crosstab(df, ["v"]).collect())
    assert got == [("a", "g1", 2, 100.0), ("a", "g2", 0, 0.0), ("b", "g1", 0, 0.0), ("b", "g2", 1, 100.0)]


@pytest.mark.parametrize("dominant", [False, True])
def test_exact_quantiles_match_linear_interpolation(spark, dominant):
    """Values spread over three groups, or nearly all in one."""
    import numpy as np
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(10, 3, 500), 1)  # rounded, so values repeat
    owner = [i % 3 if not dominant else min(2, max(0, i - 497)) for i in range(len(values))]
    rows = [("g" + str(g), float(v)) for g, v in zip(owner, values)] + [("g0", None)]
    rows += [(None, 1.0), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "group string, value double")
    probs = {"q1": 0.25, "med": 0.5, "q9": 0.9}
    got = {r.group: r for r in S.exact_quantiles(df, ["group"], probs).collect()}
    assert len(got) == 4
    for g in ("g0", "g1", "g2", None):
        vals = [1.0, 2.0, 4.0] if g is None else values[[o == int(g[1]) for o in owner]]
        for name, p in probs.items():
            assert getattr(got[g], name) == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-9)


def test_fisher_exact_two_by_two(spark):
    rows = [("g1", "x")] * 3 + [("g1", "y")] * 1 + [("g2", "x")] * 1 + [("g2", "y")] * 3
    df = spark.createDataFrame(rows, "group string, v string")
    d = S.categorical_detail(df, ["v"]).collect()
    assert d and all(r.p_exact == pytest.approx(0.4857143, abs=1e-6) for r in d)


#: Made-up subjects; ``even`` is the same in both groups, ``wide`` varies in one.
COMPARED = [("a", x, x * 1.0, x % 7 * 1.0, "f" if x % 3 else "m") for x in range(1, 13)] + [
    ("b", x + 2, x * 1.0, x * x * 1.0, "f" if x % 2 else "m") for x in range(1, 13)] + [("b", None, None, None, None), (None, 99, 9.0, 9.0, "m")]


def test_comparison_takes_the_named_test_or_chooses(spark):
    import numpy as np

    df = spark.createDataFrame(COMPARED, "group string, score int, even double, wide double, sex string")
    names = ["score", "even", "wide"]
    single = {("rank_sum", r.variable): (r.W, r.p_value) for r in S.rank_sum(df, names).collect()}
    single |= {(f"{r.method}_t", r.variable): (r.t, r.p_value) for r in S.t_test(df, names).collect()}
    for test in S.NUMERIC_TESTS:
        rows = {r.variable: r for r in S.compare_groups(df, names, ["sex"], tests=dict.fromkeys(names, test)).collect()}
        assert all(rows[v].test == test and rows[v].status == "ok" and (rows[v].statistic, rows[v].p_value) == single[test, v] for v in names)
        assert (rows["sex"].kind, rows["sex"].test) == ("categorical", "chi_square")
    a, b = (np.array([r[3] for r in COMPARED if r[0] == g and r[3] is not None]) for g in "ab")
    error = np.sqrt(a.var(ddof=1) / 12 + b.var(ddof=1) / 12)
    assert single["welch_t", "wide"][0] == pytest.approx((a.mean() - b.mean()) / error)
    chosen = {r.variable: r.test for r in S.compare_groups(df, names, []).collect()}
    normal = {r.variable: r.p_value for r in S.normality(df, names).collect()}
    equal = {r.variable: r.p_value for r in S.variance_test(df, names).collect()}
    assert chosen == {v: "rank_sum" if normal[v] < 0.05 else "pooled_t" if equal[v] >= 0.05 else "welch_t" for v in names}
    assert chosen["even"] == "pooled_t" and chosen["wide"] == "rank_sum"
    for wrong in ({"score": "median"}, {"sex": "welch_t"}):
        with pytest.raises(ValueError):
            S.compare_groups(df, names, ["sex"], tests=wrong)


def test_detail_columns_by_hand(spark):
    import numpy as np

    df = spark.createDataFrame(COMPARED, "group string, score int, even double, wide double, sex string")
    found = {r.group: r for r in S.numeric_detail(df, ["wide"]).collect()}
    sides = {g: np.array([r[3] for r in COMPARED if r[0] == g and r[3] is not None]) for g in "ab"}
    smd = abs(sides["a"].mean() - sides["b"].mean()) / np.sqrt((sides["a"].var(ddof=1) + sides["b"].var(ddof=1)) / 2)
    for group, x in sides.items():
        n, z = len(x), (x - x.mean()) / x.std()
        skew = np.sqrt(n * (n - 1)) / (n - 2) * (z ** 3).mean()
        kurt = ((n + 1) * ((z ** 4).mean() - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
        miss = int(group == "b")
        assert found[group][2:13] == pytest.approx(
            (n, miss, 100 * miss / (n + miss), x.mean(), x.std(ddof=1), *np.quantile(x, [0.5, 0.25, 0.75]), x.min(), x.max(), skew))
        assert (found[group].kurt, found[group].smd) == pytest.approx((kurt, smd))
    assert found["a"].p_normal == pytest.approx(S.anova(df, ["wide"]).first().p_value)
    assert found["a"].p_nonnormal == pytest.approx(S.kruskal_wallis(df, ["wide"]).first().p_value)


def test_category_columns_by_hand(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("b", "y"), ("b", "y"), ("b", "x")], "group string, kind string")
    found = {(r.level, r.group): tuple(r[3:9]) for r in S.categorical_detail(df, ["kind"]).collect()}
    assert found == {("x", "a"): pytest.approx((3, 1, 25, 2, 200 / 3, 200 / 3)), ("y", "a"): pytest.approx((3, 1, 25, 1, 100 / 3, 100)),
                     ("x", "b"): pytest.approx((3, 0, 0, 1, 100 / 3, 100 / 3)), ("y", "b"): pytest.approx((3, 0, 0, 2, 200 / 3, 100))}
    row = S.categorical_detail(df, ["kind"]).first()
    assert (row.p_exact, row.smd) == pytest.approx((1.0, (1 / 3) / (2 / 9) ** 0.5))
