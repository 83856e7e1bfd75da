"""Follow-up, survival curves, the log-rank test and hazard ratios, on subjects
made up for the tests."""

from datetime import datetime

import numpy as np
import pytest

from cohortspark.operators import survival


def test_persons_are_followed_from_their_first_visit(spark):
    day = lambda d, h=0: datetime(2018, 1, d, h)
    visits = spark.createDataFrame(
        [("p1", day(5), "b", 50), ("p1", day(5), "a", 60), ("p1", day(1, 12), "c", 70), ("p2", day(2), "d", 40),
         ("p3", day(2), "e", 30), ("p4", day(3), "f", 20), ("p4", day(3), "f", 20), ("p5", day(3), "g", None)],
        "person_id string, admit_datetime timestamp, pie_id string, age int")
    deaths = spark.createDataFrame(
        [("p1", day(9)), ("p1", day(4, 11)), ("p1", None), ("p2", day(1)), ("p3", day(25)), ("p4", day(3)), ("p5", None)],
        "person_id string, death_datetime timestamp")
    found = {r.person_id: (r.pie_id, r.age, r.died, r.day) for r in survival.follow_up(visits, deaths, day(20)).collect()}
    assert found == {"p1": ("c", 70, True, 2), "p3": ("e", 30, False, 18), "p4": ("f", 20, True, 0), "p5": ("g", None, False, 17)}


#: Made up; day 3 has deaths and a censored subject in group a, day 5 only censored ones.
SUBJECTS = [("a", 3, True), ("a", 3, True), ("a", 3, False), ("a", 6, True), ("a", 5, False), ("b", 3, True), ("b", 5, False),
            ("b", 8, True), ("b", 9, False), (None, 4, True)]


def test_curves_and_log_rank_by_hand(spark):
    df = spark.createDataFrame(SUBJECTS, "group string, day int, died boolean")
    rows = sorted(survival.survival_curves(df).collect())
    assert [tuple(r[:4]) for r in rows] == [("a", 3, 5, 2), ("a", 6, 1, 1), ("b", 3, 4, 1), ("b", 8, 2, 1)]
    assert [r.survival for r in rows] == pytest.approx([0.6, 0.0, 0.75, 0.375])
    # deaths on days 3 (3 of 9, 5 in group a), 6 (1 of 3, 1 in a) and 8 (1 of 2, none in a)
    expected = 3 * 5 / 9 + 1 / 3
    variance = 3 * (5 / 9) * (4 / 9) * (6 / 8) + (1 / 3) * (2 / 3)
    assert [r.statistic for r in rows] == pytest.approx([(3 - expected) ** 2 / variance] * 4)
    one = survival.survival_curves(df.filter("group = 'a'")).collect()
    assert {(r.statistic, r.p_value) for r in one} == {(None, None)}
    assert survival.survival_curves(df.limit(0)).count() == 0


def efron_by_hand(x: np.ndarray, day: np.ndarray, died: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    def parts(beta):
        value, gradient, information = 0.0, np.zeros(x.shape[1]), np.zeros((x.shape[1],) * 2)
        for t in np.unique(day[died]):
            risk, dead = day >= t, (day == t) & died
            r = np.exp(x @ beta)
            for k in range(dead.sum()):
                w = r * risk - k / dead.sum() * r * dead
                mean = w @ x / w.sum()
                value -= np.log(w.sum())
                gradient -= mean
                information += (x * w[:, None]).T @ x / w.sum() - np.outer(mean, mean)
            value += (x[dead] @ beta).sum()
            gradient += x[dead].sum(0)
        return value, gradient, information

    beta = np.zeros(x.shape[1])
    for _ in range(25):
        _, gradient, information = parts(beta)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(parts(beta)[2]))), parts(0 * beta)[0], parts(beta)[0]


def test_hazards_match_efron_in_numpy(spark):
    rng = np.random.default_rng(7)
    n = 250
    age, sex = rng.integers(20, 95, n), rng.choice(["F", "M", "U"], n)
    day = np.ceil(rng.exponential(40 / np.exp(0.03 * (age - 60) + 0.6 * (sex == "M"))) / 5).astype(int)
    died = day < 12
    day = np.minimum(day, 12)
    rows = [(int(a), str(s), int(d), bool(e)) for a, s, d, e in zip(age, sex, day, died)] + [(None, "F", 3, True), (50, None, 3, True)]
    df = spark.createDataFrame(rows, "age int, sex string, day int, died boolean")
    terms, fit = survival.proportional_hazards(df, ["age"], ["sex"])
    beta, error, null, fitted = efron_by_hand(np.column_stack([age, sex == "M", sex == "U"]).astype(float), day, died)
    found = {r.term: r for r in terms.collect()}
    for term, b, e in zip(["age", "sex_M", "sex_U"], beta, error):
        assert found[term][1:4] == pytest.approx(tuple(np.exp([b, b - 1.959964 * e, b + 1.959964 * e])), rel=1e-6)
    assert {r.statistic: r.value for r in fit.collect()} == pytest.approx(
        {"subjects": n, "deaths": died.sum(), "log_likelihood_null": null, "log_likelihood": fitted})


def test_hazards_without_deaths_or_subjects(spark):
    df = spark.createDataFrame([(50, 3, False), (60, 4, False)], "age int, day int, died boolean")
    for subjects in (df, df.limit(0)):
        terms, fit = survival.proportional_hazards(subjects, ["age"])
        assert [tuple(r) for r in terms.collect()] == [("age", None, None, None, None)]
        assert fit.filter("statistic = 'deaths'").first().value == 0
