"""Survival after a first admission: follow-up, survival curves, the log-rank
test and a proportional-hazards model.

All three rest on the same step, :func:`risk_sets`: sums over everyone still
under observation, per day. Subjects are reduced to one row per day on the
cluster, so the ordered part sees as many rows as the follow-up has days.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.functions.time import DAY_MICROS
from cohortspark.operators.models import model_terms
from cohortspark.session import Workspace

#: Newton steps after which a fit that has not settled is returned as it is.
MAX_STEPS = 30


def follow_up(visits: DataFrame, deaths: DataFrame, until: datetime) -> DataFrame:
    """A row per person: the columns of their index visit, ``died`` and ``day``.

    The index visit is the earliest by ``admit_datetime``, then ``pie_id``. ``day``
    counts whole days from that admission to the person's earliest known death, or
    to ``until`` for those who have none by then. Persons who died before their
    index admission are left out; repeated rows change nothing.
    """
    rest = [c for c in visits.columns if c not in ("person_id", "admit_datetime", "pie_id")]
    index = (visits.groupBy("person_id").agg(F.min(F.struct("admit_datetime", "pie_id", *rest)).alias("_v"))
             .select("person_id", "_v.*"))
    died = deaths.groupBy("person_id").agg(F.min("death_datetime").alias("_death")).filter("_death IS NOT NULL")
    end = F.lit(until.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    known = F.coalesce(F.col("_death") <= end, F.lit(False))
    stop = F.when(known, F.col("_death")).otherwise(end)
    day = F.floor((F.unix_micros(stop) - F.unix_micros("admit_datetime")) / DAY_MICROS).cast("int")
    return (index.join(died, "person_id", "left").filter("_death IS NULL OR _death >= admit_datetime")
            .select(*index.columns, known.alias("died"), day.alias("day")))


def risk_sets(subjects: DataFrame, sums: Mapping[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Per day (and ``by``): ``deaths``, the sum of each column over everyone
    whose ``day`` is not earlier, and over that day's dead (``NAME_dead``)."""
    dead = F.when(F.col("died"), F.lit(1)).otherwise(0)
    daily = subjects.groupBy(*by, "day").agg(
        F.sum(dead).alias("deaths"), *(F.sum(c).alias(name) for name, c in sums.items()),
        *(F.sum(F.when(F.col("died"), c).otherwise(0)).alias(f"{name}_dead") for name, c in sums.items()))
    later = (Window.partitionBy(*(by or [F.lit(0)])).orderBy(F.desc("day"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumns({name: F.sum(name).over(later) for name in sums})


def log_rank(subjects: DataFrame, group: str = "group") -> tuple[float | None, float | None]:
    """Chi-square statistic (one degree of freedom) and p-value for equal
    survival of two groups; none unless there are exactly two."""
    labels = subjects.agg(F.min(group), F.max(group), F.count_distinct(group)).first()
    if labels[2] != 2:
        return None, None
    sets = risk_sets(subjects, {"n": F.lit(1), "n1": F.when(F.col(group) == labels[0], 1).otherwise(0)}).filter("deaths > 0")
    share = F.col("n1") / F.col("n")
    spread = F.col("deaths") * share * (1 - share) * F.try_divide(F.col("n") - F.col("deaths"), F.col("n") - 1)
    statistic = F.try_divide(F.pow(F.sum(F.col("n1_dead") - F.col("deaths") * share), 2), F.sum(spread))
    return tuple(sets.agg(statistic.alias("s")).select("s", D.chi2_upper(F.col("s"), 1)).first())


def survival_curves(subjects: DataFrame, group: str = "group") -> DataFrame:
    """The product-limit estimate per group: a row per day with deaths, with
    ``at_risk`` before them and ``survival`` after them.

    Someone censored on a day is still at risk on it. The log-rank test of two
    groups is repeated on every row. Subjects without a group are left out.
    """
    subjects = subjects.filter(F.col(group).isNotNull())
    statistic, p_value = log_rank(subjects, group)
    so_far = Window.partitionBy("group").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = 1 - F.col("deaths") / F.col("at_risk")
    return (risk_sets(subjects.withColumn("group", F.col(group)), {"at_risk": F.lit(1)}, ["group"]).filter("deaths > 0")
            .select("group", "day", "at_risk", "deaths", F.product(left).over(so_far).alias("survival"),
                    F.lit(statistic).cast("double").alias("statistic"), F.lit(p_value).cast("double").alias("p_value")))


def _partial_likelihood(rows: DataFrame, terms: Sequence[str], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """What the risk sets add to the log partial likelihood, its gradient and
    the information, tied deaths by Efron's method."""
    risk = F.exp(sum((F.col(t) * float(b) for t, b in zip(terms, beta)), F.lit(0.0)))
    pairs = [(a, b) for i, a in enumerate(terms) for b in terms[i:]]
    sums = {"_r": risk} | {f"_r_{t}": risk * F.col(t) for t in terms}
    sums |= {f"_r_{a}_{b}": risk * F.col(a) * F.col(b) for a, b in pairs}
    # the k-th of d tied deaths still meets 1 - k/d of each of them
    tied = (risk_sets(rows, sums).filter("deaths > 0").repartition("day")
            .withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("deaths") - 1)))
            .withColumn("_met", F.col("_met") / F.col("deaths")))
    left = {name: F.col(name) - F.col("_met") * F.col(f"{name}_dead") for name in sums}
    mean = {t: left[f"_r_{t}"] / left["_r"] for t in terms}
    found = tied.agg(F.sum(F.log(left["_r"])), *(F.sum(mean[t]) for t in terms),
                     *(F.sum(left[f"_r_{a}_{b}"] / left["_r"] - mean[a] * mean[b]) for a, b in pairs)).first()
    found = [x or 0.0 for x in found]
    information = np.zeros((len(terms), len(terms)))
    information[np.triu_indices(len(terms))] = found[1 + len(terms):]
    return found[0], np.array(found[1:1 + len(terms)]), information + np.triu(information, 1).T


def proportional_hazards(subjects: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = (),
                         z: float = 1.959964) -> tuple[DataFrame, DataFrame]:
    """Hazard ratios of death by maximum partial likelihood, without penalty.

    ``subjects`` has ``day`` and ``died``; rows with a NULL term are left out, and
    categorical terms become indicators of every level but the first in label
    order. Each Newton step is one job over the subjects, which are written once.
    Returns the terms (``term, estimate, conf_low, conf_high, p_value``; ratios
    with Wald intervals) and the fit (``statistic, value``: subjects, deaths, and
    the log partial likelihood without terms and with them). A term that no death
    or everyone has gets NULLs, as it has no estimate.
    """
    spark, work = subjects.sparkSession, Workspace(subjects.sparkSession, "proportional-hazards")
    data = subjects.dropna(subset=[*numeric, *categorical, "day"])
    names, columns = model_terms(data, numeric, categorical)
    terms = [f"x{i}" for i in range(len(names))]
    rows = work.table(data.select("day", "died", *(c.cast("double").alias(t) for c, t in zip(columns, terms))), "subjects")
    try:
        means = [m or 0.0 for m in rows.agg(*(F.avg(t) for t in terms)).first()]
        rows = rows.select("day", "died", *((F.col(t) - m).alias(t) for t, m in zip(terms, means)))
        n, deaths, *of_dead = rows.agg(F.count("*"), F.count_if("died"), *(F.sum(F.when(F.col("died"), F.col(t))) for t in terms)).first()
        of_dead = np.array([x or 0.0 for x in of_dead])
        beta = step = np.zeros(len(terms))
        sets, gradient, information = _partial_likelihood(rows, terms, beta)
        null = fitted = -sets
        for _ in range(MAX_STEPS if deaths else 0):
            step = np.linalg.pinv(information) @ (of_dead - gradient)
            while True:
                sets, new_gradient, new_information = _partial_likelihood(rows, terms, beta + step)
                found = float((beta + step) @ of_dead) - sets
                if found >= fitted - 1e-9 * abs(fitted) or np.abs(step).max() < 1e-9:
                    break
                step = step / 2
            beta, gradient, information, fitted = beta + step, new_gradient, new_information, found
            if np.abs(step).max() < 1e-8:
                break
    finally:
        work.drop("subjects")
    variance = np.diag(np.linalg.pinv(information))
    found = []
    for name, b, v in zip(names, beta, variance):
        if deaths and v > 1e-12:
            error = math.sqrt(v)
            found.append((name, float(b), float(b - z * error), float(b + z * error), math.erfc(abs(b) / error / math.sqrt(2))))
        else:
            found.append((name, None, None, None, None))
    table = spark.createDataFrame(found, "term string, estimate double, conf_low double, conf_high double, p_value double")
    fit = [("subjects", float(n)), ("deaths", float(deaths)), ("log_likelihood_null", float(null)), ("log_likelihood", float(fitted))]
    return (table.select("term", *(F.exp(c).alias(c) for c in ("estimate", "conf_low", "conf_high")), "p_value"),
            spark.createDataFrame(fit, "statistic string, value double"))
