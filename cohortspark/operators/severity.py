"""Severity of illness in intensive care: APACHE II points of the first day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.time import DAY_MICROS
from cohortspark.operators.measures import clean_labs

#: Points of the APACHE II score (Knaus 1985): (lowest value of a band, its points),
#: highest band first; a band ends where the one above it starts.
_ANY = -math.inf
POINTS = {
    "temperature": [(41, 4), (39, 3), (38.5, 1), (36, 0), (34, 1), (32, 2), (30, 3), (_ANY, 4)],
    "mean arterial pressure": [(160, 4), (130, 3), (110, 2), (70, 0), (50, 2), (_ANY, 4)],
    "heart rate": [(180, 4), (140, 3), (110, 2), (70, 0), (55, 2), (40, 3), (_ANY, 4)],
    "respiratory rate": [(50, 4), (35, 3), (25, 1), (12, 0), (10, 1), (6, 2), (_ANY, 4)],
    "ph art": [(7.7, 4), (7.6, 3), (7.5, 1), (7.33, 0), (7.25, 2), (7.15, 3), (_ANY, 4)],
    "sodium lvl": [(180, 4), (160, 3), (155, 2), (150, 1), (130, 0), (120, 2), (111, 3), (_ANY, 4)],
    "potassium lvl": [(7, 4), (6, 3), (5.5, 1), (3.5, 0), (3, 1), (2.5, 2), (_ANY, 4)],
    "creatinine lvl": [(3.5, 4), (2, 3), (1.5, 2), (0.6, 0), (_ANY, 2)],
    "hematocrit": [(60, 4), (50, 2), (46, 1), (30, 0), (20, 2), (_ANY, 4)],
    "wbc": [(40, 4), (20, 2), (15, 1), (3, 0), (1, 2), (_ANY, 4)],
    "oxygen gradient": [(500, 4), (350, 3), (200, 2), (_ANY, 0)],
    # the highest band is "above 70"
    "oxygen pressure": [(math.nextafter(70, 71), 0), (61, 1), (55, 3), (_ANY, 4)],
    "age": [(75, 6), (65, 5), (55, 3), (45, 2), (_ANY, 0)],
}
COMA_SCORE = "glasgow coma score"
#: Measured together; only their combinations give points.
_OXYGEN = ("pao2", "fio2", "paco2")


def point_bands(spark: SparkSession) -> DataFrame:
    """The points as a table: ``variable``, ``low`` (included), ``high`` (not), ``points``."""
    rows = [(name, float(low), float(high), points)
            for name, bands in POINTS.items()
            for (low, points), high in zip(bands, [math.inf, *(low for low, _ in bands)])]
    return spark.createDataFrame(rows, "variable string, low double, high double, points int")


def oxygenation(values: DataFrame, keys: list[str]) -> DataFrame:
    """The worst ``oxygen gradient`` and ``oxygen pressure`` of every time, from
    rows of ``variable`` and ``value``.

    With at least half oxygen the gradient between lung and blood counts, with less
    the pressure in the blood. Values of one time combine freely; as points only
    rise with the gradient and fall with the pressure, the extremes stand for all
    combinations.
    """
    of = lambda name: F.when(F.col("variable") == name, F.col("value"))
    found = values.filter(F.col("variable").isin(*_OXYGEN)).groupBy(*keys).agg(
        F.min(of("pao2")).alias("pao2"), F.min(of("paco2")).alias("paco2"),
        F.max(of("fio2")).alias("most"), F.min(of("fio2")).alias("least"))
    gradient = F.when(F.col("most") >= 0.5, 713 * F.col("most") - F.col("paco2") / 0.8 - F.col("pao2"))
    pressure = F.when(F.col("least") < 0.5, F.col("pao2"))
    return found.select(*keys, F.inline(F.array(
        F.struct(F.lit("oxygen gradient").alias("variable"), gradient.alias("value")),
        F.struct(F.lit("oxygen pressure").alias("variable"), pressure.alias("value"))))).filter("value IS NOT NULL")


def apache_ii(transfers: DataFrame, vitals: DataFrame, labs: DataFrame, visits: DataFrame, units: list[str]) -> DataFrame:
    """APACHE II score of every encounter with a transfer to one of ``units``.

    Values count from the first such arrival (``icu_start``) to 24 hours later, ends
    included. Each variable gives the most points that any of its values gets, 0
    without values; censored and textual results have no value. ``physiology`` sums
    them, ``age_points`` is 0 for an unknown age, and ``apache_ii`` adds both, without
    points for chronic illness. Repeated rows change nothing.
    """
    starts = transfers.filter(F.col("unit_to").isin(units)).groupBy("pie_id").agg(F.min("arrive_datetime").alias("icu_start"))
    vital_rows = vitals.select("pie_id", F.col("vital_datetime").alias("at"), F.col("vital").alias("lab"), F.col("vital_result").alias("lab_result"))
    lab_rows = labs.select("pie_id", F.col("lab_datetime").alias("at"), "lab", "lab_result")
    lab_names = ["sodium lvl", "potassium lvl", "creatinine lvl", "wbc"]
    vital_names = [name for name in POINTS if name not in lab_names] + [COMA_SCORE, *_OXYGEN]
    values = (vital_rows.filter(F.lower("lab").isin(vital_names)).unionByName(lab_rows.filter(F.lower("lab").isin(lab_names))))
    since = F.unix_micros("at") - F.unix_micros("icu_start")
    values = (clean_labs(values, censor=False).filter("lab_result IS NOT NULL").join(starts, "pie_id").filter(since.between(0, DAY_MICROS))
              .select("pie_id", "at", F.col("lab").alias("variable"), F.col("lab_result").alias("value")))
    bands = point_bands(transfers.sparkSession)
    in_band = (F.col("value") >= F.col("low")) & (F.col("value") < F.col("high"))
    banded = (values.filter(~F.col("variable").isin(*_OXYGEN, COMA_SCORE)).drop("at")
              .unionByName(oxygenation(values, ["pie_id", "at"]).drop("at"))
              .join(bands, "variable").filter(in_band).select("pie_id", "variable", "points"))
    coma = values.filter(F.col("variable") == COMA_SCORE).select("pie_id", "variable", (15 - F.col("value")).cast("int").alias("points"))
    # only one of the two oxygen variables counts, whichever gives more
    scored = F.when(F.col("variable").startswith("oxygen "), "oxygenation").otherwise(F.col("variable"))
    physiology = (banded.unionByName(coma).groupBy("pie_id", scored.alias("variable")).agg(F.max("points").alias("points"))
                  .groupBy("pie_id").agg(F.sum("points").cast("int").alias("physiology")))
    ages = (visits.select("pie_id", F.lit("age").alias("variable"), F.col("age").cast("double").alias("value")).distinct()
            .join(bands, "variable").filter(in_band).groupBy("pie_id").agg(F.max("points").alias("age_points")))
    return (starts.join(physiology, "pie_id", "left").join(ages, "pie_id", "left").fillna(0, ["physiology", "age_points"])
            .select("pie_id", "icu_start", "physiology", "age_points", (F.col("physiology") + F.col("age_points")).alias("apache_ii")))
