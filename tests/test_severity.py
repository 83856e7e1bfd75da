"""Severity points on both sides of every limit, and priced charges, on values
made up for the tests."""

import math

import pytest

from cohortspark.operators import costs, severity
from tests.helpers import at


def test_points_change_at_every_limit(spark):
    bands = {}
    for r in severity.point_bands(spark).collect():
        bands.setdefault(r.variable, []).append(r)
    for name, limits in severity.POINTS.items():
        for (low, points), (_, below) in zip(limits, limits[1:]):
            inside = lambda v: [b.points for b in bands[name] if b.low <= v < b.high]
            assert inside(low) == [points] and inside(math.nextafter(low, -math.inf)) == [below]


#: Made-up values in hours after arrival, with the points of each variable.
VITALS = [("Temperature", 0, "39.0"), ("temperature", 24, "30"), ("Temperature", 24.1, "42"), ("Temperature", -0.1, "42"),
          ("Heart Rate", 1, "100"), ("Glasgow Coma Score", 2, "9"), ("Glasgow Coma Score", 3, "14"), ("pH Art", 1, "<7.0"),
          ("PaO2", 1, "60"), ("FIO2", 1, "0.4"), ("PaO2", 2, "100"), ("FIO2", 2, "1.0"), ("PaCO2", 2, "40"),
          ("PaO2", 3, "40"), ("FIO2", 4, "0.21"), ("PaO2", 5, "50"), ("FIO2", 5, "0.9")]


def test_scores_of_a_first_day(spark):
    transfers = spark.createDataFrame([("a", "MICU", at(5)), ("a", "MICU", at(0)), ("a", "ward", at(-9)), ("b", "CVICU", at(0)), ("c", "ward", at(0))],
                                      "pie_id string, unit_to string, arrive_datetime timestamp")
    vitals = spark.createDataFrame([("a", n, at(h), v) for n, h, v in VITALS * 2],
                                   "pie_id string, vital string, vital_datetime timestamp, vital_result string")
    labs = spark.createDataFrame([("a", "WBC", at(1), "0.5"), ("a", "Temperature", at(1), "45"), ("b", "WBC", None, "0.5")],
                                 "pie_id string, lab string, lab_datetime timestamp, lab_result string")
    visits = spark.createDataFrame([("a", 75), ("b", None)], "pie_id string, age int")
    found = {r.pie_id: tuple(r[2:]) for r in severity.apache_ii(transfers, vitals, labs, visits, ["MICU", "CVICU"]).collect()}
    # temperature 3, coma 6, white cells 4; at hour 2 the gradient of 563 gives 4
    assert found == {"a": (3 + 6 + 4 + 4, 6, 23), "b": (0, 0, 0)}


def test_charges_are_priced_by_item_place_and_month(spark):
    charges = spark.createDataFrame(
        [("a", at(0), "x", "north"), ("a", at(1), "x", "north"), ("a", at(24 * 40), "x", "north"), ("a", at(0), "y", "north"),
         ("b", at(0), "x", "south"), ("b", None, "x", "north"), ("b", at(0), None, "north"), *[("hot", at(0), "x", "north")] * 50],
        "pie_id string, service_date timestamp, cdm_code string, institution string")
    prices = spark.createDataFrame([("x", "north", at(0), 2.0), ("x", "north", at(0), 1.5), ("x", "north", at(24 * 31), 3.0), ("y", "north", at(0), None)],
                                   "cdm_code string, institution string, yearmo timestamp, total_cost double")
    found = {r.pie_id: tuple(r[1:]) for r in costs.encounter_costs(charges, prices).collect()}
    assert found == {"a": (4, 1, 7.0), "b": (3, 3, None), "hot": (50, 0, 100.0)}


@pytest.mark.parametrize("encounters", [1, 200])
def test_a_dominant_item_is_shared(spark, encounters):
    charges = spark.range(2000).selectExpr(f"string(id % {encounters}) AS pie_id", "timestamp'2017-01-05' AS service_date", "'x' AS cdm_code", "'n' AS institution")
    prices = spark.sql("SELECT 'x' AS cdm_code, 'n' AS institution, timestamp'2017-01-01' AS yearmo, 1.0D AS total_cost")
    assert costs.encounter_costs(charges, prices).groupBy().sum("total_cost").first()[0] == 2000
