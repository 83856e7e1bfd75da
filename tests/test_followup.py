"""Readmissions, hemoglobin around transfusions and anticoagulation after
surgery, on visits and samples made up for the tests."""

from cohortspark.operators import followup
from tests.helpers import at, hours_of


def test_readmissions_with_ties(spark):
    rows = [("p", "b", at(0), at(0)), ("p", "a", at(0), at(9)), ("p", "c", at(48), at(48)), ("q", "d", at(0), at(5)), ("q", "e", at(4), None),
            ("q", "f", at(24 * 31 + 5), at(24 * 40)), ("r", "h", at(1), at(1)), ("r", "g", at(1), at(1))]
    df = spark.createDataFrame([(p, v, s, e, "Inpatient", None) for p, v, s, e in rows] + [("p", "x", at(10), at(11), "Outpatient", None)],
                               "person_id string, pie_id string, admit_datetime timestamp, discharge_datetime timestamp, visit_type string, disposition string")
    found = {r.pie_id: (r.next_admit_datetime and hours_of(r.next_admit_datetime), r.readmitted) for r in followup.readmissions(df).collect()}
    # b ends as a starts; c and f are last; g and h start and end together
    assert found == {"b": (0, True), "a": (48, True), "c": (None, False), "d": (24 * 31 + 5, False), "f": (None, False), "g": (1, True), "h": (1, True)}


def test_hemoglobin_around_a_unit_with_ties(spark):
    blood = spark.createDataFrame([(1, "a", at(24), "RBC"), (1, "a", at(24), "RBC"), (2, "a", at(24), "FFP"), (3, "b", at(0), "PRBC")],
                                  "event_id long, pie_id string, blood_datetime timestamp, blood_prod string")
    labs = [(0, "7"), (24, "6.5"), (24, "6"), (25, "bad"), (26, "9"), (26, "8.5"), (49, "12")]
    labs = spark.createDataFrame([("a", at(h), "HGB", v) for h, v in labs], "pie_id string, lab_datetime timestamp, lab string, lab_result string")
    found = {r.event_id: (r.hgb_before, r.hgb_after) for r in followup.transfusion_hemoglobin(blood, labs).collect()}
    assert found == {1: (6.0, 8.5), 3: (None, None)}


def test_first_drug_after_surgery_with_ties(spark):
    surgeries = spark.createDataFrame([("a", "hip", at(0), at(2), "1"), ("a", "knee", at(50), at(52), "1"), ("a", "skin", at(0), at(2), "0"), ("a", "open", at(0), None, "1")],
                                      "pie_id string, surgery string, surg_start_datetime timestamp, surg_stop_datetime timestamp, primary_proc string")
    doses = spark.createDataFrame([("a", "Heparin", at(1)), ("a", "heparin", at(2)), ("a", "aspirin", at(53))], "pie_id string, med string, med_datetime timestamp")
    rates = spark.createDataFrame([("a", "heparin", at(53), 0.0), ("a", "heparin", at(54), 5.0)], "pie_id string, med string, med_datetime timestamp, med_rate double")
    drugs = spark.createDataFrame([("heparin",)], "med_name string")
    found = {r.surgery: r.hours for r in followup.first_drug_after_surgery(surgeries, doses, rates, drugs).collect()}
    assert found == {"hip": 0.0, "knee": 2.0}


def test_free_days_count_overlaps_once(spark):
    day = 24
    episodes = [("p", at(0), at(2 * day)), ("p", at(day), at(3 * day)), ("p", at(day), at(3 * day)), ("p", at(27 * day), at(40 * day)),
                ("p", at(30 * day), at(31 * day)), ("q", at(0), None), ("r", at(0), at(0)), ("s", at(5), at(5 + day)), ("t", at(0), at(day))]
    episodes = spark.createDataFrame(episodes, "person_id string, start_datetime timestamp, stop_datetime timestamp")
    deaths = spark.createDataFrame([("s", at(5 + 28 * day)), ("s", None), ("t", at(28 * day + 1)), ("u", at(0))], "person_id string, death_datetime timestamp")
    found = {r.person_id: (r.covered, r.died, r.free_days) for r in followup.event_free_days(episodes, deaths).collect()}
    assert found == {"p": (4, False, 24), "q": (28, False, 0), "r": (0, False, 28), "s": (1, True, 0), "t": (1, False, 27)}
