from pyspark.sql import functions as F

from cohortspark.operators.measures import (clean_labs, lab_changes, lab_runtime, lab_summary,
                                            renal_function, time_in_range, time_to_target, trailing_count)
from cohortspark.operators.series import trapezoid
from tests.helpers import at

LAB_SCHEMA = "pie_id string, lab_datetime timestamp, lab string, lab_result string, event_id long"


def _labs(spark):
    rows = [("e1", at(t), "Hgb", v, i) for i, (t, v) in enumerate([(0, "12"), (12, "11"), (36, "9"), (72, "10")])]
    return spark.createDataFrame(rows, LAB_SCHEMA)


def test_clean_labs_examples(spark):
    rows = [("e1", at(0), "HGB", v, i) for i, v in enumerate(["1.5", ">200", "Positive", None, " 2 ", "", "1d", "NaN"])]
    got = [(r.lab, r.lab_result, r.censored) for r in
           clean_labs(spark.createDataFrame(rows, LAB_SCHEMA)).orderBy("event_id").collect()]
    assert got == [("hgb", 1.5, False), ("hgb", None, True), ("hgb", None, False), ("hgb", None, None),
                   ("hgb", 2.0, False), ("hgb", None, False), ("hgb", None, False), ("hgb", None, False)]


def test_lab_series_worked_example(spark):
    labs = clean_labs(_labs(spark))
    rt = lab_runtime(labs)
    assert [r.duration for r in rt.orderBy("lab_datetime").collect()] == [0, 12, 24, 36]
    assert [r.rowsback for r in trailing_count(labs).orderBy("lab_datetime").collect()] == [1, 2, 3, 2]
    ch = lab_changes(labs, -2, F.max).collect()
    assert [(r.running, r.change) for r in ch] == [(12.0, -3.0)]
    s = lab_summary(rt).collect()[0]
    assert (s.median_result, s.auc, s.duration, s.time_wt_avg) == (10.5, 720.0, 72.0, 10.0)
    assert (s.first_result, s.last_result) == (12.0, 10.0)
    tir = time_in_range(rt, ["lab_result < 10"], ["pie_id", "lab"], "lab_datetime").collect()[0]
    assert tir.perc_time == 24 / 72


def test_trailing_frames_cross_bucket_edges(spark):
    # samples every 7 hours over 20 days, so frames straddle many bucket edges
    rows = [("e1", at(7 * i), "cr", str(i % 5), i) for i in range(70)]
    labs = clean_labs(spark.createDataFrame(rows, LAB_SCHEMA))
    got = {r.event_id: r.rowsback for r in trailing_count(labs).collect()}
    want = {i: sum(1 for j in range(70) if 7 * i - 48 <= 7 * j <= 7 * i) for i in range(70)}
    assert got == want
    rt = {r.event_id: (r.duration, r.run_time) for r in lab_runtime(labs).collect()}
    assert rt == {i: (0.0 if i == 0 else 7.0, 7.0 * i) for i in range(70)}


def test_renal_function_examples(spark):
    rows = [(68, "Male", 1.0, 80.0, 180.0), (68, "Female", 1.0, 50.0, 160.0),
            (68, "Unknown", 1.0, 80.0, 180.0), (68, "Male", 1.0, None, 180.0), (68, "Male", 0.0, 80.0, 180.0)]
    df = spark.createDataFrame(rows, "age int, sex string, scr double, weight_kg double, height_cm double")
    got = [(round(r.lean_bw, 2), None if r.crcl is None else round(r.crcl, 2)) for r in renal_function(df).collect()]
    assert got == [(71.98, 71.98), (53.26, 42.5), (66.26, 66.26), (71.98, None), (71.98, None)]


def test_time_to_target_takes_the_rate_at_that_time(spark):
    infusions = spark.createDataFrame([("a", 1, at(0), at(20)), ("a", 2, at(60), at(70)), ("b", 1, at(0), at(5))],
                                      "pie_id string, drip_count int, start_datetime timestamp, stop_datetime timestamp")
    segments = spark.createDataFrame([("a", 1, at(0), 900.0, 1), ("a", 1, at(6), 1100.0, 2), ("a", 1, at(12), 1000.0, 3), ("a", 2, at(60), 800.0, 4)],
                                     "pie_id string, drip_count int, rate_start timestamp, med_rate double, segment_seq int")
    samples = [(0, 30.0, 1), (6, 60.0, 2), (6, 60.0, 2), (20, 100.0, 3), (21, 70.0, 4), (60, 101.0, 5), (61, None, 6)]
    samples = spark.createDataFrame([("a", at(h), v, i) for h, v, i in samples], "pie_id string, lab_datetime timestamp, lab_result double, event_id long")
    found = {(r.pie_id, r.drip_count): (r.samples, r.hours, r.target_rate) for r in time_to_target(infusions, segments, samples, 60, 100).collect()}
    assert found == {("a", 1): (3, 6.0, 1100.0), ("a", 2): (1, None, None), ("b", 1): (0, None, None)}


def test_summary_of_a_series_over_many_months_shuffles_samples_once_for_the_area(spark):
    # made-up results, some missing, two at one time, with gaps of several months
    points = [(0, 4.0), (0, 6.0), (30, None), (700, 8.0), (730, None), (3000, 2.0), (3001, 3.0), (9000, 1.0)]
    rows = [(k, at(t), "hgb", v, float(t)) for k in ("a", None) for t, v in points] + [("b", at(5), "hgb", 1.0, 0.0), ("c", at(0), "hgb", None, 0.0), ("c", at(9), "hgb", 1.0, 9.0)]
    rows = spark.createDataFrame(rows, "pie_id string, lab_datetime timestamp, lab string, lab_result double, run_time double")
    got = {r.pie_id: (r.auc, r.median_result) for r in lab_summary(rows).collect()}
    curve = [(0, 5.0), (700, 8.0), (3000, 2.0), (3001, 3.0), (9000, 1.0)]
    area = sum((x - px) * (y + py) / 2 for (px, py), (x, y) in zip(curve, curve[1:]))
    assert got == {"a": (area, 3.5), None: (area, 3.5), "b": (None, 1.0), "c": (None, 1.0)}
    plan = trapezoid(rows, ["pie_id", "lab"], "run_time", "lab_result")._jdf.queryExecution().sparkPlan().toString()
    executed = trapezoid(rows, ["pie_id", "lab"], "run_time", "lab_result")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and executed.count("Exchange hashpartitioning") == 2
