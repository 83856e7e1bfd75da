"""Bucketed scans equal a plain in-order pass over each series, whatever the
gaps between samples, the ties, the NULLs or the number of partitions."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortspark.operators.series import Series, number_runs, scan
from tests.helpers import at

ROW = st.tuples(st.sampled_from(["a", "b", None]),            # series key, NULL included
                st.integers(0, 400),                            # hour; gaps cross many day buckets
                st.one_of(st.none(), st.integers(0, 3)))        # value with NULLs and repeats


def _expected(rows):
    out = {}
    series = {}
    for i, (k, h, v) in enumerate(rows):
        series.setdefault(k, []).append((h, i, v))
    for k, items in series.items():
        items.sort()
        total, last_seen, run, prev_v = 0, None, 0, object()
        head = items[0][2]
        for pos, (h, i, v) in enumerate(items):
            total += v or 0
            last_seen = v if v is not None else last_seen
            if pos == 0 or v != prev_v:
                run += 1
            prev_v = v
            out[i] = (items[pos - 1][2] if pos else None, items[pos + 1][2] if pos + 1 < len(items) else None,
                      total, last_seen, head, run)
    return out


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_scan_matches_sequential_pass(spark, rows):
    spark.conf.set("spark.sql.shuffle.partitions", str(random.choice([1, 3, 8])))
    df = spark.createDataFrame([(k, at(h), v, i) for i, (k, h, v) in enumerate(rows)],
                               "k string, t timestamp, v int, i int")
    series = Series.by_time(["k"], "t", ["i"])
    got = scan(df, series, prev={"p": "v"}, next={"n": "v"}, cumsum={"c": "v"}, ffill={"f": "v"}, head={"h": "v"})
    numbered = number_runs(df, series, "v", ahead={"next_i": "i"}).collect()
    runs = {r.i: r._run for r in numbered}
    want = _expected(rows)
    for r in got.collect():
        p, n, c, f, h, run = want[r.i]
        assert (r.p, r.n, r.c or 0, r.f, r.h, runs[r.i]) == (p, n, c, f, h, run), r
    ordered = {k: sorted((h, i) for i, (k2, h, _) in enumerate(rows) if k2 == k) for k, _, _ in rows}
    following = {i: after for items in ordered.values() for (_, i), (_, after) in zip(items, items[1:]) if runs[i] != runs[after]}
    assert {r.i: r.next_i for r in numbered} == {i: following.get(i) for i in range(len(rows))}
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("gap_hours", [30, 73, 200])
def test_prev_skips_empty_buckets(spark, gap_hours):
    df = spark.createDataFrame([("e", at(0), 1, 0), ("e", at(gap_hours), 2, 1), ("e", at(2 * gap_hours), 3, 2)],
                               "k string, t timestamp, v int, i int")
    got = {r.i: (r.p, r.n) for r in scan(df, Series.by_time(["k"], "t"), prev={"p": "v"}, next={"n": "v"}).collect()}
    assert got == {0: (None, 2), 1: (1, 3), 2: (2, None)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_trailing_frame_matches_brute_force(spark, rows):
    from pyspark.sql import functions as F

    from cohortspark.functions.time import DAY_MICROS
    from cohortspark.operators.series import trailing
    df = spark.createDataFrame([(k, at(h), v, i) for i, (k, h, v) in enumerate(rows)],
                               "k string, t timestamp, v int, i int")
    got = {r.i: (r.n, r.high, r.low, r.total, r.mean, set(r.kinds)) for r in trailing(df, ["k"], "t", 2 * DAY_MICROS, {
        "n": (F.count, F.lit(1)), "high": (F.max, F.col("v")), "low": (F.min, F.col("v")), "total": (F.sum, F.col("v")),
        "mean": (F.avg, F.col("v")), "kinds": (F.collect_set, F.col("v"))}).collect()}
    for i, (k, h, _) in enumerate(rows):
        frame = [v for (k2, h2, v) in rows if k2 == k and h - 48 <= h2 <= h]
        vals = [v for v in frame if v is not None]
        assert got[i] == (len(frame), max(vals, default=None), min(vals, default=None), sum(vals) if vals else None,
                          pytest.approx(sum(vals) / len(vals)) if vals else None, set(vals))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300)), min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300), st.integers(0, 120)), max_size=8))
def test_interval_join_matches_nested_loop(spark, events, intervals):
    from cohortspark.operators.series import interval_join
    ev = spark.createDataFrame([(k, at(h), i) for i, (k, h) in enumerate(events)], "k string, t timestamp, i int")
    iv = spark.createDataFrame([(k, at(s), at(s + d), j) for j, (k, s, d) in enumerate(intervals)],
                               "k string, s timestamp, e timestamp, j int")
    got = sorted((r.i, r.j) for r in interval_join(ev, iv, ["k"], "t", "s", "e").collect())
    want = sorted((i, j) for i, (k, h) in enumerate(events) for j, (k2, s, d) in enumerate(intervals)
                  if k == k2 and s <= h <= s + d)
    assert got == want
    semi = sorted(r.i for r in interval_join(ev, iv, ["k"], "t", "s", "e", how="left_semi").collect())
    assert semi == sorted({i for i, _ in want})
