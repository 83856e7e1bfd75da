"""Lab and infusion measures: numeric results, elapsed times, trailing
frames, time-weighted summaries, time in range, and renal function."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.numeric import is_censored, parse_number
from cohortspark.functions.time import DAY_MICROS, elapsed
from cohortspark.operators.series import Series, interval_join, join_on_keys, scan, trailing, trapezoid


#: Time span of the buckets of a lab series. Samples of a lab are hours or days apart, so
#: with short buckets the table of buckets would be nearly as long as that of samples.
SERIES_BUCKET = 30 * DAY_MICROS


def clean_labs(labs: DataFrame, censor: bool = True) -> DataFrame:
    """Lower-case lab names and make results numeric, keeping every row.

    ``censored`` is true when the raw result holds ``<`` or ``>`` (NULL for a
    NULL result). ``lab_result`` becomes the number the text spells; censored,
    textual and empty results become NULL. With ``censor=False`` the flag is
    left out.
    """
    cols = {"lab": F.lower("lab"), "lab_result": parse_number("lab_result")}
    out = labs.withColumns({"censored": is_censored("lab_result")} if censor else {})
    out = out.withColumns(cols)
    ordered = [c for c in labs.columns if c != "event_id"]
    if censor:
        ordered.append("censored")
    if "event_id" in labs.columns:
        ordered.append("event_id")
    return out.select(*ordered)


def lab_runtime(labs: DataFrame, keys: Sequence[str] = ("pie_id", "lab"),
                time_col: str = "lab_datetime", start_col: str | None = None,
                units: str = "hours", tiebreak: Sequence[str] = ("lab_result",)) -> DataFrame:
    """Add ``duration`` (time since the previous sample of the series, 0 for
    the first and between tied times) and ``run_time`` (time since the series
    start) to every sample.

    The start is ``start_col`` when given, else the series' earliest time,
    added as ``lab_start``. Rows with NULL times are dropped. Samples at the
    same time are taken in ``tiebreak`` order (NULLs first), so the first of
    them carries the time since the previous sample.
    """
    keys = list(keys)
    x = labs.filter(F.col(time_col).isNotNull())
    series = Series.by_time(keys, time_col, [c for c in tiebreak if c in labs.columns], SERIES_BUCKET)
    heads = {} if start_col else {"lab_start": time_col}
    x = scan(x, series, prev={"_prev_time": time_col}, head=heads)
    start = start_col or "lab_start"
    return (x.withColumn("duration", F.coalesce(elapsed("_prev_time", time_col, units), F.lit(0.0)))
             .withColumn("run_time", elapsed(start, time_col, units))
             .drop("_prev_time"))


def trailing_count(labs: DataFrame, keys: Sequence[str] = ("pie_id", "lab"),
                   time_col: str = "lab_datetime", back_days: float = 2) -> DataFrame:
    """Add ``rowsback``: rows of the series with time in ``[t - back, t]``,
    the row itself, repeats and ties included. Rows with NULL times are dropped."""
    x = labs.filter(F.col(time_col).isNotNull())
    span = int(round(back_days * DAY_MICROS))
    return trailing(x, list(keys), time_col, span, {"rowsback": (F.count, F.lit(1))})


def lab_changes(labs: DataFrame, change_by: float, agg: Callable[[Column], Column] = F.max,
                back_days: float = 2, keys: Sequence[str] = ("pie_id",),
                time_col: str = "lab_datetime", value_col: str = "lab_result") -> DataFrame:
    """Samples that differ from a trailing aggregate by at least ``change_by``.

    For each sample, over samples of its series in ``[t - back, t]`` (itself
    included): ``rowsback`` counts them, ``running`` is ``agg`` of their
    non-NULL values, ``change = value - running``. Keeps rows with
    ``abs(change) >= abs(change_by)``: ``F.max`` finds falls, ``F.min`` rises.
    The input should hold a single lab.
    """
    x = labs.filter(F.col(time_col).isNotNull())
    span = int(round(back_days * DAY_MICROS))
    x = trailing(x, list(keys), time_col, span, {"rowsback": (F.count, F.lit(1)), "running": (agg, F.col(value_col))})
    x = x.withColumn("change", F.col(value_col) - F.col("running"))
    return x.filter(F.abs(F.col("change")) >= abs(change_by))


def lab_summary(series_rows: DataFrame, keys: Sequence[str] = ("pie_id", "lab"),
                time_col: str = "lab_datetime", value_col: str = "lab_result") -> DataFrame:
    """Per series: first and last time and result, median, max, min, trapezoid
    area over ``run_time``, ``duration`` (the last run time) and the
    time-weighted mean ``auc / duration``.

    Takes :func:`lab_runtime` rows with numeric results. The first and last
    result are those at the earliest and latest time, NULL if that result is
    NULL; the median interpolates between the two middle values. It is taken from
    counts per distinct value that every task adds up for its own rows, so a long
    series never sits in one task.
    """
    keys = list(keys)
    stats = series_rows.groupBy(*keys).agg(
        F.median(value_col).alias("median_result"),
        F.min(time_col).alias("first_datetime"),
        F.max(time_col).alias("last_datetime"),
        F.min_by(value_col, time_col).alias("first_result"),
        F.max_by(value_col, time_col).alias("last_result"),
        F.max(value_col).alias("max_result"),
        F.min(value_col).alias("min_result"),
        F.max("run_time").alias("duration"))
    auc = trapezoid(series_rows, keys, "run_time", value_col)
    return (join_on_keys(stats, auc, keys, "left")
                 .withColumn("time_wt_avg", F.try_divide(F.col("auc"), F.col("duration")))
                 .select(*keys, "first_datetime", "last_datetime", "first_result", "last_result",
                         "median_result", "max_result", "min_result", "auc", "duration",
                         "time_wt_avg"))


def infusion_summary(segments: DataFrame,
                     keys: Sequence[str] = ("pie_id", "med", "drip_count")) -> DataFrame:
    """Per infusion, from :func:`~cohortspark.operators.episodes.infusion_segments` rows.

    Over all rows in ``segment_seq`` order: ``start_datetime`` (first start),
    ``stop_datetime`` (last stop), ``cum_dose`` (sum of rate times duration),
    ``first_rate``, ``max_rate``, ``auc`` (trapezoid of the rate over run time)
    and ``duration`` (the last run time). Over rows with a positive rate:
    ``last_rate``, ``min_rate`` and ``run_time`` (their summed duration).
    Infusions without a positive rate are dropped; ``time_wt_avg = auc /
    duration``, NULL when the duration is 0.
    """
    keys = list(keys)
    pos = F.col("med_rate") > 0
    stats = segments.groupBy(*keys).agg(
        F.min_by("rate_start", "segment_seq").alias("start_datetime"),
        F.max_by("rate_stop", "segment_seq").alias("stop_datetime"),
        F.sum(F.col("med_rate") * F.col("duration")).alias("cum_dose"),
        F.min_by("med_rate", "segment_seq").alias("first_rate"),
        F.max_by(F.when(pos, F.col("med_rate")), F.when(pos, F.col("segment_seq"))).alias("last_rate"),
        F.min(F.when(pos, F.col("med_rate"))).alias("min_rate"),
        F.max("med_rate").alias("max_rate"),
        F.max_by("run_time", "segment_seq").alias("duration"),
        F.sum(F.when(pos, F.col("duration"))).alias("run_time"),
        F.count(F.when(pos, F.lit(1))).alias("_positive"))
    auc = trapezoid(segments, keys, "run_time", "med_rate")
    return (join_on_keys(stats.filter(F.col("_positive") > 0), auc, keys, "left")
                 .withColumn("time_wt_avg", F.try_divide(F.col("auc"), F.col("duration")))
                 .select(*keys, "start_datetime", "stop_datetime", "cum_dose", "first_rate",
                         "last_rate", "min_rate", "max_rate", "auc", "duration", "run_time",
                         "time_wt_avg"))


def time_in_range(rows: DataFrame, predicates: Sequence[Column | str], keys: Sequence[str],
                  order_col: str) -> DataFrame:
    """Fraction of a series' running time during which every predicate holds.

    ``total_dur`` is the ``run_time`` of the last row by ``order_col``;
    ``time_goal`` sums ``duration`` over rows meeting all predicates (0 if
    none; a NULL predicate never holds); ``perc_time = time_goal / total_dur``
    is a fraction, NULL when the total is 0. Predicates are Columns or SQL.
    """
    cond = F.lit(True)
    for p in predicates:
        cond = cond & (F.expr(p) if isinstance(p, str) else p)
    out = rows.groupBy(*keys).agg(
        F.max_by("run_time", order_col).alias("total_dur"),
        F.coalesce(F.sum(F.when(cond, F.col("duration"))), F.lit(0.0)).alias("time_goal"))
    return out.withColumn("perc_time", F.try_divide(F.col("time_goal"), F.col("total_dur")))


def lean_body_weight(sex: Column, height_cm: Column) -> Column:
    """Lean body weight in kg: ``0.73 cm - 59.42`` for Male, else ``0.65 cm - 50.74``."""
    return (F.when(sex.isNull(), F.lit(None))
             .when(sex == "Male", height_cm * 0.73 - 59.42)
             .otherwise(height_cm * 0.65 - 50.74))


def creatinine_clearance(age: Column, sex: Column, scr: Column, weight_kg: Column,
                         lean_bw: Column) -> Column:
    """Cockcroft-Gault clearance (mL/min) with the lesser of actual and lean
    weight, times 0.85 for Female; NULL for any NULL input or a zero creatinine."""
    weight = F.when(weight_kg.isNull() | lean_bw.isNull(), F.lit(None)) \
              .when(weight_kg < lean_bw, weight_kg).otherwise(lean_bw)
    factor = F.when(sex.isNull(), F.lit(None)).when(sex == "Female", 0.85).otherwise(1.0)
    return F.try_divide((F.lit(140) - age) * weight, scr * 72) * factor


def renal_function(rows: DataFrame, age: str = "age", sex: str = "sex", scr: str = "scr",
                   weight: str = "weight_kg", height: str = "height_cm") -> DataFrame:
    """Add ``lean_bw`` and ``crcl`` (Cockcroft-Gault) to every row."""
    lean = lean_body_weight(F.col(sex), F.col(height))
    out = rows.withColumn("lean_bw", lean)
    return out.withColumn("crcl", creatinine_clearance(F.col(age), F.col(sex), F.col(scr),
                                                       F.col(weight), F.col("lean_bw")))


def time_to_target(infusions: DataFrame, segments: DataFrame, samples: DataFrame, low: float, high: float) -> DataFrame:
    """When each infusion first brought a lab into ``[low, high]``, and at which rate.

    Takes :func:`infusion_summary` rows of one drug, their segments, and numeric
    results of one lab. Samples count from the infusion's start to its stop.
    Returns ``pie_id, drip_count, start_datetime, stop_datetime, samples,
    target_datetime, hours, target_rate``; infusions that never reach the target
    stay, with NULLs.
    """
    keys = ["pie_id", "drip_count"]
    infusions = infusions.select(*keys, "start_datetime", "stop_datetime")
    during = interval_join(samples.filter(F.col("lab_result").isNotNull()), infusions, ["pie_id"], "lab_datetime",
                           "start_datetime", "stop_datetime")
    reached = during.groupBy(*keys).agg(
        F.count_distinct("event_id").alias("samples"),
        F.min(F.when(F.col("lab_result").between(low, high), F.col("lab_datetime"))).alias("target_datetime"))
    begun = F.col("rate_start") <= F.col("target_datetime")
    rates = (reached.join(segments.select(*keys, "rate_start", "med_rate", "segment_seq"), keys)
             .groupBy(*keys, "samples", "target_datetime")
             .agg(F.max_by(F.when(begun, F.col("med_rate")), F.when(begun, F.col("segment_seq"))).alias("target_rate")))
    return infusions.join(rates, keys, "left").select(
        *keys, "start_datetime", "stop_datetime", F.coalesce("samples", F.lit(0)).alias("samples"), "target_datetime",
        elapsed("start_datetime", "target_datetime", "hours").alias("hours"), "target_rate")
