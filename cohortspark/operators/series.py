"""Ordered scans over keyed series that stay parallel when one series is huge.

A window partitioned by the series key alone sends a whole series to a single
task, and one encounter can hold a large share of all rows. The helpers here
partition by (series key, bucket of the ordering value) instead. Each bucket is
scanned on its own; a small table with one row per series and bucket carries
values across bucket edges and is joined back on the same keys, so the large
side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortspark.functions.time import DAY_MICROS

BUCKET = "_bucket"
_FIRST = "_is_first"
_LAST = "_is_last"


class Series:
    """How rows group into series and how they are ordered.

    ``bucket`` is a column that never decreases along the order; rows of one
    series and bucket are scanned by one task.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], bucket: Column):
        self.keys = list(keys)
        self.order = list(order)
        self.bucket = bucket

    @classmethod
    def by_time(cls, keys: Sequence[str], time_col: str, tiebreak: Sequence[str] = (),
                bucket_micros: int = DAY_MICROS) -> "Series":
        """Series ordered by a timestamp, bucketed into fixed spans (default one day)."""
        bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_micros))
        return cls(keys, [time_col, *tiebreak], bucket)

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BUCKET).orderBy(*self.order)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-series tables on their keys, NULL keys matching each other.

    Meant for the small tables of one row per series (summaries, starts);
    the key columns appear once, from the left side.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


#: Bucket of rows whose ordering value is NULL; they sort first, as NULLs do.
_NULL_BUCKET = -(1 << 62)


def _surrogate_keys(df: DataFrame, series: Series) -> tuple[DataFrame, list[str]]:
    """Add non-NULL stand-ins for the series keys and the bucket.

    Each key becomes its text form (empty for NULL) plus a NULL flag, so a
    NULL key still forms its own series, and the bucket of a NULL ordering
    value sorts first. Because these columns can never be NULL, joining on
    them adds no inferred filters, and both sides of a scan share one shuffle
    of the data.
    """
    cols: dict[str, Column] = {}
    skeys: list[str] = []
    for i, k in enumerate(series.keys):
        cols[f"_sk{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        cols[f"_sn{i}"] = F.col(k).isNull()
        skeys += [f"_sk{i}", f"_sn{i}"]
    cols[BUCKET] = F.coalesce(series.bucket.cast("long"), F.lit(_NULL_BUCKET))
    return df.withColumns(cols), skeys


def scan(df: DataFrame, series: Series, *,
         prev: Mapping[str, str] | None = None,
         next: Mapping[str, str] | None = None,
         cumsum: Mapping[str, str] | None = None,
         ffill: Mapping[str, str] | None = None,
         head: Mapping[str, str] | None = None,
         keep_bucket: bool = False) -> DataFrame:
    """Add ordered-scan columns to every row of ``df``.

    Each mapping is ``{output column: source column}``:

    - ``prev`` / ``next``: the source value of the previous / next row of the
      series (NULL at the ends), like ``lag`` / ``lead``.
    - ``cumsum``: running sum of the source up to and including the row
      (NULLs add nothing; NULL only while every value so far is NULL).
    - ``ffill``: the latest non-NULL source value up to and including the row.
    - ``head``: the source value of the series' first row.

    Rows whose order values tie exactly are taken in an arbitrary but
    consistent order. Rows with a NULL series key form their own series.
    """
    prev, nxt, csum = dict(prev or {}), dict(next or {}), dict(cumsum or {})
    fill, hd = dict(ffill or {}), dict(head or {})
    x, keys = _surrogate_keys(df, series)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*series.order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local: dict[str, Column] = {
        _FIRST: F.lag(F.lit(1)).over(w).isNull(),
        _LAST: F.lead(F.lit(1)).over(w).isNull(),
    }
    for out, src in prev.items():
        local[out] = F.lag(src).over(w)
    for out, src in nxt.items():
        local[out] = F.lead(src).over(w)
    for out, src in csum.items():
        local[out] = F.sum(src).over(upto)
    for out, src in fill.items():
        local[out] = F.last(src, ignorenulls=True).over(upto)
    x = x.withColumns(local)

    # One row per series and bucket: the values at its first and last rows,
    # its total and its last non-NULL value. These are partial aggregates, so
    # only one row per map task, series and bucket is shuffled.
    order = F.struct(*series.order)
    first_src = sorted(set(nxt.values()) | set(hd.values()))
    last_src = sorted(set(prev.values()))
    aggs: list[Column] = []
    if first_src:
        aggs.append(F.min_by(F.struct(*first_src), order).alias("_fv"))
    if last_src:
        aggs.append(F.max_by(F.struct(*last_src), order).alias("_lv"))
    for out, src in csum.items():
        aggs.append(F.sum(src).alias(f"_tot_{out}"))
    for out, src in fill.items():
        aggs.append(F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order)).alias(f"_ff_{out}"))
    edges = x.groupBy(*keys, BUCKET).agg(*aggs)

    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry: dict[str, Column] = {}
    if prev:
        carry["_bp"] = F.lag("_lv").over(wb)
    if nxt:
        carry["_bn"] = F.lead("_fv").over(wb)
    if hd:
        carry["_hd"] = F.first("_fv").over(whole)
    for out in csum:
        carry[f"_off_{out}"] = F.sum(f"_tot_{out}").over(before)
    for out in fill:
        carry[f"_cf_{out}"] = F.last(f"_ff_{out}", ignorenulls=True).over(before)
    edges = edges.withColumns(carry).select(*keys, BUCKET, *carry.keys())

    y = x.join(edges, [*keys, BUCKET], "left")
    fixes: dict[str, Column] = {}
    for out, src in prev.items():
        fixes[out] = F.when(F.col(_FIRST), F.col("_bp")[src]).otherwise(F.col(out))
    for out, src in nxt.items():
        fixes[out] = F.when(F.col(_LAST), F.col("_bn")[src]).otherwise(F.col(out))
    for out in csum:
        local_sum, offset = F.col(out), F.col(f"_off_{out}")
        fixes[out] = F.when(local_sum.isNull() & offset.isNull(), local_sum).otherwise(
            F.coalesce(local_sum, F.lit(0)) + F.coalesce(offset, F.lit(0)))
    for out in fill:
        fixes[out] = F.coalesce(F.col(out), F.col(f"_cf_{out}"))
    for out, src in hd.items():
        fixes[out] = F.col("_hd")[src]
    y = y.withColumns(fixes).drop(_FIRST, _LAST, *carry.keys(), *keys)
    return y if keep_bucket else y.drop(BUCKET)


def number_runs(df: DataFrame, series: Series, label: str, out: str = "_run",
                null_breaks: bool = False, ahead: Mapping[str, str] | None = None) -> DataFrame:
    """Number runs of consecutive equal ``label`` values per series, from 1.

    A run starts at the first row of a series and wherever the label differs
    from the previous row's (NULLs equal each other unless ``null_breaks``,
    in which case a NULL label always starts a run of its own). One pass: each
    bucket counts its inner changes, and the bucket table decides whether each
    bucket's first row starts a run and adds the counts of earlier buckets.

    ``ahead`` maps output columns to source columns: the last row of a run gets
    the source value of the next run's first row, all other rows NULL.
    """
    ahead = dict(ahead or {})

    def starts(cur: Column, before: Column) -> Column:
        if null_breaks:
            return cur.isNull() | before.isNull() | (cur != before)
        return ~cur.eqNullSafe(before)

    x, keys = _surrogate_keys(df, series)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*series.order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumns({
        _FIRST: F.lag(F.lit(1)).over(w).isNull(),
        _LAST: F.lead(F.lit(1)).over(w).isNull(),
        "_chg": F.when(F.lag(F.lit(1)).over(w).isNull(), F.lit(0))
                 .otherwise(starts(F.col(label), F.lag(label).over(w)).cast("int")),
        **{name: F.when(F.lead(F.lit(1)).over(w).isNotNull() & starts(F.lead(label).over(w), F.col(label)),
                        F.lead(source).over(w)) for name, source in ahead.items()},
    })
    x = x.withColumn("_inner", F.sum("_chg").over(upto))
    edges = x.filter(F.col(_FIRST) | F.col(_LAST)).groupBy(*keys, BUCKET).agg(
        F.first(F.when(F.col(_FIRST), F.struct(F.col(label).alias("v"), *[F.col(source).alias(f"_of{name}")
                                                                          for name, source in ahead.items()])),
                ignorenulls=True).alias("_fl"),
        F.first(F.when(F.col(_LAST), F.struct(F.col(label).alias("v"))), ignorenulls=True).alias("_ll"),
        F.max(F.when(F.col(_LAST), F.col("_inner"))).alias("_inner_total"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    first_flag = F.when(F.lag(F.lit(1)).over(wb).isNull(), F.lit(1)).otherwise(
        starts(F.col("_fl.v"), F.lag("_ll").over(wb)["v"]).cast("int"))
    edges = edges.withColumn("_ff", first_flag)
    edges = edges.withColumn("_off", F.coalesce(
        F.sum(F.col("_inner_total") + F.col("_ff")).over(wb.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    carried = [F.when(F.lead("_ff").over(wb) == 1, F.lead("_fl").over(wb)).alias("_nl")] if ahead else []
    edges = edges.select(*keys, BUCKET, "_ff", "_off", *carried)
    y = x.join(edges, [*keys, BUCKET], "left")
    y = y.withColumns({
        out: (F.col("_off") + F.col("_ff") + F.col("_inner")).cast("long"),
        **{name: F.when(F.col(_LAST), F.col("_nl")[f"_of{name}"]).otherwise(F.col(name)) for name in ahead},
    })
    return y.drop(_FIRST, _LAST, "_chg", "_inner", "_ff", "_off", "_nl", BUCKET, *keys)


#: Aggregates over a frame that follow from those over its two parts.
_MERGES: dict[Callable[..., Column], Callable[[Column, Column], Column]] = {
    F.count: lambda a, b: a + b,
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


def trailing(df: DataFrame, keys: Sequence[str], time_col: str, span_micros: int,
             aggs: Mapping[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Aggregates over the trailing time frame ``[t - span, t]`` of every row.

    ``aggs`` maps output names to an aggregate function and its column, e.g.
    ``{"highest": (F.max, F.col("value"))}``. Ties at ``t`` and at ``t - span``
    are inside the frame.

    Rows are bucketed by ``span`` and copied, ``span`` later, into the next
    bucket. The frame of a row is then the rows of its bucket up to it and the
    copies from it on. Both are running aggregates, so counts, sums, means,
    minima and maxima take time in line with the rows, however dense a series
    is. Other aggregates read the whole frame again for every row.
    """
    x = (df.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
           .withColumn("_at", F.unix_micros(F.col(time_col)) + F.col("_copy") * F.lit(span_micros))
           .withColumn(BUCKET, F.floor(F.col("_at") / F.lit(span_micros)))
           .withColumn("_t", F.unix_micros(F.col(time_col))))
    part = Window.partitionBy(*keys, BUCKET)
    up_to = (Window.unboundedPreceding, Window.currentRow)
    own, copies = part.orderBy("_at").rangeBetween(*up_to), part.orderBy(F.desc("_at")).rangeBetween(*up_to)
    frame = part.orderBy("_t").rangeBetween(-span_micros, 0)

    def over_frame(agg: Callable[[Column], Column], value: Column) -> Column:
        if agg in (F.avg, F.mean):
            return F.try_divide(over_frame(F.sum, value), over_frame(F.count, value))
        if agg not in _MERGES:
            return agg(value).over(frame)
        return _MERGES[agg](agg(F.when(F.col("_copy") == 0, value)).over(own),
                            agg(F.when(F.col("_copy") == 1, value)).over(copies))

    out = x.withColumns({name: over_frame(agg, value) for name, (agg, value) in aggs.items()})
    return out.filter(F.col("_copy") == 0).drop("_t", "_at", "_copy", BUCKET)


def trapezoid(df: DataFrame, keys: Sequence[str], x: str, y: str,
              bucket_width: float = 720.0, out: str = "auc") -> DataFrame:
    """Area under the piecewise-linear curve of ``y`` over ``x`` per series.

    Values at the same ``x`` are averaged first (NULLs skipped); NULL values
    inside a series are bridged by the line between their neighbours. The area
    is NULL when the value at the first or last ``x`` is NULL, or the series
    has fewer than two distinct ``x``. Returns one row per series.

    The rows are shuffled once, by series and bucket of ``x``. Each bucket gives
    its own area and its end points, and only those meet per series.
    """
    def between(a: Column, b: Column) -> Column:
        return (b["x"] - a["x"]) * (b["y"] + a["y"]) / 2

    bucketed = (df.select(*keys, F.col(x).alias("_x"), F.col(y).alias("_y"), F.floor(F.col(x) / F.lit(float(bucket_width))).alias(BUCKET))
                  .repartition(*keys, BUCKET))
    pts = bucketed.groupBy(*keys, BUCKET, "_x").agg(F.avg("_y").alias("_y")).withColumn(
        "_pt", F.when(F.col("_y").isNotNull(), F.struct(F.col("_x").alias("x"), F.col("_y").alias("y"))))
    before = Window.partitionBy(*keys, BUCKET).orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    parts = pts.withColumn("_before", F.last("_pt", ignorenulls=True).over(before)).groupBy(*keys, BUCKET).agg(
        F.sum(between(F.col("_before"), F.col("_pt"))).alias("_inner"),
        F.min("_pt").alias("_first"), F.max("_pt").alias("_last"),
        F.min_by(F.col("_y").isNotNull(), "_x").alias("_starts"), F.max_by(F.col("_y").isNotNull(), "_x").alias("_ends"),
        F.count(F.lit(1)).alias("_nx"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = parts.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).groupBy(*keys).agg(
        F.sum(F.coalesce("_inner", F.lit(0.0)) + F.coalesce(between(F.col("_before"), F.col("_first")), F.lit(0.0))).alias("_area"),
        F.min_by("_starts", BUCKET).alias("_starts"), F.max_by("_ends", BUCKET).alias("_ends"), F.sum("_nx").alias("_nx"))
    return whole.select(*keys, F.when(F.col("_starts") & F.col("_ends") & (F.col("_nx") >= 2), F.col("_area")).alias(out))


def interval_join(events: DataFrame, intervals: DataFrame, keys: Sequence[str],
                  time_col: str, start_col: str, stop_col: str, how: str = "inner",
                  bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Join each event to the intervals of its key that contain its time, ends included.

    The join key is extended with a time bucket: each interval is listed once
    per bucket it overlaps and each event sits in one bucket, so every
    (event, interval) match is found exactly once, a key with many rows is
    spread over many tasks, and pairs that cannot overlap are never formed.
    ``how`` is ``inner`` (one output row per match, interval columns kept) or
    ``left_semi`` (each event once if any interval contains it). Events or
    intervals with NULL times never match.
    """
    ev = events.withColumn(BUCKET, F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_micros)))
    lo = F.floor(F.unix_micros(F.col(start_col)) / F.lit(bucket_micros))
    hi = F.floor(F.unix_micros(F.col(stop_col)) / F.lit(bucket_micros))
    iv = (intervals.filter(F.col(start_col).isNotNull() & F.col(stop_col).isNotNull()
                           & (F.col(start_col) <= F.col(stop_col)))
                   .withColumn(BUCKET, F.explode(F.sequence(lo, hi))))
    renamed = iv.select(*[F.col(c).alias(f"_iv_{c}") for c in iv.columns])
    cond = [ev[k] == renamed[f"_iv_{k}"] for k in [*keys, BUCKET]]
    cond += [ev[time_col] >= renamed[f"_iv_{start_col}"], ev[time_col] <= renamed[f"_iv_{stop_col}"]]
    joined = ev.join(renamed, cond, how)
    if how == "left_semi":
        return joined.drop(BUCKET)
    keep = [c for c in intervals.columns if c not in keys and c not in events.columns]
    return joined.select(*[ev[c] for c in events.columns],
                         *[F.col(f"_iv_{c}").alias(c) for c in keep])
