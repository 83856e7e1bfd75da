"""Numbered batches of ids, for pasting into the next extract request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import materialize


def batch_ids(ids: DataFrame, id_col: str = "pie_id", size: int = 1000,
              partitions: int | None = None) -> DataFrame:
    """Put the id at sorted position ``i`` (from 1) in batch ``ceil(i / size)``
    and join each batch's ids with ``;`` in order. Repeated ids are kept.

    Positions are global without a single-task sort: ids are range
    partitioned and written to the shared folder, each partition numbers its
    own rows, and the running total of partition sizes (one row per
    partition) offsets them.
    """
    spark = ids.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a row id as second range key lets copies of one repeated id spread over
    # several partitions instead of landing in one
    x = (ids.select(F.col(id_col).cast("string").alias("_id"))
            .filter(F.col("_id").isNotNull())
            .withColumn("_row", F.monotonically_increasing_id())
            .repartitionByRange(n, "_id", "_row")
            .withColumn("_p", F.spark_partition_id()))
    # written once, so partition sizes and row positions come from the same
    # assignment even if the input would be recomputed differently
    x = materialize(x, "batch_ids")
    sizes = x.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", F.coalesce(
        F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    # one row per partition, so the broadcast side is bounded by ``n``
    x = x.join(F.broadcast(offsets), "_p")
    pos = F.row_number().over(Window.partitionBy("_p").orderBy("_id", "_row")) + F.col("_off")
    x = x.withColumn("batch", F.ceil(pos / F.lit(size)).cast("int"))
    return x.groupBy("batch").agg(F.array_join(F.array_sort(F.collect_list("_id")), ";").alias("ids"))
