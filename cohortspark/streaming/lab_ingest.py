"""Ingest lab extract files as they arrive into one typed lab table.

A file-source stream lists the folder; its checkpoint records which files
were taken, so a restarted job resumes where it stopped and never takes a
file twice. Each micro-batch is parsed with the labs layout, made distinct,
and appended without the rows already in the table, so a batch replayed
after a failure adds nothing twice and the table stays one row per distinct
parsed row across all files. The table is partitioned by result day; only rows of
days that it has already are compared with it. The table keeps the lab name as
charted; read it with :func:`read_lab_table` for lower-cased names.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortspark.sources.extracts import MISSING_VALUES, TIME_FORMAT
from cohortspark.sources.files import list_entries
from cohortspark.sources.layouts import layout

#: Source columns of a labs extract file, in file order.
LAB_FILE_HEADERS = ["PowerInsight Encounter Id", "Clinical Event End Date/Time", "Clinical Event",
                    "Clinical Event Result", "Event ID"]

KEY = ["pie_id", "lab_datetime", "lab", "lab_result"]

#: Partition column of the ingested table: the day of the result time.
DAY = "lab_date"
#: Name of the partition of rows without a time.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
#: Tasks, and so files, that the rows of a day in one batch are dealt to at most.
DAY_PARTS = 4


def _parse(batch: DataFrame) -> DataFrame:
    lay = layout("labs")
    cols = []
    for c, h, kind in lay.columns:
        v = F.col(f"`{h}`")
        v = F.when(~F.trim(v).isin(*MISSING_VALUES), F.trim(v))
        if kind == "ts":
            v = F.try_to_timestamp(v, F.lit(TIME_FORMAT))
        cols.append(v.alias(c))
    return _by_day(batch.select(*cols).withColumn(DAY, F.to_date("lab_datetime")))


def _by_day(rows: DataFrame) -> DataFrame:
    """Distinct rows, dealt to tasks by day, so that a day is written as a few files
    and not as one by every task. A day of any size has several tasks."""
    parts = rows.withColumn("_part", F.pmod(F.hash(*KEY), F.lit(DAY_PARTS))).repartition(DAY, "_part")
    return parts.distinct().drop("_part")


def _written_days(spark: SparkSession, table_dir: str) -> set[date | None]:
    """The days that the table has rows of; None stands for missing times."""
    names = [name.split("=", 1)[1] for name, _, is_dir in list_entries(spark, table_dir) if is_dir and name.startswith(f"{DAY}=")]
    return {None if name == NO_DAY else date.fromisoformat(name) for name in names}


def _in_days(days: set[date | None]) -> Column:
    """Whether a row is of one of ``days``; never NULL."""
    known = F.coalesce(F.col(DAY).isin(*[d for d in days if d is not None]), F.lit(False))
    return known | F.col(DAY).isNull() if None in days else known


def ingest_lab_files(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     headers: Sequence[str] = LAB_FILE_HEADERS, max_files_per_batch: int = 10) -> None:
    """Append every lab file that has arrived in ``source_dir`` and was not
    taken before to the parquet table ``table_dir``, then stop.

    Run it again (on a schedule, or after a stop) to take newer files.
    Files must carry ``headers`` in that order; a file with other headers is
    an error rather than silently swapped columns. Fields may hold line breaks.
    """
    schema = StructType([StructField(h, StringType()) for h in headers])
    stream = (spark.readStream.schema(schema)
              .options(header="true", escape='"', enforceSchema="false", multiLine="true")
              .option("maxFilesPerTrigger", max_files_per_batch)
              .csv(source_dir))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = parsed = _parse(batch).persist()
        try:
            written_days = _written_days(spark, table_dir)
            again = written_days & {r[0] for r in parsed.select(DAY).distinct().collect()} if written_days else set()
            if again:
                written = spark.read.schema(parsed.schema).parquet(table_dir).filter(_in_days(again))
                known = parsed.filter(_in_days(again))
                cond = [known[c].eqNullSafe(written[c]) for c in [DAY, *KEY]]
                rows = parsed.filter(~_in_days(again)).unionByName(_by_day(known.join(written, cond, "left_anti")))
            rows.write.mode("append").partitionBy(DAY).parquet(table_dir)
        finally:
            parsed.unpersist()

    query = (stream.writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_lab_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested lab table with lower-cased lab names."""
    return spark.read.parquet(table_dir).select("pie_id", "lab_datetime", F.lower("lab").alias("lab"), "lab_result")
