"""Load the typed study tables of a folder (one parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cohortspark.session import ship_package


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``.

    Wall-clock timestamps (``timestamp_ntz``) become session-zone timestamps,
    which the operators expect; run sessions in UTC. Selecting ``columns`` here
    lets the scan read only those columns. Executors get this package, which
    some operators need there.
    """
    ship_package(spark)
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    casts = {f.name: F.col(f.name).cast("timestamp")
             for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    return df.withColumns(casts) if casts else df
