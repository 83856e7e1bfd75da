"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC times, adaptive execution with skew-join
#: splitting, and ANSI arithmetic (operators use ``try_divide`` where a zero
#: denominator is expected).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Frees a written query's shuffle files as soon as its table is complete.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of rows that Spark hands to Python at once. Both sides hold them, so that
#: thousands of whole texts in one batch would cost much memory in every task.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def build_session(master: str | None = None, app_name: str = "cohortspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their result tables and cut long lineages there, so every
    executor (and a restarted job) can read them back.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/cohortspark/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str = "stage"):
    """Write ``df`` as parquet under :func:`new_output_dir` and read it back.

    Long chains of ordered scans reference their input more than once; a
    written table cuts the plan there, survives lost executors, and gives the
    optimizer exact sizes for the next step.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Workspace:
    """The folder of one job run: intermediate tables and the result table.

    ``table`` writes a step's rows to the shared folder and reads them back, so
    a lost executor never costs more than one step, and frees the step's
    shuffle files. ``finish`` writes the result and deletes the intermediate
    tables, which this run made itself.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_output_dir(spark, job)
        self._made: list[str] = []
        self._tables: list[str] = []

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the intermediate table ``name`` and read it back."""
        path = self.folder(name)
        self._write(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def by_key(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """As :meth:`table`, with rows dealt to buckets by ``key``: joins on it then
        move only the other side, however often the table is joined."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
        self._cleaned(lambda: df.repartition(parts, key).write.bucketBy(parts, key).format("parquet")
                      .option("path", self.folder(name)).saveAsTable(table))
        self._tables.append(table)
        return self.spark.table(table)

    def folder(self, name: str) -> str:
        """A path for files of this run that are deleted at the end."""
        path = f"{self.path}/{name}"
        self._made.append(path)
        return path

    def drop(self, name: str) -> None:
        """Delete one intermediate table that no later step reads."""
        path = f"{self.path}/{name}"
        if path in self._made:
            self._made.remove(path)
            self._delete(path)

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result, delete the intermediate tables, return the result."""
        path = f"{self.path}/result"
        self._write(df, path)
        for table in self._tables:
            self.spark.sql(f"DROP TABLE {table}")
        for made in self._made:
            self._delete(made)
        self._made, self._tables = [], []
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, df: DataFrame, path: str) -> None:
        self._cleaned(lambda: df.write.parquet(path))

    def _cleaned(self, write: Callable[[], None]) -> None:
        wanted = dict([(SHUFFLE_CLEANUP, "true"), BATCH_BYTES])
        previous = {key: self.spark.conf.get(key) for key in wanted}
        try:
            for key, value in wanted.items():
                self.spark.conf.set(key, value)
            write()
        finally:
            for key, value in previous.items():
                self.spark.conf.set(key, value)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers.

    Operators with pandas UDFs need it on the executors. When the package is
    not installed there, this zips it once per application and adds it with
    ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cohortspark-py-"), "cohortspark.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
