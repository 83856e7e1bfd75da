"""File listing on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """``(name, full path, is folder)`` of the entries directly in ``folder``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), s.getPath().toString(), s.isDirectory()) for s in fs.listStatus(p))


def matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Files directly in ``folder`` whose name contains a match of the regular
    expression ``pattern`` (unanchored); sub-folders are not searched."""
    rx = re.compile(pattern)
    return [path for name, path, is_dir in list_entries(spark, folder)
            if not is_dir and rx.search(name) and not name.startswith((".", "_"))]


def files_with_line_breaks(spark: SparkSession, paths: str | Sequence[str]) -> set[str]:
    """Names of the CSV files in which a quoted field may hold a line break.

    Such a field leaves an odd number of quotes on its first line. Lines are counted
    where they are read, so files without one can still be read in many parts.
    """
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("name"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return {unquote(r.name) for r in lines.filter(quotes % 2 == 1).select("name").distinct().collect()}
