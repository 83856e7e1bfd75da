"""Snapshots of named tables: write a set of tables to a folder and load
them back by name."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.files import list_entries


def save_tables(tables: Mapping[str, DataFrame], target_dir: str, pattern: str = ".*") -> list[str]:
    """Write each table whose name matches ``pattern`` (unanchored) as parquet
    to ``target_dir/name``, replacing an earlier snapshot of that name.
    Returns the names written."""
    rx = re.compile(pattern)
    written = []
    for name, df in tables.items():
        if rx.search(name):
            df.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/{name}")
            written.append(name)
    return written


def load_tables(spark: SparkSession, target_dir: str, register_views: bool = False) -> dict[str, DataFrame]:
    """Load every snapshot in ``target_dir`` under its folder name, optionally
    as temporary views."""
    out = {}
    for name, path, is_dir in list_entries(spark, target_dir):
        if is_dir and not name.startswith((".", "_")):
            out[name] = spark.read.parquet(path)
            if register_views:
                out[name].createOrReplaceTempView(name)
    return out
