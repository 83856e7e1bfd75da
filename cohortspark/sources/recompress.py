"""Rewrite a CSV table compressed or expanded, without changing any value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.files import files_with_line_breaks

_KEEP_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, source: str) -> DataFrame:
    """Every column as text, spaces and line breaks in fields kept; an empty field
    is NULL and a quoted empty field is an empty string."""
    spans = bool(files_with_line_breaks(spark, source))
    return spark.read.options(**_KEEP_TEXT).option("multiLine", str(spans).lower()).csv(source)


def recompress_csv(spark: SparkSession, source: str, target: str, compress: bool = True) -> DataFrame:
    """Rewrite the CSV table at ``source`` into the new folder ``target``,
    gzip-compressed or plain, with the same header and values; the source is
    left untouched. Returns the rewritten table read back."""
    df = read_csv_text(spark, source)
    (df.write.options(**_KEEP_TEXT).option("compression", "gzip" if compress else "none")
       .mode("errorifexists").csv(target))
    return read_csv_text(spark, target)
