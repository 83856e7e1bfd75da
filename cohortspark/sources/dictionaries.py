"""Code dictionaries built from the raw category files, and the drug-class
dictionary built from a drug catalogue.

Raw category files wrap every value in single quotes, may pad values with
spaces, and (for ICD-9) start with one preamble line before the header.
Codes come without dots; the builders insert them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT = ["icd_code", "icd_description", "ccs_code", "ccs_description"]


def _raw_rows(spark: SparkSession, path: str, code_header: str) -> DataFrame:
    """The code lines of a raw category file as four trimmed text fields.

    Lines are parsed as CSV with single quotes; the preamble (fewer than four
    fields) and the header line (whose first field is ``code_header``) are
    dropped by content, so line order never matters.
    """
    schema = "a string, b string, c string, d string"
    opts = {"quote": "'", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select(F.from_csv("value", schema, opts).alias("r")).select("r.*")

    def clean(c: str) -> Column:
        return F.trim(F.translate(F.col(c), "'", ""))

    rows = parsed.select(*[clean(c).alias(n) for c, n in zip("abcd", OUTPUT)])
    return rows.filter(F.col("ccs_description").isNotNull() & (F.col("icd_code") != code_header))


def _dot_after(code: Column, n: int) -> Column:
    return F.concat(F.substring(code, 1, n), F.lit("."), F.substring(code, n + 1, 1 << 20))


def build_icd9_dx(spark: SparkSession, path: str) -> DataFrame:
    """ICD-9 diagnoses: a code longer than 3 characters gets a dot after
    character 3, or after 4 if it starts with ``E`` (a 4-character ``E``
    code gets none)."""
    x = _raw_rows(spark, path, "ICD-9-CM CODE")
    c = F.col("icd_code")
    code = (F.when(c.startswith("E") & (F.length(c) > 4), _dot_after(c, 4))
             .when(~c.startswith("E") & (F.length(c) > 3), _dot_after(c, 3))
             .otherwise(c))
    return x.withColumn("icd_code", code).select(*OUTPUT)


def build_icd9_proc(spark: SparkSession, path: str) -> DataFrame:
    """ICD-9 procedures: a dot after character 2 of every code."""
    x = _raw_rows(spark, path, "ICD-9-CM CODE")
    return x.withColumn("icd_code", _dot_after(F.col("icd_code"), 2)).select(*OUTPUT)


def build_icd10_dx(spark: SparkSession, path: str) -> DataFrame:
    """ICD-10 diagnoses: a dot after character 3 in codes longer than 3."""
    x = _raw_rows(spark, path, "ICD-10-CM CODE")
    c = F.col("icd_code")
    return x.withColumn("icd_code", F.when(F.length(c) > 3, _dot_after(c, 3)).otherwise(c)).select(*OUTPUT)


def build_icd10_proc(spark: SparkSession, path: str) -> DataFrame:
    """ICD-10 procedures: quotes stripped and values trimmed; no dot."""
    return _raw_rows(spark, path, "ICD-10-PCS CODE").select(*OUTPUT)


def build_med_classes(spark: SparkSession, path: str) -> DataFrame:
    """Drug-class dictionary ``med_class, med_name`` from a drug catalogue
    CSV with ``Drug.Catalog`` and ``Generic.Drug.Name`` columns; text is
    unchanged and repeated lines are kept."""
    df = spark.read.options(header="true", escape='"').csv(path)
    return df.select(F.col("`Drug.Catalog`").alias("med_class"), F.col("`Generic.Drug.Name`").alias("med_name"))
