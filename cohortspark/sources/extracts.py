"""Reading CSV extracts: sets of files stacked by column name, and the typed
fixed layouts.

Spark binds the columns of a multi-file CSV read by position, taking the
header of one file; files whose headers differ would silently swap columns.
So files are grouped by header, each group is read on its own, and groups
are stacked by column name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources.files import files_with_line_breaks, matching_files
from cohortspark.sources.layouts import layout

#: Times in extracts are written ``yyyy/MM/dd HH:mm:ss``; unpadded fields are accepted.
TIME_FORMAT = "yyyy/M/d H:m:s"

#: Field values read as missing.
MISSING_VALUES = ("", "NA")

_READ_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "true",
                 "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE"}


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the header line of one CSV file, plain or compressed.

    Only that line is read, through the file system and without a Spark job."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        plain = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()
    names = next(csv.reader([line or ""], skipinitialspace=True), [])
    return tuple(name.strip() or f"_c{i}" for i, name in enumerate(names))


def _missing_to_null(c: str) -> Column:
    v = F.trim(F.col(f"`{c}`"))
    return F.when(~v.isin(*MISSING_VALUES), v).alias(c)


def read_csv_files(spark: SparkSession, paths: Sequence[str], infer: bool = False) -> DataFrame:
    """Read CSV files with headers, stacked by column name.

    Fields are trimmed; empty fields and ``NA`` become NULL. Columns missing
    from some files are NULL there. With ``infer`` each header group infers
    its own types, otherwise every column is text. Quoted fields may hold line
    breaks; only files that have such fields are read by one task each.
    """
    if not paths:
        raise FileNotFoundError("no files to read")
    spanning = files_with_line_breaks(spark, paths)
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for p in paths:
        groups[csv_header(spark, p), p.rpartition("/")[2] in spanning].append(p)
    parts = []
    for (header, spans), files in groups.items():
        df = (spark.read.options(**_READ_OPTIONS).option("inferSchema", str(infer).lower())
              .option("multiLine", str(spans).lower()).csv(files))
        if not infer:
            df = df.select(*[_missing_to_null(c) for c in header])
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_csv_set(spark: SparkSession, data_dir: str, pattern: str, base: bool = True,
                 check_distinct: bool = True) -> DataFrame:
    """Read every CSV file in ``data_dir`` whose name matches ``pattern``
    (unanchored regular expression, not recursive), stack them by column name
    and drop repeated rows. ``base`` reads every column as text; otherwise
    types are inferred per header group."""
    df = read_csv_files(spark, matching_files(spark, data_dir, pattern), infer=not base)
    return df.distinct() if check_distinct else df


def _typed(c: str, header: str, kind: str) -> Column:
    v = F.col(f"`{header}`")
    if kind == "ts":
        v = F.try_to_timestamp(v, F.lit(TIME_FORMAT))
    elif kind == "int":
        v = v.try_cast("int")
    elif kind == "dbl":
        v = v.try_cast("double")
    return v.alias(c)


def read_extract(spark: SparkSession, data_dir: str, file_pattern: str, kind: str | None = None,
                 check_distinct: bool = True) -> DataFrame:
    """Typed read of one fixed extract layout.

    Reads the files of ``data_dir`` whose names match ``file_pattern``
    (unanchored, not recursive), binds CSV headers to the layout's columns by
    name, parses times and numbers (unparsable values become NULL), keeps
    other columns as text for open layouts, drops repeated rows when
    ``check_distinct``, and then applies the layout's cleaning. ``kind``
    names the layout and defaults to ``file_pattern``; an unknown layout is an
    error. Layout columns that no file has are left out.
    """
    lay = layout(kind or file_pattern)
    files = matching_files(spark, data_dir, file_pattern)
    raw = read_csv_files(spark, files)
    present = set(raw.columns)
    typed = [_typed(c, h, t) for c, h, t in lay.columns if h in present]
    extra = [F.col(f"`{h}`") for h in raw.columns if h not in set(lay.headers)] if lay.open else []
    df = raw.select(*typed, *extra)
    if check_distinct:
        df = df.distinct()
    return lay.clean(df)


def read_extract_all(spark: SparkSession, data_dir: str, patterns: dict[str, str] | None = None,
                     check_distinct: bool = True) -> dict[str, DataFrame]:
    """Read every layout that has files in ``data_dir``.

    ``patterns`` maps layout names to file patterns; by default each layout's
    name is anchored to the start of the file name and must not be followed by
    a letter or by ``_`` and a letter, so ``meds_sched`` takes
    ``meds_sched_1.csv`` but not ``meds_sched_freq_1.csv``.
    """
    from cohortspark.sources.layouts import LAYOUTS

    out = {}
    for name in LAYOUTS:
        pattern = (patterns or {}).get(name, rf"^{name}(?![a-z]|_[a-z])")
        if matching_files(spark, data_dir, pattern):
            out[name] = read_extract(spark, data_dir, pattern, name, check_distinct)
    return out
