"""Incremental lab ingest: files arriving in waves end up as one distinct table."""

import os
import tempfile

from cohortspark.streaming.lab_ingest import DAY_PARTS, LAB_FILE_HEADERS, ingest_lab_files, read_lab_table

HEADER = ",".join(f'"{h}"' for h in LAB_FILE_HEADERS)


def _write(folder, name, rows):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(HEADER + "\n")
        for r in rows:
            fh.write(",".join(f'"{v}"' for v in r) + "\n")


def test_waves_replays_and_missing_times(spark):
    # made-up encounters and results
    base = tempfile.mkdtemp(prefix="cohortspark-ingest-")
    source, table, checkpoint = (os.path.join(base, d) for d in ("arrivals", "table", "checkpoint"))
    os.makedirs(source)
    _write(source, "labs_1.csv", [
        ("e1", "2020/1/1 8:00:00", "Hgb", "9.1", "1"),
        ("e1", "2020/1/1 8:00:00", "Hgb", "9.1", "2"),     # same parsed row, another event id
        ("e2", "", "INR", "1.4", "3"),                     # no time
        ("e2", "2020/1/2 23:59:59", "INR", "2.0", "4")])
    ingest_lab_files(spark, source, table, checkpoint)
    _write(source, "labs_2.csv", [
        ("e1", "2020/1/1 8:00:00", "Hgb", "9.1", "5"),     # already taken in the first wave
        ("e2", "NA", "INR", "1.4", "6"),                   # no time, already taken
        ("e2", "2020/1/3 0:00:00", "INR", "2.2", "7")])
    ingest_lab_files(spark, source, table, checkpoint)
    ingest_lab_files(spark, source, table, checkpoint)     # nothing new
    got = sorted((r.pie_id, str(r.lab_datetime), r.lab, r.lab_result) for r in read_lab_table(spark, table).collect())
    days = sorted(d for d in os.listdir(table) if d.startswith("lab_date="))
    assert days == ["lab_date=2020-01-01", "lab_date=2020-01-02", "lab_date=2020-01-03",
                    "lab_date=__HIVE_DEFAULT_PARTITION__"]
    assert got == [("e1", "2020-01-01 08:00:00", "hgb", "9.1"),
                   ("e2", "2020-01-02 23:59:59", "inr", "2.0"),
                   ("e2", "2020-01-03 00:00:00", "inr", "2.2"),
                   ("e2", "None", "inr", "1.4")]


def test_a_day_is_written_as_few_files(spark):
    # made-up results of three days in one file each; results of a day arrive twice
    base = tempfile.mkdtemp(prefix="cohortspark-ingest-")
    source, table, checkpoint = (os.path.join(base, d) for d in ("arrivals", "table", "checkpoint"))
    os.makedirs(source)
    days = {d: [(f"e{i}", f"2020/1/{d} {i % 24}:00:00", "INR", str(i), str(i)) for i in range(400)] for d in (1, 2, 3)}
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        _write(source, "labs_1.csv", days[1])
        _write(source, "labs_2.csv", days[2])
        ingest_lab_files(spark, source, table, checkpoint)
        files = [f for d in os.listdir(table) if d.startswith("lab_date=") for f in os.listdir(os.path.join(table, d)) if f.endswith(".parquet")]
        _write(source, "labs_3.csv", days[2][:200] + [("new", "2020/1/2 5:00:00", "INR", "1", "1")] + days[3])
        ingest_lab_files(spark, source, table, checkpoint)
    finally:
        spark.conf.set(coalesce, "true")
    assert len(files) <= 2 * DAY_PARTS
    assert read_lab_table(spark, table).count() == read_lab_table(spark, table).distinct().count() == 1201
