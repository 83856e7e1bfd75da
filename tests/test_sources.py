"""CSV records that span lines, in files made up for the tests."""

import os

import pytest

from cohortspark.sources.extracts import read_csv_set, read_extract
from cohortspark.sources.recompress import read_csv_text, recompress_csv
from cohortspark.streaming import lab_ingest

#: A note with a line break, a quote and a comma in one field.
NOTE = 'see "lab",\nrepeat it'
HEADER = ",".join(lab_ingest.LAB_FILE_HEADERS)


@pytest.fixture()
def folder(scratch):
    quoted = NOTE.replace('"', '""')
    for name, lines in {"labs 1": [f'1,2017/01/02 03:04:05,Hgb,"{quoted}",7', "2,2017/01/02 03:04:05,Hgb,9.5,8"],
                        "labs 2": ["3,2017/01/02 03:04:05,Hgb,10,9"]}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write("\n".join([HEADER, *lines]) + "\n")
    return scratch


def test_line_breaks_stay_in_their_field(spark, folder):
    assert {r.lab_result for r in read_extract(spark, folder, "labs").collect()} == {NOTE, "9.5", "10"}
    rows = read_csv_set(spark, folder, "labs").collect()
    assert len(rows) == 3 and NOTE in {r["Clinical Event Result"] for r in rows}


def test_line_breaks_survive_recompression(spark, folder, scratch):
    target = os.path.join(scratch, "packed")
    recompress_csv(spark, folder, target)
    again = recompress_csv(spark, target, os.path.join(scratch, "plain"), compress=False)
    assert sorted(map(str, again.collect())) == sorted(map(str, read_csv_text(spark, folder).collect()))
    assert NOTE in {r["Clinical Event Result"] for r in again.collect()}


def test_line_breaks_survive_the_ingest(spark, folder, scratch):
    table = os.path.join(scratch, "table")
    lab_ingest.ingest_lab_files(spark, folder, table, os.path.join(scratch, "checkpoint"))
    assert {r.lab_result for r in lab_ingest.read_lab_table(spark, table).collect()} == {NOTE, "9.5", "10"}
