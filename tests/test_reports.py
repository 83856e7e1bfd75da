"""Report tables against the same tables made for each split alone."""

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import reports
from tests.compare import assert_same_rows

#: Made-up subjects: split ``c`` has one group only, one subject has no split.
ROWS = [("x", "a", 1.0, "m"), ("x", "a", 2.5, "f"), ("x", "a", 4.0, "m"), ("y", "a", 3.0, "f"), ("y", "a", 7.0, "f"),
        ("y", "a", None, "m"), ("x", "b", 5.0, "m"), ("x", "b", 6.0, None), ("y", "b", 1.0, "f"), ("y", "b", 2.0, "m"),
        ("x", "c", 3.0, "m"), ("x", "c", 4.0, "f"), ("x", "c", 9.0, "f"), ("y", None, 8.0, "m"), (None, "a", 8.0, "m")]


@pytest.mark.parametrize("cram", [False, True])
def test_each_split_equals_its_own_table(spark, cram):
    df = spark.createDataFrame(ROWS, "group string, ward string, age double, sex string")
    whole = reports.summary_table_by(df, "ward", ["age"], ["sex"], cram=cram)
    rows = whole.collect()
    assert {r.split for r in rows} == {"a", "b", "c"}
    for ward in "abc":
        alone = reports.summary_table(df.filter(F.col("ward") == ward), ["age"], ["sex"], cram=cram)
        got = [tuple(r[c] for c in alone.columns) for r in rows if r.split == ward]
        assert_same_rows(got, alone.collect(), alone.columns)
    assert all(r.p_value is None and r.group == "x" for r in rows if r.split == "c")


def test_summary_table_cells(spark):
    df = spark.createDataFrame([r for r in ROWS if r[1] == "a"], "group string, ward string, age double, sex string")
    cells = {(r.block, r.variable, r.group): r.cell for r in reports.summary_table(df, ["age"], ["sex"]).collect()}
    assert cells == {("n", "n", "x"): "3", ("n", "n", "y"): "3",
                     ("n (%)", "sex", "x"): "2 (66.7)", ("n (%)", "sex", "y"): "1 (33.3)",
                     ("mean (sd)", "age", "x"): "2.50 (1.50)", ("mean (sd)", "age", "y"): "5.00 (2.83)",
                     ("median [IQR]", "age", "x"): "2.50 [1.75, 3.25]", ("median [IQR]", "age", "y"): "5.00 [4.00, 6.00]"}
