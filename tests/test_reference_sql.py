"""Each study query with reference SQL equals DuckDB's answer at sf0.01 and on the
small tables with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from cohortspark.plans import jobs, reference_sql, studies
from tests.compare import assert_same_rows

TABLES = ["visits", "diagnoses", "lab_results", "infusion_rates", "scheduled_doses", "unit_transfers",
          "service_transfers", "vent_events", "warfarin_notes", "home_medications", "code_dictionary",
          "drug_classes", "blood_products", "surgeries", "vital_signs", "deaths"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, duck, tables_dir, name):
    query = getattr(studies, name, None) or getattr(jobs, name)
    df = query(spark, tables_dir)
    got = df.collect()
    rel = duck.sql(reference_sql.load(name))
    assert list(df.columns) == list(rel.columns)
    assert_same_rows(got, rel.fetchall(), df.columns)
