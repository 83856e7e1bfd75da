"""Plan checks: no Cartesian products, no row-at-a-time Python UDFs, and no
window over a whole fact table in one partition."""

import os
import re

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortspark.plans import jobs, studies

#: A window whose rows all come from one partition.
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\n.*Sort \[.*\n.*Exchange SinglePartition")

QUERIES = ["unit_stays", "service_stays", "vent_episodes", "lab_runtime", "trailing_count", "lab_changes",
           "within_intervals", "trapezoid_auc", "diagnosis_flags", "outpatient_med_flags", "classes_of_meds",
           "select_infusions", "renal_function", "numeric_summary", "rank_sum", "kruskal_wallis",
           "pregnancy_exclusion", "icu_infusion_exposure", "service_transfers_overlap", "inr_time_in_range"]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, data_dir, name):
    fn = getattr(studies, name, None) or getattr(jobs, name)
    df = fn(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    # only names that are real patterns are compared with every drug
    assert plan.count("NestedLoopJoin") == (name == "classes_of_meds")
    assert not UNPARTITIONED_WINDOW.search(plan), "window without partition keys"


def test_the_window_check_finds_an_unpartitioned_window(spark):
    df = spark.range(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(df._jdf.queryExecution().executedPlan().toString())


def test_parquet_scans_are_pruned(spark, data_dir):
    df = studies.lab_changes(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("event_id" not in cols for cols in scans)
