"""INR time in range equals a pandas recomputation from the same tables."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from cohortspark.operators import notes
from cohortspark.plans import jobs

NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _number(text):
    return float(text.strip()) if isinstance(text, str) and NUMBER.match(text) else np.nan


def _expected(spark, tables):
    goals = notes.inr_goals(spark.read.parquet(f"{tables}/warfarin_notes.parquet")).toPandas()
    goals = goals.groupby("pie_id", dropna=False).agg(goal_low=("goal_low", "min"), goal_high=("goal_high", "max"))
    goals = goals.dropna().reset_index()
    labs = pd.read_parquet(f"{tables}/lab_results.parquet")
    labs = labs[(labs["lab"].str.lower() == "inr") & labs["lab_datetime"].notna()].copy()
    labs["v"] = labs["lab_result"].map(_number)
    out = {}
    for pie, g in labs.merge(goals, on="pie_id").groupby("pie_id"):
        g = g.sort_values(["lab_datetime", "v"], na_position="first")
        t = g["lab_datetime"].astype("int64").to_numpy() / 3.6e9
        dur = np.diff(t, prepend=t[0])
        total = t[-1] - t[0]
        inside = (g["v"] >= g["goal_low"]) & (g["v"] <= g["goal_high"])
        goal_time = float(dur[inside.to_numpy()].sum())
        out[pie] = (g["goal_low"].iloc[0], g["goal_high"].iloc[0], total, goal_time,
                    goal_time / total if total else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inr_time_in_range_matches_pandas(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = {r.pie_id: (r.goal_low, r.goal_high, r.total_dur, r.time_goal, r.perc_time)
           for r in jobs.inr_time_in_range(spark, tables).collect()}
    want = _expected(spark, tables)
    assert want and set(got) == set(want)
    for pie, row in want.items():
        for a, b in zip(got[pie], row):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)
