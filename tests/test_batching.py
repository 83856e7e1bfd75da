"""Batching when one id repeats far more than others."""

import math

from cohortspark.operators import batching


def test_batches_of_a_hot_id_match_a_sorted_list(spark):
    # one id holds most rows; the rest are unique
    ids = ["hot"] * 900 + [f"id{i:03d}" for i in range(100)] + [None] * 5
    df = spark.createDataFrame([(i,) for i in ids], "pie_id string")
    size = 64
    got = {r.batch: r.ids for r in batching.batch_ids(df, size=size, partitions=8).collect()}
    kept = sorted(i for i in ids if i is not None)
    want = {b + 1: ";".join(kept[b * size:(b + 1) * size]) for b in range(math.ceil(len(kept) / size))}
    assert got == want
