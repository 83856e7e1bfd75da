"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``edges`` (columns ``a`` and ``b``, integers).

    In each round every node takes the smallest label among its neighbours, then
    the label of that label's node, so that chains shorten by half or more. Each
    round is written to the shared folder. Nodes without edges have no row.
    """
    both = work.table(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "links")
    labels = work.table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels-0")
    step, changed = 0, True
    while changed:
        step += 1
        heard = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        lower = labels.join(heard, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "heard").alias("near"))
        far = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = work.table(lower.join(far, "near", "left")
                           .select("node", "old", F.least("near", "far").alias("component")), f"labels-{step}")
        changed = not moved.filter("component != old").isEmpty()
        work.drop(f"labels-{step - 1}")
        labels = moved.select("node", "component")
    return labels
