"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component as ``component``, for edges ``a``, ``b``.

    Every node takes the smallest label among its neighbours and then its label's own
    label, so paths shorten by half in each round; rounds end when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(),
                  "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        moved = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("old"),
                         F.least("component", "near").alias("component")))
        step = moved.select(F.col("node").alias("at"), F.col("component").alias("further"))
        after = stored(moved.join(step, moved.component == step.at)
                       .select("node", "old", F.least("component", "further").alias("component")),
                       "labels")
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
