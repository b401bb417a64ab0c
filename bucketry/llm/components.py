"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry.session import freeze


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is named by its smallest node. Every node takes the smallest label among itself
    and its neighbours and then the label of that label, so the longest path halves with each
    pass; labels are stored between passes. Nothing but a count reaches the driver.
    """
    edges = edges.where("a <> b").select("a", "b")
    both = freeze(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = freeze(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("was"), F.least("label", "near").alias("label")
        )
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        after = freeze(
            lower.join(parents, "label", "left").select("node", "was", F.least("label", "above").alias("label")),
            "labels",
        )
        if after.where("label <> was").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after.select("node", "label")
