"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); the label is the component's smallest node.

    Each turn gives a node the smallest label among its neighbours, then follows
    that label to its own label, so paths shorten by doubling.  Every turn is
    written out, which keeps the plan short and survives lost executors.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = closer.select(F.col("node").alias("at"), F.col("label").alias("next"))
        turned = materialize(closer.join(jump, F.col("label") == F.col("at")).select("node", "old", F.col("next").alias("label")))
        labels = turned.select("node", "label")
        if turned.where("old != label").isEmpty():
            return labels
