"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.sources.session_tables import work_dir


def connected_components(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(node, component) for every node that has a link; the component is the
    smallest node reachable by links.

    Each round gives a node the smallest label among its neighbours and then
    follows that label's own label, so labels travel twice as far every
    round. A round is two joins and an aggregation with map-side merging, so
    a node linked to a third of all others never gathers its neighbours in
    one place. Rounds are cut off from each other by checkpoints in the
    shared folder, which survive the loss of an executor. No links give no rows.
    """
    work_dir(links.sparkSession)
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    both = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lowered = labels.join(near, labels.node == near.a, "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        target = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = lowered.join(target, "label", "left").select(
            "node", "old", F.least("label", "further").alias("label")
        ).checkpoint()
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
