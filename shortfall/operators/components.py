"""Connected components of a graph, each named by its least node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for each node of ``links``, which has pairs ``a, b``.

    In each round a node takes the least label around it, so does the node
    that its label names, and then every node takes its label's label. Paths
    shorten by doubling, so even long chains need few rounds. Each round is
    written to the checkpoint folder, and all steps are joins and ``min``
    aggregates of narrow rows.
    """
    ways = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    # A node starts with the least of itself and its neighbours: for a star, that is the answer.
    labels = materialize(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")))
    while True:
        offers = (
            ways.join(labels.toDF("a", "offered"), "a").join(labels.toDF("b", "named"), "b")
            .where(F.col("offered") < F.col("named"))
        )
        offers = materialize(
            offers.select(F.explode(F.array("b", "named")).alias("node"), "offered")
            .groupBy("node").agg(F.min("offered").alias("offered"))
        )
        if offers.isEmpty():
            return labels
        taken = materialize(labels.join(offers, "node", "left").select("node", F.least("label", "offered").alias("label")))
        labels = materialize(
            taken.join(taken.toDF("label", "next"), "label").select("node", F.least("label", "next").alias("label"))
        )
