"""Families of spellings: connected components of a name-similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.operators.components import connected


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``name, cluster_id`` for every node; ``cluster_id`` is the smallest name in its component.

    ``nodes`` has a column ``name``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Names with no edge are their own cluster.
    """
    labels = connected(edges.toDF("a", "b")).withColumnRenamed("node", "name")
    return nodes.select("name").distinct().join(labels, "name", "left").select(
        "name", F.coalesce("label", "name").alias("cluster_id")
    )


def name_clusters(cost_names: DataFrame, sales_names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Spelling families: every distinct name of either side, linked by similarity candidates.

    Returns ``name, cluster_id, cluster_size, on_cost_list``.
    """
    nodes = cost_names.select("name").unionByName(sales_names.select("name")).distinct()
    edges = candidates.select(F.col("sales_name").alias("src"), F.col("cost_name").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    on_cost = cost_names.select("name", F.lit(True).alias("on_cost_list")).distinct()
    return (
        comp.join(sizes, "cluster_id")
        .join(on_cost, "name", "left")
        .select("name", "cluster_id", "cluster_size", F.coalesce("on_cost_list", F.lit(False)).alias("on_cost_list"))
    )
