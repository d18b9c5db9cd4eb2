"""Connected components by alternating large-star and small-star steps.

Implements Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (2014). A step needs only each node's smallest neighbour, so adjacency lists
are never collected. Every pass is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from mailtally.llm.groups import with_group_aggregates
from mailtally.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges (``a``, ``b``) are undirected and may be duplicated. Self-loops and edges with a null
    endpoint are ignored.
    """
    edges = materialize(
        links.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.toDF("node", "near").union(edges.select("low", "high"))
    return (
        with_group_aggregates(neighbours, "node", "near", smallest=F.min("near"))
        .filter(col("near") > col("node"))
        .select(col("near").alias("high"), least("node", "smallest").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    source = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        with_group_aggregates(edges, "high", "low", smallest=F.min("low"))
        .select(source.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return nodes.filter("leaf = 1 AND degree > 1").count() == 0
