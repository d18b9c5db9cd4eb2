"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized, which truncates lineage and tolerates executor loss. The joins are
structured so that adaptive query execution (AQE) can handle skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    shiftleft,
    struct,
)

from mailtally.functions.numbers import or_zero
from mailtally.workspace import materialize

# Cap the degree used for ranking, so that the random tie-breaker decides along any long path.
_DEGREE_CAP = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``.

    The label is an arbitrary node of the component. Uses randomised contraction (Bögeholz, Brand
    and Todor, ICDE 2020): each node is mapped to a nearby representative, and the resulting
    self-loops are dropped. No component is ever collected into a single task.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(mappings))
        mappings.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    labels = mappings.pop()
    for representatives in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = representatives.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative by hopping twice to the top-ranked neighbour or itself.

    Nodes are ranked by degree with random tie-breaking, so a star contracts in one iteration.
    """
    endpoints = explode(array("a", "b"))
    degree = least(count("*"), lit(_DEGREE_CAP))
    ranks = (
        edges.select(endpoints.alias("near"))
        .groupBy("near")
        .agg((shiftleft(degree, 32) + F.hash("near", lit(seed))).alias("rank"))
    )
    one_hop = _force_reshuffle(
        edges.withColumn("near", endpoints)
        .join(_force_reshuffle(ranks), "near")
        .withColumn("node", endpoints)
        .groupBy("node")
        .agg(max_by("near", "rank").alias("near"))
    )
    two_hops = one_hop.join(one_hop.toDF("near", "component"), "near")
    return materialize(two_hops.select("node", "component"))


def _force_reshuffle(aggregated: DataFrame) -> DataFrame:
    """Return the same rows in a form that forces a downstream join to shuffle them again.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. A side that
    was just aggregated on the join key would otherwise reuse its existing partitioning.
    """
    return aggregated.select(inline(array(struct("*"))))


def _contract_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    return (
        edges.join(names.toDF("a", "name_a"), "a")
        .join(names.toDF("b", "name_b"), "b")
        .filter(col("name_a") != col("name_b"))
        .select(
            least("name_a", "name_b").alias("a"),
            greatest("name_a", "name_b").alias("b"),
        )
        .distinct()
    )


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Add the ``root`` and its distance in ``hops`` to each ``node``, ``parent`` row of a forest.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own,
    doubling the distance covered.
    """
    paths = materialize(parents.withColumns({"root": col("parent"), "hops": lit(1)}))
    while True:
        ancestors = paths.select("node", "root", "hops").toDF(
            "root", "next_root", "next_hops"
        )
        if paths.join(ancestors, "root", "left_semi").isEmpty():
            return paths
        paths = materialize(
            paths.join(ancestors, "root", "left").select(
                "node",
                "parent",
                coalesce("next_root", "root").alias("root"),
                (col("hops") + or_zero("next_hops")).alias("hops"),
            )
        )
