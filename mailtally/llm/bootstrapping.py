"""Entity set expansion by bootstrapping from seed entities and their context patterns.

Instances and lexical patterns form a bipartite graph. As in Snowball (Agichtein and Gravano, 2000),
a pattern's confidence comes from the instances it matches, and an instance's from the accepted
patterns that match it. Every step is a Spark join and aggregation over the whole graph.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, product, struct

from mailtally.workspace import materialize


@dataclass(frozen=True)
class BootstrapSettings:
    """Limits on confidence propagation from the seeds.

    A pattern needs ``min_support`` distinct known instances of one kind, and patterns and instances
    need ``min_confidence``. ``max_iterations`` limits semantic drift.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    max_iterations: int = 4


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    seed_patterns: DataFrame,
    settings: BootstrapSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and the non-seed instances they discover.

    ``edges`` pairs each ``value`` with its context ``pattern``. Pairs are deduplicated so that
    duplicate documents do not inflate confidence. ``seeds`` and ``seed_patterns`` assign a ``kind``
    and ``confidence`` to values and patterns respectively. Both results also have these columns.
    """
    edges = materialize(edges.select("value", "pattern").distinct())
    seeds = materialize(_likeliest_kind(seeds, "value"))
    non_seed_edges = materialize(edges.join(seeds, "value", "anti"))
    # Patterns that match only seeds cannot discover new instances.
    candidate_patterns = materialize(non_seed_edges.select("pattern").distinct())
    edges = materialize(edges.join(candidate_patterns, "pattern", "semi"))

    patterns = seed_patterns
    discovered = seeds.limit(0)
    count = 0
    for _ in range(settings.max_iterations):
        scored = _score_patterns(edges, seeds.unionByName(discovered), settings)
        patterns = materialize(
            _likeliest_kind(scored.unionByName(seed_patterns), "pattern")
        )
        discovered = materialize(_score_instances(non_seed_edges, patterns))
        count, previous_count = discovered.count(), count
        if count == previous_count:
            break
    return patterns, discovered


def _score_patterns(
    edges: DataFrame, known: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score and filter patterns by mean confidence in their top kind, with a pseudocount of one."""
    by_kind = (
        edges.join(known, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.count("*").alias("support"),
            F.round(F.sum("confidence"), 9).alias("trust"),
        )
    )
    top = F.max(struct("trust", "kind", "support")).alias("top")
    return (
        by_kind.groupBy("pattern")
        .agg(top, (F.max("trust") / (F.sum("support") + 1)).alias("confidence"))
        .filter(
            col("top.kind").isNotNull() & (col("top.support") >= settings.min_support)
        )
        .select("pattern", "top.kind", "confidence")
        .filter(col("confidence") >= settings.min_confidence)
    )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score instances by noisy-OR: the probability that at least one matching pattern is right."""
    confidence = F.round(1 - product(1 - col("confidence")), 9).alias("confidence")
    by_kind = edges.join(patterns, "pattern").groupBy("value", "kind").agg(confidence)
    return _likeliest_kind(by_kind, "value")


def _likeliest_kind(df: DataFrame, key: str) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return df.groupBy(key).agg(best).select(key, "best.kind", "best.confidence")
