"""Join helpers that handle heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod

from mailtally.workspace import materialize

# Maximum number of tasks a single group is distributed across.
SALT_BUCKETS = 4096

# Broadcast threshold. At two longs per key, this is 32 MB of values.
MAX_BROADCAST_KEYS = 2_000_000


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Join group aggregates onto each row, keeping only groups that satisfy ``having``.

    Rows are salted by ``salt_by``. Each group is aggregated before the shuffle and its result is
    replicated only to the salts present in that group. This spreads hot keys across tasks without
    needlessly replicating small groups. ``rows`` is evaluated twice and should be cheap to read.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"), *agg_exprs)
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize keys (one or two longs) for a semi or anti join with the corpus.

    The keys are counted and, up to ``MAX_BROADCAST_KEYS``, broadcast to avoid shuffling document
    text. Larger key sets fall back to a shuffle join with the same result.
    """
    keys = materialize(keys.distinct())
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
