"""Join and union helpers for skewed data, where one key may hold a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from mailtally.functions.numbers import or_zero
from mailtally.workspace import materialize

# Maximum number of hot keys handled separately, and maximum size of their broadcast rows.
HOT_KEYS = 5_000
MAX_BROADCAST_BYTES = 64 << 20

# Keys with fewer rows than this do not cause significant skew.
MIN_HOT_ROWS = 1_000

# For rows that are exploded roughly tenfold within a task: the target number of rows per task, and
# the largest group allowed in a single task.
ROWS_PER_TASK = 100_000
MAX_LOCAL_GROUP = 10_000

# Maximum size of a broadcast Bloom filter, in 64-bit words.
FILTER_WORDS = 1 << 20


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular-key rows and hot-key rows (``None`` if there are no hot keys).

    A regular key has fewer than ``MIN_HOT_ROWS`` rows or less than ``1 / HOT_KEYS`` of all rows.
    Only key hashes are counted, and at most ``HOT_KEYS`` of them are collected to the driver.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    counts = hashed.groupBy("_hash").count().filter(col("count") >= MIN_HOT_ROWS)
    hot_hashes = [
        str(key_hash) for key_hash, _ in counts.orderBy(desc("count")).take(HOT_KEYS)
    ]
    if not hot_hashes:
        return rows, None
    is_hot = expr(f"_hash IN ({', '.join(hot_hashes)})")
    return hashed.filter(~is_hot).drop("_hash"), hashed.filter(is_hot).drop("_hash")


def skew_left_join(
    rows: DataFrame, table: DataFrame, key: str, weight: str
) -> DataFrame:
    """Left-join rows to a lookup table that is unique on ``key``, avoiding skew from hot keys.

    ``weight`` names the column of ``table`` that holds each key's row count. Rows with hot keys use
    a broadcast join and, like rows with a null key, are never shuffled. Only regular keys, as
    defined in ``split_hot_keys``, go through the shuffle join.

    Adaptive query execution cannot replace this: it does not split a skewed join whose other side
    was just aggregated on the same key.
    """
    value_cols = [name for name in table.columns if name != key]
    joined = rows.join(
        _select_broadcast_rows(table, key, weight).withColumn("_is_hot", lit(True)),
        key,
        "left",
    )
    skips_shuffle = coalesce("_is_hot", isnull(key))
    shuffle_joined = (
        joined.filter(~skips_shuffle).select(rows.columns).join(table, key, "left")
    )
    return union_all([joined.filter(skips_shuffle), shuffle_joined]).select(
        *rows.columns, *value_cols
    )


def skew_anti_join(
    rows: DataFrame, table: DataFrame, key: str, weight: str
) -> DataFrame:
    """Anti-join counterpart of ``skew_left_join``: drop hot-key rows before any shuffle."""
    return rows.join(_select_broadcast_rows(table, key, weight), key, "left_anti").join(
        table, key, "left_anti"
    )


def _select_broadcast_rows(table: DataFrame, key: str, weight: str) -> DataFrame:
    """Select the hottest keys' rows, of any width, up to the cumulative broadcast size limit."""
    order = [desc(weight), key]
    hot_rows = table.filter(col(weight) >= MIN_HOT_ROWS).orderBy(order).limit(HOT_KEYS)
    row_bytes = octet_length(struct(*table.columns).cast("string"))
    with_bytes = hot_rows.withColumn(
        "_bytes", F.sum(row_bytes).over(Window.orderBy(*order))
    )
    return broadcast(
        with_bytes.filter(col("_bytes") <= MAX_BROADCAST_BYTES).drop("_bytes")
    )


def with_group_totals(
    rows: DataFrame, key: str, size: str, **aggregates: Column
) -> DataFrame:
    """Add the group's row count, in the column named by ``size``, and ``aggregates`` to each row.

    A window would do the same, but would process each entire group in a single task.
    """
    rows = materialize(rows)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return skew_left_join(
        rows, rows.groupBy(key).agg(count("*").alias(size), *agg_exprs), key, size
    )


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, scaling the number of partitions with the row count.

    The rows can then be exploded and grouped on finer keys without another shuffle. No key may have
    more than ``MAX_LOCAL_GROUP`` rows. This triggers a count, so pass a materialized DataFrame.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, rows.count() // ROWS_PER_TASK), key)


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose hash may be in the single-column ``hashes``, and the rest.

    The hashes are broadcast as a Bloom filter of bounded size, so the rows are not shuffled. There
    are no false negatives, but the false positive rate grows with the number of hashes.
    """
    word_index = pmod("_hash", FILTER_WORDS)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = (
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    hashed = rows.withColumn("_hash", key_hash)
    joined = hashed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = or_zero("_bits").bitwiseAND(mask) == mask
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join using null-safe equality. Key columns appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
