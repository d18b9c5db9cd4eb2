"""Skew-tolerant time series operators that scale even if one key holds a third of all rows.

A window partitioned only by key would sort all rows of a hot key, such as a placeholder address or
dummy booking code, in one task. Instead, rows are aggregated by timestamp and then bucketed by
hour. One window pass runs within each bucket, and a second runs over just one row per bucket.

Timestamps are in microseconds, in a column named ``instant``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from mailtally.functions.dates import MICROS_PER_HOUR
from mailtally.operators.joins import skew_left_join, split_hot_keys
from mailtally.workspace import materialize


def count_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return the frequency (``gaps``) of each time ``gap`` between consecutive rows, per key."""
    instants_df = _with_hour(df.groupBy(key, "instant").agg(count("*").alias("copies")))
    hour_window = Window.partitionBy(key, "hour").orderBy("instant")
    full_frame = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    instants_df = instants_df.withColumns(
        {
            "previous": lag("instant").over(hour_window),
            "hour_end": F.max("instant").over(full_frame),
        }
    )
    hour_starts_df = instants_df.filter(col("previous").isNull()).withColumn(
        "previous", lag("hour_end").over(Window.partitionBy(key).orderBy("hour"))
    )
    gaps = array(
        struct((col("instant") - col("previous")).alias("gap"), lit(1).alias("gaps")),
        struct(lit(0).alias("gap"), (col("copies") - 1).alias("gaps")),
    )
    return (
        instants_df.filter(col("previous").isNotNull())
        .unionByName(hour_starts_df)
        .select(key, inline(gaps))
        .filter(col("gap").isNotNull() & (col("gaps") > 0))
        .groupBy(key, "gap")
        .agg(F.sum("gaps").alias("gaps"))
    )


def forward_fill(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Forward-fill nulls in ``value_col``, returning only the rows that were originally null.

    As in an as-of join, each row gets its key's latest non-null value at or before its timestamp,
    or stays null if there is none. Timestamp ties resolve to the smallest value, and null keys
    compare equal. Non-skewed keys need a single shuffle; only hot keys are bucketed by hour.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    key_window = Window.partitionBy(*keys).orderBy(
        "instant", desc_nulls_last(value_col)
    )
    filled_df = (
        regular_df.withColumn("_latest", _latest(value_col, key_window))
        .filter(isnull(value_col))
        .withColumn(value_col, col("_latest"))
        .drop("_latest")
    )
    return (
        filled_df
        if hot_df is None
        else filled_df.unionByName(_forward_fill_by_hour(hot_df, keys, value_col))
    )


def _forward_fill_by_hour(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    keyed_df = materialize(df).withColumn("_key", struct(*keys))
    instants_df = _with_hour(
        keyed_df.groupBy("_key", "instant").agg(
            F.min(value_col).alias(value_col),
            count_if(isnull(value_col)).alias("_waiting"),
        )
    )
    key_window = Window.partitionBy("_key").orderBy("hour")
    carryover_df = (
        instants_df.groupBy("_key", "hour")
        .agg(
            max_by(value_col, when(isnotnull(value_col), col("instant"))).alias(
                value_col
            )
        )
        .select(
            "_key", "hour", _latest(value_col, key_window, up_to=-1).alias("carried")
        )
    )
    join_key = struct("_key", "instant").alias("_point")
    hour_window = Window.partitionBy("_key", "hour").orderBy("instant")
    lookup_df = (
        instants_df.withColumn(value_col, _latest(value_col, hour_window))
        .filter(col("_waiting") > 0)
        .join(carryover_df, ["_key", "hour"])
        .select(join_key, "_waiting", coalesce(value_col, "carried").alias(value_col))
    )
    nulls_df = keyed_df.filter(isnull(value_col)).drop(value_col).select("*", join_key)
    return skew_left_join(
        nulls_df, materialize(lookup_df), "_point", weight="_waiting"
    ).select(df.columns)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", floor(col("instant") / MICROS_PER_HOUR))


def _latest(
    value_col: str, window: WindowSpec, up_to: int = Window.currentRow
) -> Column:
    return last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, up_to)
    )
