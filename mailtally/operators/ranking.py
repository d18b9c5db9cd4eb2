"""Ranking operators that avoid shuffling an entire table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    shiftright,
)

from mailtally.workspace import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_rows(df: DataFrame, k: int, count_col: str, label_col: str) -> DataFrame:
    """Return the top ``k`` rows by count, breaking ties by label in ascending code point order."""
    return df.orderBy(desc(count_col), label_col).limit(k)


def top_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the window group limit before the shuffle (for ``k`` up to 1,000 by default),
    so a task receives at most ``k`` rows per group from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)


def number_rows(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``place``. ``order_cols`` must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition. Offsets come from the
    partition sizes, aggregated to one row per partition. The sorted data is materialized first
    because range boundaries are sampled and would differ between evaluations.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("_id", _ROW_BITS))
    offsets_df = (
        sorted_df.groupBy("_part")
        .agg(count("*").alias("size"), F.max("_id").alias("last_id"))
        .withColumn("last_place", F.sum("size").over(Window.orderBy("_part")))
        .select("_part", (col("last_place") - col("last_id")).alias("_shift"))
    )
    return sorted_df.join(broadcast(offsets_df), "_part").select(
        *df.columns, (col("_id") + col("_shift")).alias("place")
    )
