"""Approximate heavy-hitter addresses and occurrence quantiles in bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    year,
)

from mailtally.functions.numbers import total
from mailtally.operators.contacts import valid_rows
from mailtally.workspace import materialize

# Per-partition sketches are merged into this many buckets, each in its own task.
_SKETCH_BUCKETS = 1_024

# The relative rank error of a percentile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def find_heavy_hitters(contacts: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Find all addresses whose fraction of the valid rows exceeds ``threshold``.

    False positives are possible, but no address below half of ``threshold`` is returned.

    A single scan builds a frequent-items sketch for each of a fixed number of buckets, then the
    per-bucket top-k counts are summed by address. A sketch with m counters overestimates by at most
    3.5 / m of its rows and may omit an address with twice that. The sketch size and k are chosen to
    bound the total error at a quarter of ``threshold``, and the cutoff is set at three quarters.
    """
    tolerance = threshold / 4
    k = lit(math.ceil(2 / tolerance))
    max_items_tracked = lit(math.ceil(7 / tolerance))
    bucket_top_k = materialize(
        valid_rows(contacts)
        .select(
            "address", pmod(spark_partition_id(), lit(_SKETCH_BUCKETS)).alias("part")
        )
        .groupBy("part")
        .agg(
            call_function("approx_top_k", "address", k, max_items_tracked).alias(
                "leading"
            ),
            count("*").alias("valid_rows"),
        )
    )
    valid_count = bucket_top_k.agg(total("valid_rows")).first()[0]
    return (
        bucket_top_k.select(inline("leading").alias("email", "count"))
        .groupBy("email")
        .agg(F.sum("count").alias("approx_occurrences"))
        .filter(col("approx_occurrences") > valid_count * (threshold - tolerance))
        .withColumn("valid_rows", lit(valid_count).cast("long"))
    )


def history_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of address occurrences and active span in days, by first-seen year."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = {
        "occurrences": col("occurrences"),
        "span_days": datediff("last_seen", "first_seen").cast("long"),
    }
    quantiles = [
        percentile_approx(value, fractions, _QUANTILE_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        history.dropna(subset=["first_seen", "last_seen"])
        .groupBy(year("first_seen").alias("first_year"))
        .agg(count("*").alias("addresses"), *quantiles)
        .unpivot(
            ["first_year", "addresses"], list(measures), "measure_name", "quantiles"
        )
        .select("*", explode(percentile_map).alias("pct", "approx_value"))
        .select("first_year", "measure_name", "pct", "addresses", "approx_value")
    )
