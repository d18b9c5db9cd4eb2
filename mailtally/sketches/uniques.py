"""Estimate distinct addresses for any period or filter from precomputed HyperLogLog sketches.

Unlike daily distinct counts, sketches can be merged without double-counting an address.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
)

from mailtally.functions.dates import explode_periods
from mailtally.functions.numbers import or_zero
from mailtally.operators.contacts import valid_rows
from mailtally.reports.requests import explode_requests, is_rejected, with_matches

# 2^14 registers: at most about 16 KB per sketch, with a standard error of 0.8%.
LOG_REGISTERS = 14

FILTER_DIMENSIONS = ("agency", "destination", "activation")
PERIOD_TYPES = ("day", "week", "month", "year", "all")


def build_daily_sketches(
    contacts: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Compute an exact ``valid`` row count and an HLL address sketch per day and ``dimensions``.

    The sketch is in ``summary``. The day is in ``created_at``, which is null for undated rows.
    """
    return (
        valid_rows(contacts)
        .groupBy(to_date("created_at").alias("created_at"), *dimensions)
        .agg(
            count("*").alias("valid"),
            hll_sketch_agg("address", LOG_REGISTERS).alias("summary"),
        )
    )


def _estimate_distinct() -> Column:
    return hll_sketch_estimate(hll_union_agg("summary")).alias("approx_unique")


def roll_up(
    sketches: DataFrame, period_types: Sequence[str] = PERIOD_TYPES
) -> DataFrame:
    """Roll up daily sketches into valid row counts and approximate distinct counts per period.

    The ``all`` period starts on the earliest sketch date.
    """
    return (
        sketches.filter(col("created_at").isNotNull())
        .select("*", explode_periods(col("created_at"), period_types))
        .groupBy("period_type", "period_start")
        .agg(
            F.min("created_at").alias("first"),
            F.sum("valid").alias("valid_emails"),
            _estimate_distinct(),
        )
        .withColumn("period_start", coalesce("period_start", "first"))
        .drop("first")
    )


def estimate_request_counts(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the valid row count and approximate distinct count for each request.

    ``sketches`` must be grouped by ``FILTER_DIMENSIONS``. Requests are omitted if they are
    malformed or filter on booking code (``locator``), which is not a sketch dimension.
    """
    has_locator = coalesce(col("locator_pattern") != "", lit(False))
    supported_requests = requests.filter(~has_locator & ~is_rejected())
    sketches_with_locator = sketches.withColumn("locator", lit(None).cast("string"))
    estimates = (
        explode_requests(with_matches(sketches_with_locator, supported_requests))
        .groupBy("request_id")
        .agg(F.sum("valid").alias("valid"), _estimate_distinct())
    )
    return supported_requests.join(estimates, "request_id", "left").select(
        "request_id",
        *[or_zero(name).alias(name) for name in ("valid", "approx_unique")]
    )
