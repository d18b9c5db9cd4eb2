"""Named queries that build sketches from a data directory and return approximate results."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.operators.contacts import drop_undated
from mailtally.operators.metrics import email_counts
from mailtally.sketches import frequencies, membership, uniques
from mailtally.sources.tables import empty_store, read_table


def approx_unique_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per day, week, month, year and overall from daily sketches."""
    sketches = uniques.build_daily_sketches(
        drop_undated(read_table(spark, data_dir, "contacts"))
    )
    return uniques.roll_up(empty_store(spark).replace("day_summaries", sketches))


def approx_request_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per dashboard filter from sketches of the unfiltered data."""
    archive = read_table(spark, data_dir, "detail_archive")
    sketches = uniques.build_daily_sketches(archive, uniques.FILTER_DIMENSIONS)
    stored_sketches = empty_store(spark).replace("filter_summaries", sketches)
    return uniques.estimate_request_counts(
        stored_sketches, read_table(spark, data_dir, "report_requests")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in more than 0.1% of valid rows, without counting every address."""
    return frequencies.find_heavy_hitters(read_table(spark, data_dir, "contacts"))


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of address occurrences and active span, by first-seen year."""
    return frequencies.history_quantiles(read_table(spark, data_dir, "stored_history"))


def approx_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each contact address against a stored Bloom filter of the address history."""
    history = read_table(spark, data_dir, "stored_history")
    snapshot = membership.publish_bloom_filter(history, empty_store(spark))
    return membership.probe_bloom_filter(
        email_counts(read_table(spark, data_dir, "contacts")), snapshot
    )
