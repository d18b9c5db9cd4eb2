"""Named queries for address repair and record linkage over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.cleanup import parties, repairs, typos
from mailtally.sources.tables import read_table


def salvage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid addresses from invalid fields containing lists, display names or notes."""
    return repairs.salvage_addresses(read_table(spark, data_dir, "contacts"))


def fill_missing_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the booking's most recent prior address for each row without a valid email."""
    proposals = repairs.propose_missing_emails(read_table(spark, data_dir, "contacts"))
    return proposals.select(
        "row_id", "locator", "created_at", "proposed_email", "proposed_from"
    )


def domain_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains within two edits of a top-ten domain and suggest a correction."""
    return typos.domain_typos(read_table(spark, data_dir, "contacts"))


def mistyped_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all address pairs at edit distance 1."""
    return typos.mistyped_pairs(read_table(spark, data_dir, "contacts"))


def guest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into travel parties, linked transitively by shared bookings."""
    return parties.guest_clusters(read_table(spark, data_dir, "contacts"))


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses linked transitively by typos and select a canonical spelling."""
    return typos.spelling_clusters(read_table(spark, data_dir, "contacts"))


def domain_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each domain's chain of typo corrections to a root and sum row counts by root."""
    return typos.domain_correction_chains(read_table(spark, data_dir, "contacts"))
