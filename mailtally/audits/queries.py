"""Named audit queries over the source and stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.audits import inputs, rejects, sampling, stored
from mailtally.schemas import DAILY, DIMENSIONS, DOMAINS, METRIC_TABLES
from mailtally.sources.tables import empty_store, read_stored, read_table


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that have contacts but no stored daily metrics."""
    contacts = read_table(spark, data_dir, "contacts")
    return stored.backfill_ranges(contacts, read_stored(spark, data_dir, DAILY))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored domain counts with the source, returning missing, changed or stale rows."""
    contacts = read_table(spark, data_dir, "contacts")
    return stored.reconcile_domains(contacts, read_stored(spark, data_dir, DOMAINS))


def store_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each refresh invariant in the stored metric tables."""
    tables = [read_stored(spark, data_dir, table) for table in METRIC_TABLES]
    return stored.check_consistency(*tables, empty_store(spark))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column for nulls, blanks, padding, distinct count and mode."""
    columns = ["email", *DIMENSIONS, "opens", "clicks"]
    return inputs.profile_text(read_table(spark, data_dir, "contacts"), columns)


def dimension_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map agency, destination and activation spelling variants to their canonical values."""
    columns = ["agency", "destination", "activation"]
    return inputs.spelling_variants(read_table(spark, data_dir, "contacts"), columns)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared and exclusive addresses across the contacts, referrals and archive tables."""
    referrals = read_table(spark, data_dir, "referrals").withColumnRenamed(
        "mail", "email"
    )
    return inputs.address_overlap(
        {
            "contacts": read_table(spark, data_dir, "contacts"),
            "referrals": referrals,
            "archive": read_table(spark, data_dir, "detail_archive"),
        }
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each agency's arrival delay and the refresh lookback it requires."""
    return inputs.arrival_lateness(read_table(spark, data_dir, "contact_feed"))


def parse_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse referral date strings. Rows with missing or unparseable dates are also quarantined."""
    parsed = rejects.parse_dates(
        read_table(spark, data_dir, "referrals"), "referred_on"
    )
    rejects.quarantine_undated(parsed, empty_store(spark))
    return parsed.select("referral_no", "referred_on", "parsed_day", "outcome")


def invalid_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid emails and count them by activation stage and cause."""
    contacts = read_table(spark, data_dir, "contacts")
    return rejects.cause_shares(
        rejects.quarantine_invalid(contacts, empty_store(spark))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five rows per agency and email status (valid, empty, invalid), with sample weights."""
    return sampling.audit_sample(read_table(spark, data_dir, "contacts"))
