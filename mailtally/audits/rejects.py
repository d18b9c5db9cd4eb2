"""Quarantine rows that a refresh drops or counts as invalid, with a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, trim, when

from mailtally.functions import emails
from mailtally.functions.dates import DATE_LAYOUTS, parse_day
from mailtally.functions.numbers import percent
from mailtally.sources.store import SnapshotStore


def parse_dates(
    df: DataFrame, column: str, formats: Sequence[str] = DATE_LAYOUTS
) -> DataFrame:
    """Add ``parsed_day`` and ``outcome``: ``ok``, ``missing`` (null or blank) or ``unreadable``."""
    outcome = (
        when(col("parsed_day").isNotNull(), "ok")
        .when(trim(column) != "", "unreadable")
        .otherwise("missing")
    )
    parsed = df.withColumn("parsed_day", parse_day(col(column), formats))
    return parsed.withColumn("outcome", outcome)


def quarantine_undated(parsed: DataFrame, store: SnapshotStore) -> DataFrame:
    """Quarantine the full rows that ``parse_dates`` could not parse and return the stored table."""
    undated = parsed.filter(isnull("parsed_day")).drop("parsed_day")
    return store.replace("quarantine_undated", undated)


def quarantine_invalid(contacts: DataFrame, store: SnapshotStore) -> DataFrame:
    """Quarantine full rows with invalid emails, adding a ``cause``, and return the stored table."""
    email = col("email")
    invalid = contacts.filter(emails.email_status(email) == "invalid")
    with_cause = invalid.withColumn("cause", emails.invalid_cause(email))
    return store.replace("quarantine_invalid", with_cause)


def cause_shares(quarantined: DataFrame, group_col: str = "activation") -> DataFrame:
    """Count invalid rows per group and cause, with each cause's percentage of its group."""
    return (
        quarantined.groupBy(group_col, "cause")
        .agg(count("*").alias("invalid_rows"))
        .withColumn(
            "group_rows", F.sum("invalid_rows").over(Window.partitionBy(group_col))
        )
        .withColumn("share_pct", percent("invalid_rows", "group_rows"))
        .drop("group_rows")
    )
