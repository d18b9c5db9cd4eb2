"""Email quality aggregations by day, domain, address or arbitrary grouping columns.

Distinct addresses are counted with a two-stage aggregation: first by group and address, then by
group. Both stages partially aggregate before the shuffle, so even a placeholder address that makes
up a third of the table yields one row per task. Counts are exact for any input partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from mailtally.functions import emails
from mailtally.functions.numbers import coerce_number, total
from mailtally.operators.contacts import classify, with_metric_date, valid_rows
from mailtally.operators.joins import split_by_bloom_filter
from mailtally.schemas import DIMENSIONS


def email_counts(contacts: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``occurrences`` of each valid address per group, aliasing the address as ``email``."""
    return (
        valid_rows(contacts)
        .groupBy(*group_cols, col("address").alias("email"))
        .agg(count("*").alias("occurrences"))
    )


def class_counts(
    contacts: DataFrame, *group_cols: str, null_is_empty: bool = False
) -> DataFrame:
    """Compute ``row_count`` per group and address, including empty and invalid emails.

    Empty and invalid emails each get one null-address row per group, distinguished by
    ``has_email``.
    """
    grouped = classify(contacts, null_is_empty).groupBy(
        *group_cols, "address", "has_email"
    )
    return grouped.agg(count("*").alias("row_count"))


def kpi_aggregates(unique: str = "unique_valid") -> list[Column]:
    """Return the total, with_email, valid and distinct-address aggregates for ``class_counts``."""
    return [
        total("row_count").alias("total"),
        total("row_count", col("has_email")).alias("with_email"),
        total("row_count", col("address").isNotNull()).alias("valid"),
        count("address").alias(unique),
    ]


def daily_grain(contacts: DataFrame, null_is_empty: bool = False) -> DataFrame:
    """Compute daily ``class_counts`` plus engagement sums, the base of all three metric tables."""
    return (
        classify(with_metric_date(contacts), null_is_empty)
        .groupBy("metric_date", "address", "has_email")
        .agg(
            count("*").alias("row_count"),
            F.sum(coerce_number(col("opens"))).alias("opens"),
            F.sum(coerce_number(col("clicks"))).alias("clicks"),
        )
    )


def address_days(contacts: DataFrame) -> DataFrame:
    """Project valid, dated rows to the ``daily_grain`` columns needed for a standalone rollup."""
    return valid_rows(with_metric_date(contacts)).select(
        "metric_date", "address", lit(1).alias("row_count")
    )


def daily_metrics(grain_df: DataFrame) -> DataFrame:
    """Build the daily table. Opens and clicks include all rows, regardless of email validity."""
    return daily_measures(
        grain_df.groupBy("metric_date").agg(
            *kpi_aggregates(),
            F.sum("opens").alias("opens"),
            F.sum("clicks").alias("clicks")
        )
    )


def daily_measures(daily_df: DataFrame) -> DataFrame:
    """Derive the nine daily metrics from each day's KPI counts and engagement sums."""
    return daily_df.select(
        "metric_date",
        col("total").alias("total_rows"),
        "with_email",
        col("valid").alias("valid_emails"),
        (col("with_email") - col("valid")).alias("invalid_emails"),
        (col("valid") - col("unique_valid")).alias("duplicates_extra_rows"),
        col("unique_valid").alias("unique_valid_emails"),
        col("valid").alias("sendable_emails"),
        col("opens").cast("double").alias("total_opens"),
        col("clicks").cast("double").alias("total_clicks"),
    )


def daily_totals(contacts: DataFrame) -> DataFrame:
    """Compute the additive daily metrics. Omitting distinct counts avoids shuffling addresses."""
    email = col("email")
    return (
        with_metric_date(contacts)
        .groupBy("metric_date")
        .agg(
            count("*").alias("total_rows"),
            count_if(emails.has_email(email)).alias("with_email"),
            count_if(emails.is_valid(email)).alias("valid_emails"),
            F.sum(coerce_number(col("opens"))).cast("double").alias("total_opens"),
            F.sum(coerce_number(col("clicks"))).cast("double").alias("total_clicks"),
        )
        .withColumn("invalid_emails", col("with_email") - col("valid_emails"))
        .withColumn("sendable_emails", col("valid_emails"))
    )


def domain_counts(grain_df: DataFrame) -> DataFrame:
    """Build the domain table by counting valid rows (not distinct addresses) per day and domain."""
    return (
        grain_df.filter(col("address").isNotNull())
        .groupBy("metric_date", emails.domain(col("address")).alias("domain"))
        .agg(F.sum("row_count").alias("cnt"))
    )


def address_history(grain_df: DataFrame) -> DataFrame:
    """Compute occurrences and first/last seen dates per address, including those seen once."""
    return (
        grain_df.filter(col("address").isNotNull())
        .groupBy(col("address").alias("email"))
        .agg(
            F.sum("row_count").alias("occurrences"),
            F.min("metric_date").alias("first_seen"),
            F.max("metric_date").alias("last_seen"),
        )
    )


def raw_occurrences(contacts: DataFrame) -> DataFrame:
    """Build the occurrence table by counting rows per lowercased raw email, dimensions and day.

    Emails are neither trimmed nor validated, so the table reflects the original input. Rows with a
    null in any of the six grouping columns are dropped.

    Nearly all rows are unique, so row hashes are counted first and only candidate duplicates are
    shuffled and grouped by their full values. This requires three scans, during which ``contacts``
    must not change.
    """
    df = with_metric_date(contacts.dropna(subset=["email", *DIMENSIONS])).select(
        emails.lower_case(col("email")).alias("email"), *DIMENSIONS, "metric_date"
    )
    row_hash = xxhash64(*df.columns)
    duplicate_hashes_df = (
        df.groupBy(row_hash).count().filter(col("count") > 1).drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(df, row_hash, duplicate_hashes_df)
    counts_df = candidates_df.groupBy(df.columns).agg(count("*").alias("occurrences"))
    return counts_df.union(unique_df.withColumn("occurrences", lit(1)))


def only_repeated(counts_df: DataFrame) -> DataFrame:
    """Filter to addresses with ``occurrences`` greater than one."""
    return counts_df.filter(col("occurrences") > 1)
