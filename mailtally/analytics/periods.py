"""Exact distinct address counts over time.

Each function first aggregates the contacts to one row per address and day or month. An address's
rows in any window are therefore bounded by the number of dates, regardless of how often it occurs.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from mailtally.functions import emails
from mailtally.functions.dates import explode_periods
from mailtally.functions.numbers import percent, total
from mailtally.operators.contacts import classify, with_metric_date, valid_rows


def _day_counts(contacts: DataFrame) -> DataFrame:
    """Count rows per day and address. Rows with no valid email are grouped under a null address."""
    classified = classify(with_metric_date(contacts))
    return classified.groupBy("metric_date", "address").agg(
        count("*").alias("row_count")
    )


def quality_by_period(
    contacts: DataFrame, period_types: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Count rows, valid rows and distinct addresses per period, and sum the daily distinct counts.

    An address is counted on its first day in each period, found by comparing its previous date with
    the period start. This avoids keeping state per address and period, and additional period types
    do not increase the shuffle size.
    """
    is_valid = col("address").isNotNull()
    previous_day = lag("metric_date").over(
        Window.partitionBy("address").orderBy("metric_date")
    )
    is_first = isnull("previous_day") | (col("previous_day") < col("period_start"))
    return (
        _day_counts(contacts)
        .withColumn("previous_day", previous_day)
        .select("*", explode_periods(col("metric_date"), period_types))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("row_count").alias("total_rows"),
            total("row_count", is_valid).alias("valid_emails"),
            count_if(is_valid & is_first).alias("unique_addresses"),
            count("address").alias("daily_unique_sum"),
        )
    )


def sendable_without_roles(
    contacts: DataFrame, role_names: Iterable[str] = emails.ROLE_NAMES
) -> DataFrame:
    """Count daily sendable rows and addresses, excluding role mailboxes."""
    is_role = emails.is_role(col("address"), role_names)
    is_personal = col("address").isNotNull() & ~is_role
    return (
        _day_counts(contacts)
        .groupBy("metric_date")
        .agg(
            total("row_count", col("address").isNotNull()).alias("valid_emails"),
            total("row_count", is_role).alias("role_emails"),
            total("row_count", is_personal).alias("sendable_emails"),
            count_if(is_personal).alias("unique_sendable"),
        )
    )


def new_and_returning(contacts: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct addresses per day."""
    first_day = F.min("metric_date").over(Window.partitionBy("address"))
    daily_counts = (
        _day_counts(contacts)
        .withColumn(
            "is_new", when(isnotnull("address"), col("metric_date") == first_day)
        )
        .groupBy("metric_date")
        .agg(
            count_if("is_new").alias("new_addresses"),
            count_if(~col("is_new")).alias("returning_addresses"),
        )
    )
    # The unpartitioned window is safe because there is only one row per day.
    running_total = F.sum("new_addresses").over(Window.orderBy("metric_date"))
    return daily_counts.withColumn("known_addresses", running_total)


def rolling_uniques(
    contacts: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct addresses in the trailing windows ending on each day that has data.

    Each address is counted by its latest occurrence, which stays active until the address recurs
    or the occurrence leaves the window. Occurrences with the same date and duration are aggregated
    before being exploded into days, so the per-address cost does not grow with the window size.
    """
    next_day = lead("metric_date").over(
        Window.partitionBy("address").orderBy("metric_date")
    )
    active_days = least(datediff(next_day, "metric_date"), lit(max(window_sizes)))
    age = col("age")
    return (
        _day_counts(contacts)
        .withColumn("lasts", active_days)
        .groupBy("metric_date", "lasts")
        .agg(count("address").alias("addresses"))
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("metric_date", age).alias("metric_date"))
        .agg(
            bool_or(age == 0).alias("has_rows"),
            *[
                total("addresses", age < days).alias(f"unique_{days}d")
                for days in window_sizes
            ],
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def cohorts(contacts: DataFrame) -> DataFrame:
    """Compute monthly retention for address cohorts, defined by the month first seen."""
    address_months = (
        valid_rows(with_metric_date(contacts))
        .select("address", trunc("metric_date", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("address")))
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    # Every address appears in its cohort's first month, so the maximum count is the cohort size.
    return (
        address_months.groupBy("cohort_month", months_later)
        .agg(count("*").alias("addresses"))
        .withColumn(
            "cohort_size", F.max("addresses").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("seen_pct", percent("addresses", "cohort_size"))
    )
