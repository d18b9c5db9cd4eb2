"""Address-level analytics: duplicates, capture intervals, shared mailboxes and the mailing list."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from mailtally.functions import emails
from mailtally.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_ntz_micros,
)
from mailtally.functions.numbers import percent, total
from mailtally.operators.contacts import MAX_PERSONAL_BOOKINGS, drop_undated, valid_rows
from mailtally.operators.metrics import email_counts, only_repeated
from mailtally.operators.ranking import number_rows
from mailtally.operators.timeline import count_gaps
from mailtally.schemas import DIMENSIONS


def rank_duplicate_addresses(contacts: DataFrame) -> DataFrame:
    """Rank duplicate addresses by frequency, with their cumulative percentage of extra rows.

    Addresses with the same count have the same number of extra rows, so the cumulative sum needs
    only one row per distinct count. A table of n rows has fewer than sqrt(2n) distinct counts,
    which bounds the size of both the window and the broadcast.
    """
    ranked = number_rows(
        only_repeated(email_counts(contacts)), [desc("occurrences"), "email"]
    )
    ranked = ranked.withColumn("extra_rows", col("occurrences") - 1)
    running_window = Window.orderBy(desc("occurrences"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_groups = (
        ranked.groupBy("occurrences")
        .agg(F.max("place").alias("last_place"), F.sum("extra_rows").alias("tie_extra"))
        .withColumn("extra_so_far", F.sum("tie_extra").over(running_window))
        .withColumn("all_extra", F.sum("tie_extra").over(full_window))
    )
    remaining_in_group = (col("last_place") - col("place")) * col("extra_rows")
    return ranked.join(broadcast(tie_groups), "occurrences").select(
        "email",
        "occurrences",
        "extra_rows",
        "place",
        percent(col("extra_so_far") - remaining_in_group, "all_extra").alias(
            "cumulative_pct"
        ),
    )


def sendable_list(
    contacts: DataFrame, role_names: Iterable[str] = emails.ROLE_NAMES
) -> DataFrame:
    """Deduplicate valid contacts by address, keeping the latest record.

    Null timestamps sort last, and ties are broken by the dimensions (ascending, nulls last). Uses
    an aggregate instead of a window so that each task shuffles only one candidate per address.
    """
    sort_key = struct(
        isnull("created_at"),
        -timestamp_ntz_micros(col("created_at")),
        *[field for name in DIMENSIONS for field in (isnull(name), name)],
        "created_at",
    )
    return (
        valid_rows(contacts)
        .groupBy(col("address").alias("email"))
        .agg(count("*").alias("occurrences"), F.min(sort_key).alias("latest"))
        .select(
            "email",
            "occurrences",
            *[f"latest.{name}" for name in ("created_at", *DIMENSIONS)],
            emails.is_role(col("email"), role_names).alias("is_role"),
        )
    )


def repeat_gaps(contacts: DataFrame) -> DataFrame:
    """Count each repeated address's capture gaps by duration, with the exact median and maximum.

    The median is computed from a histogram of distinct gaps, bucketed by square root. An address's
    gaps sum to at most its time span t, so both the bucket size and the bucket count are bounded by
    twice the cube root of t, regardless of row count (64,000 for a one-year span).
    """
    captures = valid_rows(drop_undated(contacts)).select(
        col("address").alias("email"),
        timestamp_ntz_micros(col("created_at")).alias("instant"),
    )
    gap = col("gap")
    gap_conditions = {
        "within_hour": gap <= MICROS_PER_HOUR,
        "within_day": (gap > MICROS_PER_HOUR) & (gap <= MICROS_PER_DAY),
        "later": gap > MICROS_PER_DAY,
    }
    bucket_total = sum(map(col, gap_conditions))
    running_window = Window.partitionBy("email").orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        count_gaps(captures, "email")
        .groupBy("email", floor(sqrt(gap)).alias("band"))
        .agg(
            sort_array(collect_list(struct("gap", "gaps"))).alias("entries"),
            *(
                total("gaps", condition).alias(name)
                for name, condition in gap_conditions.items()
            ),
        )
        .withColumn("before", F.sum(bucket_total).over(running_window) - bucket_total)
        .withColumn("count", F.sum(bucket_total).over(full_window))
    )
    middle_pair_sum = sum(
        F.max(_gap_at(expr(f"(count + {i}) DIV 2 - before"))) for i in (1, 2)
    )
    return buckets.groupBy("email").agg(
        *(F.sum(name).alias(name) for name in gap_conditions),
        (middle_pair_sum / (2 * MICROS_PER_SECOND)).alias("median_gap_seconds"),
        (F.max(array_max("entries.gap")) / MICROS_PER_SECOND).alias("max_gap_seconds"),
    )


def _gap_at(rank: Column) -> Column:
    """Return the gap at a 1-based rank in a bucket's ``entries``, or null if out of range."""

    def merge(acc: Column, entry: Column) -> Column:
        is_match = acc[0].between(1, entry["gaps"])
        return array(
            acc[0] - entry["gaps"], when(is_match, entry["gap"]).otherwise(acc[1])
        )

    return aggregate("entries", array(rank, lit(None)), merge)[1]


def shared_addresses(
    contacts: DataFrame, max_bookings: int = MAX_PERSONAL_BOOKINGS
) -> DataFrame:
    """Return addresses used on more than ``max_bookings`` booking codes, with agency statistics."""
    locator_counts = email_counts(contacts, "locator")
    total_valid = locator_counts.agg(F.sum("occurrences")).scalar()
    shared = (
        locator_counts.groupBy("email")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_if(col("locator") != "").alias("bookings"),
        )
        .filter(col("bookings") > max_bookings)
    )
    agency_counts = email_counts(contacts.filter(col("agency") != ""), "agency")
    sort_key = struct(-col("agency_rows"), "agency")
    return (
        shared.join(
            agency_counts.withColumnRenamed("occurrences", "agency_rows"),
            "email",
            "left",
        )
        .groupBy("email", "occurrences", "bookings")
        .agg(
            count("agency").alias("agencies"),
            F.min(sort_key)["agency"].alias("top_agency"),
        )
        .withColumn("valid_share_pct", percent("occurrences", total_valid))
    )
