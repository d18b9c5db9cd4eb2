"""Delete opted-out addresses from the published tables, which a refresh does not handle.

Delete the addresses from the source as well, or a later refresh will reintroduce them. They also
remain in superseded files until the retention job deletes those files.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    split,
    struct,
    trunc,
)

from mailtally.functions import emails
from mailtally.operators.joins import union_all, skew_anti_join
from mailtally.schemas import DETAIL, HISTORY, OCCURRENCES, Table
from mailtally.session import run_concurrently
from mailtally.sources.detail import split_by_month
from mailtally.sources.store import Draft, Snapshot, SnapshotStore
from mailtally.workspace import materialize

# Delimiters for tokenizing email fields that contain a list, a display name or a note.
_SEPARATORS = rf'[{emails.WHITE_SPACE_CLASS},;:/<>()"]++'

_MONTH_COLUMNS = {HISTORY: "first_seen", DETAIL: "created_at"}


def remove_addresses(removal_df: DataFrame, store: SnapshotStore) -> Snapshot:
    """Delete rows containing the given addresses and republish the tables that store emails.

    ``removal_df`` can be any size and must have an ``email`` column; invalid emails are ignored. A
    row is deleted if its email, or any delimited token in it, matches an address case-insensitively.
    Tables and monthly detail partitions without a match are not rewritten, so a rerun publishes
    nothing.
    """
    addresses = (
        removal_df.select(emails.address(col("email")).alias("address"))
        .dropna()
        .distinct()
    )
    draft = store.draft()
    remove_from_table = partial(_stage_removal, draft, materialize(addresses))
    changed = run_concurrently(
        store.spark,
        [partial(remove_from_table, t) for t in (HISTORY, OCCURRENCES, DETAIL)],
    )
    return draft.publish() if any(changed) else draft.base


def summarise_removal(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return monthly removed and retained counts for the address history and detail tables."""

    def compare_counts(table: Table, date_col: str) -> DataFrame:
        month = trunc(date_col, "month").alias("month_start")
        before_df = before.read(table).select(month, lit(False).alias("is_kept"))
        after_df = after.read(table).select(month, lit(True).alias("is_kept"), "email")
        return (
            union_all([before_df, after_df])
            .groupBy(lit(table.name).alias("table_name"), "month_start")
            .agg(
                (count_if(~col("is_kept")) - count_if("is_kept")).alias("removed_rows"),
                count_if("is_kept").alias("kept_rows"),
                count_distinct("email").alias("kept_emails"),
            )
        )

    return union_all(compare_counts(*item) for item in _MONTH_COLUMNS.items())


def _stage_removal(draft: Draft, addresses: DataFrame, table: Table) -> bool:
    df = draft.base.read(table)
    unchanged_partitions = []
    is_candidate = coalesce(col("email").contains("@"), lit(False))
    month_aggs = (
        [collect_set(struct("year", "month")).alias("months")]
        if table == DETAIL
        else []
    )
    matched_df = materialize(
        df.filter(is_candidate)
        .groupBy("email")
        .agg(count("*").alias("row_count"), *month_aggs)
        .withColumn("address", explode(split("email", _SEPARATORS)))
        .withColumn("address", explode(emails.valid_email_list(col("address"))))
        .withColumn("address", lower("address"))
        .join(addresses, "address", "left_semi")
        .drop("address")
        .distinct()
    )
    if matched_df.isEmpty():
        return False
    if table == DETAIL:
        # One row per month is small enough to collect.
        affected_months = matched_df.select(inline("months")).distinct().collect()
        df, unchanged_partitions = split_by_month(
            draft.base, map(tuple, affected_months)
        )
    unmatched_df = skew_anti_join(
        df.filter(is_candidate), matched_df.drop("months"), "email", "row_count"
    )
    draft.write(
        table, df.filter(~is_candidate).unionByName(unmatched_df), unchanged_partitions
    )
    return True
