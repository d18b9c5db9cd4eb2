"""Keyed upserts of recomputed rows into the stored metric tables.

Recomputed counts overwrite existing ones rather than adding to them, so merges are idempotent.
Upserts never delete: existing keys that were not recomputed are retained.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    greatest,
    least,
    lit,
    struct,
    when,
)

from mailtally.functions.dates import ALL_DAYS, DateRange, timestamp_ntz_literal
from mailtally.schemas import DAILY, DOMAINS, HISTORY, Table

# Both functions skip nulls, so the recomputed date is used when the existing one is null.
DATE_RANGE_COMBINERS = {"first_seen": least, "last_seen": greatest}


def replace_rows(
    existing: DataFrame, updates: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Upsert by key: return ``updates`` plus the existing rows with no matching key."""
    return existing.join(updates, list(keys), "left_anti").unionByName(updates)


def merge_rows(
    table: Table,
    existing: DataFrame,
    updates: DataFrame,
    run_at: datetime,
    combiners: Mapping[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Upsert ``updates``, maintain the audit timestamps and record the outcome for each key.

    ``combiners`` maps columns to functions that combine old and new values instead of overwriting.
    The added ``outcome`` is ``inserted``, ``updated``, ``unchanged`` (recomputed to the same
    values) or ``kept`` (not recomputed).
    """
    old, new = col("old"), col("new")
    joined = existing.select(
        *table.keys, struct(*table.values, *table.stamps).alias("old")
    ).join(
        updates.select(*table.keys, struct(*table.values).alias("new")),
        list(table.keys),
        "full",
    )
    values = {name: coalesce(f"new.{name}", f"old.{name}") for name in table.values}
    values |= {
        name: combine(old[name], new[name])
        for name, combine in (combiners or {}).items()
    }
    is_unchanged = reduce(
        and_, [equal_null(f"old.{name}", name) for name in table.values]
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    audit_outcomes = {"created_at": ["inserted"], "updated_at": ["inserted", "updated"]}
    run_timestamp = timestamp_ntz_literal(run_at)
    audit_cols = {
        name: when(col("outcome").isin(audit_outcomes[name]), run_timestamp).otherwise(
            old[name]
        )
        for name in table.stamps
    }
    merged = (
        joined.withColumns(values)
        .withColumn("outcome", outcome)
        .withColumns(audit_cols)
    )
    return merged.select(*table.schema.names, "outcome")


def merge_daily(existing: DataFrame, updates: DataFrame, run_at: datetime) -> DataFrame:
    """Insert new days and replace all nine measures of recomputed ones."""
    return merge_rows(DAILY, existing, updates, run_at)


def merge_domains(
    existing: DataFrame, updates: DataFrame, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Upsert counts by day and domain. Domains missing from a recomputed day are retained.

    ``days`` must cover ``updates``. Existing rows outside it bypass the join and its shuffle.
    """
    in_range = days.whole_days().covers(col("metric_date"))
    merged = replace_rows(existing.filter(in_range), updates, DOMAINS.keys)
    return existing.filter(~in_range).unionByName(merged)


def merge_history(
    existing: DataFrame, updates: DataFrame, run_at: datetime
) -> DataFrame:
    """Replace each recomputed address's count and extend its ``first_seen``/``last_seen`` range."""
    return merge_rows(HISTORY, existing, updates, run_at, DATE_RANGE_COMBINERS)


def merge_history_incremental(
    existing: DataFrame, updates: DataFrame, run_at: datetime
) -> DataFrame:
    """Apply ``merge_history`` for a date range run, which recomputes few existing addresses.

    A full outer join always shuffles both sides. Here the existing rows are first split by the
    update keys, which Spark broadcasts if small enough, so only recomputed addresses are shuffled.
    """
    unmatched = existing.join(updates, "email", "left_anti").withColumn(
        "outcome", lit("kept")
    )
    return unmatched.unionByName(
        merge_history(existing.join(updates, "email", "left_semi"), updates, run_at)
    )
