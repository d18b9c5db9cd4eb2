"""Refresh job: build the five derived tables from contacts and publish them as one snapshot."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit

from mailtally.functions.dates import (
    ALL_DAYS,
    DateRange,
    date_literal,
    covering_ranges,
    utc_now,
)
from mailtally.operators import merge, metrics
from mailtally.operators.contacts import (
    STANDARD_MAPPING,
    ColumnMapping,
    filter_created_within,
    with_metric_date,
    deduplicate_messages,
    map_columns,
)
from mailtally.schemas import (
    DAILY,
    DATE,
    DERIVED_TABLES,
    DETAIL,
    DOMAINS,
    HISTORY,
    OCCURRENCES,
    Table,
    schema_of,
)
from mailtally.session import run_concurrently
from mailtally.sources.detail import detail_rows
from mailtally.sources.store import Draft, Snapshot, SnapshotStore
from mailtally.workspace import TEXT_COMPRESSION, materialize

RECOMPUTED_DAYS = Table("recomputed_days", schema_of(metric_date=DATE))

_METRIC_ROLLUPS = {
    DAILY: metrics.daily_metrics,
    DOMAINS: metrics.domain_counts,
    HISTORY: metrics.address_history,
}


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for a refresh run. Defaults to a full rebuild.

    Attributes:
        days: Date range of the contacts used to recompute the metric tables. The detail and
            occurrence tables always cover all contacts.
        mapping: Source column names for the standard columns.
        tables: Derived tables to write.
        run_at: Timestamp written to the audit columns.
        lifetime_history: Recount addresses over all contacts. Otherwise an address's count within
            the date range overwrites its stored count.
        replace: Overwrite the metric tables instead of merging into them, dropping keys that are
            no longer in the source.
        null_is_empty: Count a null email as empty instead of invalid.
    """

    days: DateRange = ALL_DAYS
    mapping: ColumnMapping = STANDARD_MAPPING
    tables: tuple[Table, ...] = DERIVED_TABLES
    run_at: datetime = field(default_factory=utc_now)
    lifetime_history: bool = False
    replace: bool = False
    null_is_empty: bool = False

    def __post_init__(self) -> None:
        if self.replace and self.days != ALL_DAYS:
            raise ValueError(
                "Replacing the metric tables from a date range would lose other days"
            )


def refresh(
    source: DataFrame, store: SnapshotStore, options: RefreshOptions | None = None
) -> Snapshot:
    """Recompute the derived tables, merge them into the store and publish them atomically.

    Fails before any write if the source is missing its email or date column. Missing tables are
    created with their declared schema, even if no row has a date. The refresh is idempotent: after
    a failure, readers still see the previous snapshot and the call is safe to retry. The snapshot's
    ``undated_rows`` note records the number of source rows without a date.
    """
    return stage_refresh(source, store, options or RefreshOptions()).publish()


def stage_refresh(
    source: DataFrame, store: SnapshotStore, options: RefreshOptions
) -> Draft:
    """Write the refreshed tables to a draft without publishing it."""
    contacts = map_columns(source, options.mapping)
    draft = store.draft()

    def stage_merges() -> None:
        updates = recompute_metrics(contacts, options)
        merge_tasks = [
            partial(_stage_merge, draft, *item, options) for item in updates.items()
        ]
        run_concurrently(store.spark, merge_tasks)

    export_task = partial(stage_exports, draft, contacts, options)
    run_concurrently(
        store.spark, [export_task, stage_merges, partial(note_undated, draft, contacts)]
    )
    return draft


def note_undated(draft: Draft, contacts: DataFrame) -> None:
    """Record the number of rows excluded from all tables due to a missing or unparseable date."""
    draft.notes["undated_rows"] = contacts.filter(isnull("created_at")).count()


def reconcile_row_counts(contacts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the published daily counts, plus counts for undated contacts under a null date."""
    undated_df = contacts.filter(isnull("created_at")).withColumn(
        "metric_date", date_literal(None)
    )
    grouped = metrics.class_counts(undated_df, "metric_date").groupBy("metric_date")
    undated_counts_df = grouped.agg(*metrics.kpi_aggregates()).drop("with_email")
    columns = ["metric_date", "total_rows", "valid_emails", "unique_valid_emails"]
    return snapshot.read(DAILY).select(columns).union(undated_counts_df)


def recompute_metrics(
    contacts: DataFrame, options: RefreshOptions
) -> dict[Table, DataFrame]:
    """Return the recomputed rows for each requested metric table.

    When several tables are requested, they roll up from one materialized daily grain. The source
    is then scanned only once, and the tables stay consistent even if it changes during the run.
    """
    metric_tables = [table for table in options.tables if table in _METRIC_ROLLUPS]
    in_range_df = filter_created_within(contacts, options.days)
    if len(metric_tables) > 1:
        grain_df = materialize(
            metrics.daily_grain(in_range_df, options.null_is_empty), TEXT_COMPRESSION
        )
    elif DAILY in metric_tables:
        grain_df = metrics.daily_grain(in_range_df, options.null_is_empty)
    else:
        grain_df = metrics.address_days(in_range_df)
    updates = {table: _METRIC_ROLLUPS[table](grain_df) for table in metric_tables}
    if options.lifetime_history and HISTORY in updates:
        updates[HISTORY] = metrics.address_history(metrics.address_days(contacts))
    return updates


def get_affected_keys(contacts: DataFrame) -> dict[Table, DataFrame]:
    """Return the keys that a refresh from ``contacts`` would upsert into each metric table."""
    valid_df = metrics.address_days(contacts)
    return {
        DAILY: with_metric_date(contacts).select(*DAILY.keys).distinct(),
        DOMAINS: metrics.domain_counts(valid_df).select(*DOMAINS.keys),
        HISTORY: metrics.address_history(valid_df).select(*HISTORY.keys),
    }


def stage_exports(draft: Draft, contacts: DataFrame, options: RefreshOptions) -> None:
    """Write the detail table, then compute occurrences from it to avoid rescanning the source."""
    if DETAIL in options.tables:
        draft.write(DETAIL, detail_rows(contacts))
        contacts = draft.read(DETAIL)
    if OCCURRENCES in options.tables:
        draft.write(OCCURRENCES, metrics.raw_occurrences(contacts))


def _stage_merge(
    draft: Draft, table: Table, updates_df: DataFrame, options: RefreshOptions
) -> None:
    base_snapshot = Snapshot(updates_df.sparkSession) if options.replace else draft.base
    existing_df, unchanged_partitions = base_snapshot.read_months(table, options.days)
    if table == DAILY:
        merged_df = merge.merge_daily(existing_df, updates_df, options.run_at).orderBy(
            "metric_date"
        )
    elif table == DOMAINS:
        merged_df = merge.merge_domains(existing_df, updates_df, options.days)
    elif options.days == ALL_DAYS or options.lifetime_history:
        merged_df = merge.merge_history(existing_df, updates_df, options.run_at)
    else:
        merged_df = merge.merge_history_incremental(
            existing_df, materialize(updates_df, TEXT_COMPRESSION), options.run_at
        )
    draft.write(table, merged_df, keep=unchanged_partitions)


def restore_lifetime_counts(
    contacts: DataFrame, store: SnapshotStore, run_at: datetime | None = None
) -> DataFrame:
    """Recount all contacts to restore address history counts overwritten by date-range refreshes.

    Returns the published rows with the merge ``outcome`` for each address. The outcome is not
    persisted, so a rerun leaves the table unchanged.
    """
    draft = store.draft()
    lifetime_df = metrics.address_history(metrics.address_days(contacts))
    merged_df = materialize(
        merge.merge_history(draft.read(HISTORY), lifetime_df, run_at or utc_now())
    )
    draft.write(HISTORY, merged_df)
    draft.publish()
    return merged_df


def refresh_affected_days(
    contacts: DataFrame,
    feed: DataFrame,
    store: SnapshotStore,
    run_at: datetime | None = None,
) -> Snapshot:
    """Upsert daily metrics for only the days on which feed messages were created.

    Distinct counts are not additive, so those days are recomputed from the union of contacts and
    messages. The affected dates are published alongside the daily table as ``RECOMPUTED_DAYS``.
    """
    draft = store.draft()
    draft.write(
        RECOMPUTED_DAYS, with_metric_date(feed).select("metric_date").distinct()
    )
    columns = ["email", "created_at", "opens", "clicks"]
    messages_df = deduplicate_messages(feed, *columns)
    # One row per day is small enough to collect. The range predicates are pushed down to the
    # contacts scan, and a broadcast semi join selects the exact days without a shuffle.
    days_df = draft.read(RECOMPUTED_DAYS)
    date_ranges = covering_ranges(day for (day,) in days_df.collect())
    date_filter = reduce(
        or_, [r.covers(col("created_at")) for r in date_ranges], lit(False)
    )
    source = with_metric_date(
        contacts.filter(date_filter)
        .select(columns)
        .unionByName(messages_df.select(columns))
    )
    affected_df = source.join(broadcast(days_df), "metric_date", "left_semi")
    updates_df = metrics.daily_metrics(metrics.daily_grain(affected_df))
    _stage_merge(draft, DAILY, updates_df, RefreshOptions(run_at=run_at or utc_now()))
    return draft.publish()
