"""Named queries that refresh a new store from a data directory and return the published data."""

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailtally import cli
from mailtally.audits.totals import merge_totals, named_totals, snapshot_totals
from mailtally.functions.dates import DateRange
from mailtally.operators.contacts import REFERRAL_MAPPING
from mailtally.operators.joins import union_all
from mailtally.plans.refresh import (
    RefreshOptions,
    get_affected_keys,
    refresh,
    refresh_affected_days,
    restore_lifetime_counts,
    stage_refresh,
)
from mailtally.plans.removal import summarise_removal, remove_addresses
from mailtally.presets import REFRESH_DAYS, REFRESH_TIME
from mailtally.reports.history import HistoryReport
from mailtally.schemas import (
    DAILY,
    DERIVED_TABLES,
    DETAIL,
    DOMAINS,
    HISTORY,
    METRIC_TABLES,
    OCCURRENCES,
    Table,
)
from mailtally.session import run_concurrently
from mailtally.sources.detail import replace_months
from mailtally.sources.store import Snapshot
from mailtally.sources.tables import (
    empty_store,
    read_source,
    read_stored,
    read_table,
    seeded_store,
    table_path,
)
from mailtally.workspace import materialize

OVERLAPPING_RUNS = (
    (DateRange(date(2025, 9, 1), date(2025, 9, 20)), datetime(2025, 9, 21, 3)),
    (DateRange(date(2025, 9, 10), date(2025, 9, 30)), REFRESH_TIME),
)


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish all five derived tables, and return the daily quality metrics."""
    return _daily_measures(
        refresh(read_source(spark, data_dir, "contacts"), empty_store(spark))
    )


def refresh_mapped_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from referrals, which use different column names and string dates."""
    referrals = read_source(spark, data_dir, "referrals")
    options = RefreshOptions(mapping=REFERRAL_MAPPING)
    return _daily_measures(refresh(referrals, empty_store(spark), options))


def refresh_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert September 2025, publish all five derived tables and return the daily metrics."""
    return _daily_measures(_refresh_month(spark, data_dir, DERIVED_TABLES))


def refresh_range_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert September 2025 and return the stored domain table."""
    return _refresh_month(spark, data_dir, (DOMAINS,)).read(DOMAINS)


def refresh_range_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert September 2025 and return the address history, with changed rows timestamped."""
    return _refresh_month(spark, data_dir, (HISTORY,)).read(HISTORY)


def refresh_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh September 2025, then return the historical KPIs from the published snapshot."""
    report = HistoryReport.of(_refresh_month(spark, data_dir, METRIC_TABLES))
    return report.headlines().select("section", "label", "value")


def refresh_lifetime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore lifetime counts and return the address history with each row's merge outcome."""
    store = seeded_store(spark, data_dir, (HISTORY,))
    merged_df = restore_lifetime_counts(read_table(spark, data_dir, "contacts"), store)
    return merged_df.drop(*HISTORY.stamps)


def refresh_audit_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table with its audit timestamps after two overlapping refreshes."""
    contacts = read_source(spark, data_dir, "contacts")
    store = seeded_store(spark, data_dir, (DAILY,))
    for date_range, run_at in OVERLAPPING_RUNS:
        refresh(
            contacts, store, RefreshOptions(date_range, tables=(DAILY,), run_at=run_at)
        )
    return store.current().read(DAILY)


def refresh_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the days on which feed messages were created, and return the daily table."""
    contacts, feed = (
        read_table(spark, data_dir, name) for name in ("contacts", "contact_feed")
    )
    store = seeded_store(spark, data_dir, (DAILY,))
    return _daily_measures(refresh_affected_days(contacts, feed, store))


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rebuild failing after its daily merge, rerun it and return the table totals."""
    contacts = read_source(spark, data_dir, "contacts")
    store = seeded_store(spark, data_dir)
    stage_refresh(contacts, store, RefreshOptions(tables=(DAILY,)))
    snapshot = refresh(contacts, store, RefreshOptions(tables=METRIC_TABLES))
    return merge_totals(snapshot, get_affected_keys(contacts))


def refresh_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CLI refresh with each combination of date options and return the snapshot totals."""
    start = ["--start", str(REFRESH_DAYS.start)]
    end = ["--end", str(REFRESH_DAYS.end)]
    scenarios = {
        "both": start + end,
        "start": start,
        "end": end,
        "none": [],
        "full": ["--full-rebuild", *start, *end],
    }

    def run_cli(name: str) -> DataFrame:
        store = empty_store(spark)
        env = {
            "MAILTALLY_SOURCE": table_path(data_dir, "contacts"),
            "MAILTALLY_STORE": store.root,
        }
        if cli.main(["refresh", *scenarios[name]], env, lambda: spark):
            raise RuntimeError(f"The refresh with options {scenarios[name]} failed")
        return snapshot_totals(store.current()).select(lit(name).alias("run_form"), "*")

    return union_all(
        run_concurrently(spark, [partial(run_cli, name) for name in scenarios])
    )


def refresh_named_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return totals read via the catalog after each of two refreshes and a month replacement.

    The tables are registered under fixed names in ``namespace``, or in a new namespace if omitted.
    """
    store = seeded_store(
        spark, data_dir, namespace=namespace or f"mailtally_{uuid.uuid4().hex}"
    )
    contacts = read_table(spark, data_dir, "contacts")
    archive = read_table(spark, data_dir, "detail_archive")
    stages = [
        partial(refresh, contacts, store, RefreshOptions(REFRESH_DAYS)),
        partial(
            refresh,
            contacts,
            store,
            RefreshOptions(DateRange.month_of(date(2025, 10, 1))),
        ),
        partial(replace_months, archive, store, [date(2024, 12, 1)]),
    ]
    stage_totals = []
    for stage_number, run_stage in enumerate(stages, start=1):
        run_stage()
        totals_df = named_totals(store.names)
        stage_totals.append(
            materialize(totals_df.select(lit(stage_number).alias("stage"), "*"))
        )
    return union_all(stage_totals)


def remove_listed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the referral addresses from the published tables and return a removal summary."""
    store = seeded_store(spark, data_dir, (HISTORY,))
    options = RefreshOptions(tables=(DETAIL, OCCURRENCES))
    before = refresh(read_source(spark, data_dir, "contacts"), store, options)
    removal_df = read_table(spark, data_dir, "referrals").select(
        col("mail").alias("email")
    )
    return summarise_removal(before, remove_addresses(removal_df, store))


def _refresh_month(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...]
) -> Snapshot:
    store = seeded_store(
        spark, data_dir, tuple(t for t in tables if t in METRIC_TABLES)
    )
    options = RefreshOptions(REFRESH_DAYS, tables=tables, run_at=REFRESH_TIME)
    return refresh(read_source(spark, data_dir, "contacts"), store, options)


def _daily_measures(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(DAILY).drop(*DAILY.stamps)
