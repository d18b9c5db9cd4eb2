"""Test refresh output, idempotency and failure recovery. All data is synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mailtally import catalog
from mailtally.functions.dates import DateRange
from mailtally.operators import merge
from mailtally.operators.contacts import MissingColumnsError, map_columns
from mailtally.plans.refresh import (
    RECOMPUTED_DAYS,
    RefreshOptions,
    refresh,
    refresh_affected_days,
    restore_lifetime_counts,
)
from mailtally.reports.history import HistoryReport
from mailtally.schemas import (
    DAILY,
    DERIVED_TABLES,
    DETAIL,
    DOMAINS,
    HISTORY,
    OCCURRENCES,
)
from mailtally.sources.tables import read_source, seeded_store
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_tables,
    collect_sorted,
)
from tests.samples import EXAMPLE_DAILY_METRICS, make_input_df, make_example_source

INITIAL_REFRESH_OPTIONS = RefreshOptions(run_at=datetime(2025, 10, 2))
INCREMENTAL_REFRESH_OPTIONS = RefreshOptions(
    DateRange(start=date(2025, 9, 30)), run_at=datetime(2025, 10, 3)
)


def get_ana_history(snapshot):
    return snapshot.read(HISTORY).filter("email = 'ana@a.example'").first()


def test_full_rebuild_publishes_all_five_tables(spark, store, odd_dir):
    snapshot = refresh(read_source(spark, odd_dir, "contacts"), store)
    sql_definitions = catalog.sql_definitions()
    for table, query_name in {
        DAILY: "metrics_daily",
        DOMAINS: "domains_daily",
        HISTORY: "email_history",
        OCCURRENCES: "export_occurrences",
        DETAIL: "export_detail",
    }.items():
        assert_matches_sql(
            snapshot.read(table).drop(*table.stamps),
            sql_definitions[query_name],
            odd_dir,
        )
    metric_dates = [row.metric_date for row in snapshot.read(DAILY).collect()]
    assert metric_dates == sorted(metric_dates)


def test_refresh_is_idempotent_including_audit_timestamps(spark, store):
    first = refresh(make_example_source(spark), store, INITIAL_REFRESH_OPTIONS)
    second = refresh(
        make_example_source(spark),
        store,
        replace(INITIAL_REFRESH_OPTIONS, run_at=datetime(2030, 1, 1)),
    )
    assert collect_tables(second) == collect_tables(first)


def test_undated_input_produces_empty_tables_with_expected_schemas(spark, store):
    snapshot = refresh(
        make_input_df(spark, "contacts", [{"email": "ana@a.example"}]), store
    )
    for table in DERIVED_TABLES:
        assert snapshot.has(table)
        assert (snapshot.read(table).schema, snapshot.read(table).count()) == (
            table.schema,
            0,
        )


def test_missing_column_fails_before_any_write(spark, store, tmp_path):
    with pytest.raises(MissingColumnsError):
        refresh(make_example_source(spark).drop("email"), store)
    assert not list(tmp_path.iterdir())


def test_incremental_refresh_overwrites_lifetime_counts_until_restored(spark, store):
    source_df = make_example_source(spark)
    refresh(source_df, store, INITIAL_REFRESH_OPTIONS)
    snapshot = refresh(source_df, store, INCREMENTAL_REFRESH_OPTIONS)
    assert_same_rows(snapshot.read(DAILY).drop(*DAILY.stamps), EXAMPLE_DAILY_METRICS)
    assert snapshot.read(DETAIL).count() == 12
    assert get_ana_history(snapshot)[1:] == (
        1,
        date(2025, 9, 1),
        date(2025, 9, 30),
        INCREMENTAL_REFRESH_OPTIONS.run_at,
    )

    outcome_counts_df = (
        restore_lifetime_counts(map_columns(source_df), store)
        .groupBy("outcome")
        .count()
    )
    assert collect_sorted(outcome_counts_df) == [("unchanged", 3), ("updated", 1)]
    restored_snapshot = store.current()
    assert get_ana_history(restored_snapshot).occurrences == 4
    restore_lifetime_counts(map_columns(source_df), store, datetime(2030, 1, 1))
    assert_same_rows(store.current().read(HISTORY), restored_snapshot.read(HISTORY))


def test_incremental_refresh_can_keep_lifetime_counts(spark, store):
    snapshot = refresh(
        make_example_source(spark),
        store,
        replace(INCREMENTAL_REFRESH_OPTIONS, lifetime_history=True),
    )
    assert (snapshot.read(DAILY).count(), get_ana_history(snapshot).occurrences) == (
        2,
        4,
    )


def test_only_replace_mode_deletes_keys_missing_from_source(spark, store):
    refresh(make_example_source(spark), store)
    remaining_df = make_example_source(spark).filter("row_id = 12")
    assert refresh(remaining_df, store).read(HISTORY).count() == 4
    assert (
        refresh(remaining_df, store, RefreshOptions(replace=True)).read(HISTORY).count()
        == 1
    )
    with pytest.raises(ValueError, match="would lose other days"):
        replace(INCREMENTAL_REFRESH_OPTIONS, replace=True)


def test_retry_after_failure_matches_uninterrupted_run(spark, odd_dir, monkeypatch):
    contacts_df = read_source(spark, odd_dir, "contacts")
    store = seeded_store(spark, odd_dir)
    initial_tables = collect_tables(store.current())

    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(merge, "merge_domains", simulate_failure)
        patch.setattr(merge, "merge_history", simulate_failure)
        refresh(contacts_df, store, INITIAL_REFRESH_OPTIONS)
    assert any("/tables/daily/" in folder for folder in store.unused_folders())
    assert collect_tables(store.current()) == initial_tables

    expected_snapshot = refresh(
        contacts_df, seeded_store(spark, odd_dir), INITIAL_REFRESH_OPTIONS
    )
    assert collect_tables(
        refresh(contacts_df, store, INITIAL_REFRESH_OPTIONS)
    ) == collect_tables(expected_snapshot)


def test_report_snapshot_is_isolated_from_later_refreshes(spark, store):
    refresh(make_example_source(spark).filter("row_id = 12"), store)
    report = HistoryReport.of(store.current())
    refresh(make_example_source(spark), store)
    assert report.headlines().agg(count("*"), F.max("value")).first() == (7, 1)


def test_late_arriving_rows_recompute_and_record_only_affected_days(spark, store):
    def make_contact(email, day):
        return {"email": email, "created_at": datetime(2025, 9, day)}

    contacts_df = make_input_df(
        spark, "contacts", [make_contact("a@a.ex", 1), make_contact("a@a.ex", 2)]
    )
    message = {"message_id": 1, **make_contact("A@a.ex", 2)}
    feed_df = make_input_df(
        spark, "contact_feed", [message, message, {"message_id": 2}]
    )
    snapshot = refresh_affected_days(contacts_df, feed_df, store, datetime(2025, 10, 1))
    assert collect_sorted(snapshot.read(RECOMPUTED_DAYS)) == [(date(2025, 9, 2),)]
    assert collect_sorted(
        snapshot.read(DAILY).select("total_rows", "unique_valid_emails")
    ) == [(2, 1)]
    assert_same_rows(
        refresh_affected_days(contacts_df, feed_df, store).read(DAILY),
        snapshot.read(DAILY),
    )
