"""Tests for catalog names, incremental refresh, compaction and removal. All rows are synthetic."""

import uuid
from datetime import date, datetime

import pytest

from mailtally.functions.dates import DateRange, covering_ranges
from mailtally.operators.contacts import ColumnMapping, map_columns
from mailtally.plans.refresh import (
    RefreshOptions,
    refresh,
    refresh_affected_days,
    reconcile_row_counts,
)
from mailtally.plans.removal import summarise_removal, remove_addresses
from mailtally.schemas import DERIVED_TABLES, DETAIL, DOMAINS, HISTORY, OCCURRENCES
from mailtally.sources import detail
from mailtally.sources.names import CatalogNames
from mailtally.sources.store import Draft, SnapshotStore
from mailtally.sources.tables import read_table
from tests.compare import collect_tables, get_physical_plan, collect_sorted
from tests.samples import make_input_df, make_example_source

OCTOBER_REFRESH_OPTIONS = RefreshOptions(DateRange.month_of(date(2025, 10, 1)))


@pytest.fixture
def named_store(spark, tmp_path):
    return SnapshotStore(
        spark, str(tmp_path / "it's a store"), f"metrics_{uuid.uuid4().hex}"
    )


def read_derived_tables_by_name(store):
    return {
        table.name: collect_sorted(store.spark.table(store.names.of(table)))
        for table in DERIVED_TABLES
    }


def make_contacts_for_month(spark, month, *emails):
    created_at = datetime(2025, month, 5)
    dimensions = dict.fromkeys(("agency", "destination", "activation", "locator"), "x")
    rows = [
        {"email": email, "created_at": created_at, **dimensions} for email in emails
    ]
    return make_input_df(spark, "contacts", rows).coalesce(1)


def test_catalog_names_track_latest_snapshot(spark, named_store):
    steps = [
        lambda: refresh(
            make_example_source(spark), named_store, OCTOBER_REFRESH_OPTIONS
        ),
        lambda: refresh(make_example_source(spark), named_store),
        lambda: detail.replace_months(
            make_contacts_for_month(spark, 9, "z"), named_store, [date(2025, 9, 1)]
        ),
        lambda: detail.append_detail(
            make_contacts_for_month(spark, 9, "y"), named_store
        ),
    ]
    for step in steps:
        assert collect_tables(step()) == read_derived_tables_by_name(named_store)
    october = spark.sql(
        f"SELECT * FROM {named_store.names.of(DETAIL)} WHERE month = 10"
    )
    assert october.count() == 3 and all(
        "month=10" in path for path in october.inputFiles()
    )

    other_store = SnapshotStore(spark, named_store.root, f"other_{uuid.uuid4().hex}")
    other_store.restore_names()
    assert read_derived_tables_by_name(other_store) == read_derived_tables_by_name(
        named_store
    )


def test_partial_catalog_update_failure_keeps_previous_rows(
    spark, named_store, monkeypatch
):
    before = collect_tables(
        refresh(make_example_source(spark), named_store, OCTOBER_REFRESH_OPTIONS)
    )
    original_point = CatalogNames._point

    def fail_on_history(names, table, folders):
        if table == HISTORY:
            raise OSError("The catalog is away")
        original_point(names, table, folders)

    monkeypatch.setattr(CatalogNames, "_point", fail_on_history)
    with pytest.raises(OSError):
        refresh(make_example_source(spark), named_store)
    assert read_derived_tables_by_name(named_store) == before


def test_store_root_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcard"):
        SnapshotStore(spark, str(tmp_path / "store[eu]"))


def test_date_range_refresh_preserves_domain_files_of_other_months(spark, store):
    before = refresh(make_example_source(spark), store)
    after = refresh(make_example_source(spark), store, OCTOBER_REFRESH_OPTIONS)
    retained_folders = set(before.folders_of(DOMAINS)) & set(after.folders_of(DOMAINS))
    assert [folder[-6:] for folder in retained_folders] == ["202509"]
    assert collect_sorted(after.read(DOMAINS)) == collect_sorted(before.read(DOMAINS))


def test_affected_day_filters_are_pushed_down_to_contacts_scan(
    spark, store, odd_dir, monkeypatch
):
    plans, original_write = [], Draft.write

    def write_spy(draft, table, df, keep=()):
        plans.append(get_physical_plan(df))
        original_write(draft, table, df, keep)

    monkeypatch.setattr(Draft, "write", write_spy)
    timestamps = [datetime(2025, 9, day, 8) for day in (1, 2, 20)]
    messages = [
        {"message_id": t.day, "received_at": t, "created_at": t} for t in timestamps
    ]
    feed = make_input_df(spark, "contact_feed", messages)
    refresh_affected_days(read_table(spark, odd_dir, "contacts"), feed, store)
    pushed = "".join(
        line for line in plans[-1].splitlines() if line.startswith("PushedFilters")
    )
    for start, end in (("01", "03"), ("20", "21")):
        assert (
            f",2025-09-{start}T00:00),LessThan(created_at,2025-09-{end}T00:00)"
            in pushed
        )


def test_covering_ranges_merges_across_smallest_gaps_first():
    days = [date(2025, 1, day) for day in (20, 1, 2, 4, 30, 2)]

    def get_spans(max_ranges):
        return [
            (span.start.day, span.end.day) for span in covering_ranges(days, max_ranges)
        ]

    assert get_spans(9) == [(1, 2), (4, 4), (20, 20), (30, 30)]
    assert (get_spans(2), get_spans(1), covering_ranges([])) == (
        [(1, 4), (20, 30)],
        [(1, 30)],
        [],
    )


def test_lenient_date_parsing_is_opt_in_and_undated_rows_are_reported(spark, store):
    parseable = [
        "2025-09-01 10:00:00.123",
        "2025-09-01T23:00:00-05:00",
        " 01/09/2025T10:00Z ",
    ]
    parseable += ["2025-09-01T10:00:00Z", "2025-09-01 10:00"]
    unparseable = [
        "2025-09-01 24:00",
        "2025-02-30 10:00",
        "2025-09-01Z",
        "2025-09-01 10:00.5",
        None,
    ]
    rows = [("a@a.ex", text) for text in parseable + unparseable]
    source = spark.createDataFrame(rows, "email string, created_at string")
    assert refresh(source, store).notes["undated_rows"] == 10
    mapping = ColumnMapping(lenient_dates=True)
    snapshot = refresh(source, store, RefreshOptions(mapping=mapping))
    assert snapshot.notes["undated_rows"] == 5
    reconciliation = reconcile_row_counts(map_columns(source, mapping), snapshot)
    assert collect_sorted(reconciliation) == [
        (date(2025, 9, 1), 5, 5, 1),
        (None, 5, 5, 1),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, store
):
    detail.append_detail(make_contacts_for_month(spark, 1, "a"), store)
    for _ in range(6):
        before = detail.append_detail(
            make_contacts_for_month(spark, 2, "b", "b", None), store
        )
    target_file_bytes = sum(detail.month_file_sizes(store, before)[2025, 2]) // 3 + 1
    after = detail.compact_months(store, target_file_bytes)
    assert collect_sorted(after.read(DETAIL)) == collect_sorted(before.read(DETAIL))
    assert detail.month_folders(after)[2025, 1] == detail.month_folders(before)[2025, 1]
    summary = detail.summarise_compaction(store, before, after)
    assert collect_sorted(summary) == [
        (2025, 1, 1, 1, 1, 1, 1),
        (2025, 2, 6, 18, 2, 6, 3),
    ]
    fully_compacted = detail.compact_months(store)
    assert len(fully_compacted.read(DETAIL).inputFiles()) == 2
    assert detail.compact_months(store).version == fully_compacted.version


def test_removal_deletes_address_from_all_tables_and_skips_unaffected_months(
    spark, store
):
    to_remove = ["kim@a.ex", " KIM@A.EX\u00a0", "Kim <kim@a.ex>", "b@a.ex;kim@a.ex"]
    to_retain = ["\u212aim@a.ex", "xkim@a.ex", "kim@a.ex.", "junk", None]
    contacts = make_contacts_for_month(spark, 1, *to_remove, *to_retain).union(
        make_contacts_for_month(spark, 2, "b@a.ex")
    )
    before = refresh(
        contacts.union(make_contacts_for_month(spark, 3, "kim@a.ex")), store
    )
    removal_requests = spark.createDataFrame(
        [(" Kim@a.ex",), ("junk",), (None,)], "email string"
    )
    after = remove_addresses(removal_requests, store)

    assert {row.email for row in after.read(DETAIL).collect()} == {*to_retain, "b@a.ex"}
    assert {row.email for row in after.read(HISTORY).collect()} == {
        "xkim@a.ex",
        "b@a.ex",
    }
    assert not {row.email for row in after.read(OCCURRENCES).collect()} & set(
        map(str.lower, to_remove)
    )
    assert detail.month_folders(after)[2025, 2] == detail.month_folders(before)[2025, 2]
    summary = collect_sorted(
        summarise_removal(before, after).filter("table_name = 'detail'")
    )
    assert [row[2:] for row in summary] == [(4, 5, 4), (0, 1, 1), (1, 0, 0)]
    assert remove_addresses(removal_requests, store).version == after.version
