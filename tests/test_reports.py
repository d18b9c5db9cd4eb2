"""Test dashboard metrics against hand-computed values, and the rows quarantined by audits."""

from datetime import date

import pytest

from mailtally import catalog
from mailtally.analytics.agencies import valid_share_shift
from mailtally.audits import rejects, stored
from mailtally.functions.dates import DateRange
from mailtally.operators.contacts import map_columns
from mailtally.operators.slices import SliceFilter
from mailtally.reports import requests
from mailtally.reports.filtered import FilteredReport, read_slice
from mailtally.reports.history import HistoryReport
from mailtally.schemas import DETAIL, METRIC_TABLES
from mailtally.sources.detail import export_detail
from mailtally.sources.tables import empty_store, read_stored, read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
)
from tests.samples import make_input_df, make_example_source


@pytest.fixture(scope="module")
def folders(spark):
    return export_detail(
        map_columns(make_example_source(spark)), empty_store(spark)
    ).read(DETAIL)


@pytest.mark.parametrize(
    ("chosen", "kpis", "duplicates"),
    [
        (SliceFilter(agency=""), (12, 10, 7, 7, 4), (0, 3)),
        (SliceFilter(DateRange(start=date(2025, 9, 30))), (5, 4, 3, 3, 3), (-3, 0)),
        (SliceFilter(destination="cancún"), (5, 5, 5, 5, 2), (2, 3)),
        (SliceFilter(agency="none"), (0, 0, 0, 0, 0), (0, 0)),
        (SliceFilter(agency="x' OR '1'='1"), (0, 0, 0, 0, 0), (0, 0)),
        (SliceFilter(locator="l.", literal=True), (0, 0, 0, 0, 0), (0, 0)),
    ],
)
def test_kpis_and_duplicate_counts(folders, chosen, kpis, duplicates):
    report = FilteredReport(read_slice(folders, chosen))
    assert report.kpis().first() == kpis
    assert report.reasons().filter("reason = 'duplicate'").first()[1:] == duplicates


def test_top_domains_and_duplicates(folders):
    report = FilteredReport(folders)
    case_sensitive_counts = [("a.example", 3), ("b.example", 2), ("A.example", 1)]
    assert report.top_domains(3).collect() == case_sensitive_counts
    assert report.top_domains(1, fold_case=True).collect() == [("a.example", 4)]
    assert report.top_duplicates().collect() == [("ana@a.example", 4)]


def test_date_filter_prunes_month_partitions(folders):
    october_df = read_slice(
        folders, SliceFilter(DateRange(date(2025, 10, 1), date(2026, 1, 1)))
    )
    assert len(october_df.collect()) == 3
    scan = october_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_single_page_matches_full_pagination(spark, odd_dir):
    report = HistoryReport(
        *(read_stored(spark, odd_dir, table) for table in METRIC_TABLES)
    )
    third_page_df = (
        report.pages(size=7).filter("page = 2").orderBy("line").drop("page", "line")
    )
    assert report.page(2, size=7).collect() == third_page_df.collect()


@pytest.mark.parametrize("name", ["request_kpis", "request_top_lists"])
def test_results_are_independent_of_page_size(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(requests, "PAGE_REQUESTS", 4)
    result_df = catalog.all_queries()[name](spark, odd_dir)
    assert_matches_sql(result_df, catalog.sql_definitions()[name], odd_dir)


@pytest.mark.parametrize("count", [40, 1_000])
def test_request_matching_avoids_shuffle_regardless_of_count(spark, odd_dir, count):
    date_range = {"start_date": date(2024, 3, 1), "end_date": date(2024, 3, 31)}
    requests_df = make_input_df(
        spark,
        "report_requests",
        [{"request_id": n, **date_range} for n in range(count)],
    )
    plan = get_physical_plan(
        requests.with_matches(read_table(spark, odd_dir, "detail_archive"), requests_df)
    )
    assert "Exchange" not in plan
    assert plan.count("GreaterThanOrEqual(created_at,2024-03-01)") == -(-count // 100)


def test_agency_contributions_sum_to_total_valid_share_change(spark):
    contributions = valid_share_shift(map_columns(make_example_source(spark))).collect()
    assert {row.month_start for row in contributions} == {date(2025, 10, 1)}
    total_contribution = sum(
        row.quality_points + row.mix_points for row in contributions
    )
    assert total_contribution == pytest.approx(100 * (1 / 3 - 6 / 9))


def test_undated_and_invalid_rows_are_quarantined_with_all_columns(spark, store):
    source_df = make_example_source(spark)
    undated_df = rejects.quarantine_undated(
        rejects.parse_dates(source_df, "created_at"), store
    )
    assert undated_df.collect() == [
        (*source_df.filter("row_id = 13").first(), "unreadable")
    ]

    invalid_df = rejects.quarantine_invalid(source_df, store)
    assert invalid_df.columns == [*source_df.columns, "cause"]
    expected_causes = [(6, "null_value"), (7, "bad_domain"), (11, "non_ascii")]
    assert collect_sorted(invalid_df.select("row_id", "cause")) == expected_causes


def test_consistency_check_records_finding_for_each_violation(spark, store, odd_dir):
    metric_dfs = [read_stored(spark, odd_dir, table) for table in METRIC_TABLES]
    summary_df = stored.check_consistency(*metric_dfs, store)
    findings_df = store.current().read(stored.FINDINGS)
    assert_same_rows(
        findings_df.groupBy("rule_name").count(), summary_df.drop("checked")
    )
    assert findings_df.filter("(metric_date IS NULL) = (email IS NULL)").isEmpty()
