"""Named queries for the dashboard's reports and their individual sections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailtally.functions.dates import DateRange
from mailtally.operators import metrics
from mailtally.operators.slices import SliceFilter
from mailtally.presets import REPORT_SLICE
from mailtally.reports import history, requests
from mailtally.reports.filtered import FilteredReport, read_slice
from mailtally.schemas import DAILY, DETAIL, METRIC_TABLES
from mailtally.sources.detail import export_detail
from mailtally.sources.tables import empty_store, read_stored, read_table
from mailtally.workspace import ensure_parallelism

DRILL_DOWN_SLICE = SliceFilter(
    DateRange(date(2023, 3, 10), date(2024, 11, 20)),
    agency="^(web|tour)_",
    destination=r"bahía|ondurí \(norte\)",
    activation="booking|check_(in|out)",
    locator="[a-m]",
)


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the filtered report for one archive slice, read from year/month partitions."""
    return FilteredReport(
        read_slice(_archive_folders(spark, data_dir), REPORT_SLICE)
    ).as_rows()


def detail_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive rows matching a date range and all four patterns from month partitions."""
    return read_slice(_archive_folders(spark, data_dir), DRILL_DOWN_SLICE)


def range_email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each address in the report slice."""
    return metrics.email_counts(_report_rows(spark, data_dir))


def range_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPIs for the report slice."""
    return FilteredReport(_report_rows(spark, data_dir)).kpis()


def range_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the report slice as percentages."""
    return FilteredReport(_report_rows(spark, data_dir)).percentages()


def range_dq_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the report slice by data quality reason."""
    return FilteredReport(_report_rows(spark, data_dir)).reasons()


def top_domains_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent domains in the report slice, preserving case."""
    return FilteredReport(_report_rows(spark, data_dir)).top_domains()


def top_duplicates_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most duplicated addresses in the report slice."""
    return FilteredReport(_report_rows(spark, data_dir)).top_duplicates()


def quality_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all contacts by data quality reason, with dashboard and mutually exclusive counts."""
    return FilteredReport(read_table(spark, data_dir, "contacts")).reasons()


def default_range_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default view: KPIs for contacts between the min and max stored dates."""
    daily = read_stored(spark, data_dir, DAILY)
    return history.opening_kpis(daily, read_table(spark, data_dir, "contacts"))


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the historical report: totals, daily series, top domains and first address page."""
    return _stored_report(spark, data_dir).as_rows()


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five daily KPIs over all contact dates."""
    return _rebuilt_report(spark, data_dir).totals()


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max contact dates: the dashboard's default range after a rebuild."""
    return history.date_bounds(
        metrics.daily_totals(read_table(spark, data_dir, "contacts"))
    )


def daily_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine daily contact measures in long format, for a line chart."""
    return _rebuilt_report(spark, data_dir).series()


def top_domains_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten domains by valid row count over all stored days."""
    return _stored_report(spark, data_dir).top_domains()


def email_history_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the address ranking without a full table sort."""
    return _stored_report(spark, data_dir).page(1)


def email_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored addresses by frequency and paginate them, ten per page."""
    return _stored_report(spark, data_dir).pages()


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every submitted filter in one job."""
    archive = ensure_parallelism(read_table(spark, data_dir, "detail_archive"))
    return requests.request_kpis(
        archive, read_table(spark, data_dir, "report_requests")
    )


def request_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top domains and top duplicates for every submitted filter in one job."""
    archive = ensure_parallelism(read_table(spark, data_dir, "detail_archive"))
    return requests.request_top_lists(
        archive, read_table(spark, data_dir, "report_requests")
    )


def _archive_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_table(spark, data_dir, "detail_archive")
    return export_detail(archive, empty_store(spark)).read(DETAIL)


def _report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_archive").filter(
        REPORT_SLICE.condition()
    )


def _stored_report(spark: SparkSession, data_dir: str) -> history.HistoryReport:
    return history.HistoryReport(
        *(read_stored(spark, data_dir, table) for table in METRIC_TABLES)
    )


def _rebuilt_report(spark: SparkSession, data_dir: str) -> history.HistoryReport:
    grain = metrics.daily_grain(read_table(spark, data_dir, "contacts"))
    return history.HistoryReport(
        metrics.daily_metrics(grain),
        metrics.domain_counts(grain),
        metrics.address_history(grain),
    )
