"""Named queries that write the tables of a data directory to each sink and read them back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.audits.totals import control_totals, month_totals
from mailtally.operators import metrics
from mailtally.operators.contacts import filter_created_within, project_detail
from mailtally.plans.refresh import RefreshOptions, refresh
from mailtally.presets import REFRESH_DAYS, REPORT_SLICE
from mailtally.schemas import (
    DAILY,
    DETAIL,
    DOMAINS,
    HISTORY,
    METRIC_TABLES,
    OCCURRENCES,
)
from mailtally.sources import csv_files, detail
from mailtally.sources.store import Snapshot
from mailtally.sources.tables import (
    empty_store,
    read_source,
    read_stored,
    read_table,
    seeded_store,
)
from mailtally.workspace import materialize

REPUBLISHED_MONTHS = (date(2024, 12, 1), date(2025, 1, 1))


def export_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export dated contacts with their raw emails to year/month partitions and read them back."""
    contacts = read_table(spark, data_dir, "contacts")
    return detail.export_detail(contacts, empty_store(spark)).read(DETAIL)


def export_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return counts per raw email, agency, destination, stage, booking and day."""
    occurrences = metrics.raw_occurrences(read_table(spark, data_dir, "contacts"))
    return empty_store(spark).publish({OCCURRENCES: occurrences}).read(OCCURRENCES)


def export_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three stored metric tables to CSV and return control totals for the export."""
    tables = {table: read_stored(spark, data_dir, table) for table in METRIC_TABLES}
    exported = csv_files.export_csv(tables, empty_store(spark))
    return control_totals(
        {table: csv_files.read_csv(exported, table) for table in tables}
    )


def detail_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace two archive months with rows from contacts and return totals per month partition."""
    store = empty_store(spark)
    detail.export_detail(read_table(spark, data_dir, "detail_archive"), store)
    contacts = read_table(spark, data_dir, "contacts")
    return month_totals(
        detail.replace_months(contacts, store, REPUBLISHED_MONTHS).read(DETAIL)
    )


def scan_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive by month and read back a date range using partition pruning."""
    archive = read_table(spark, data_dir, "detail_archive")
    partitioned_df = detail.export_detail(archive, empty_store(spark)).read(DETAIL)
    return detail.scan_date_range(partitioned_df, REPORT_SLICE.days)


def scan_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three stored metric tables with their declared schemas and return control totals."""
    return control_totals(
        {table: read_stored(spark, data_dir, table) for table in METRIC_TABLES}
    )


def create_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing domain table in a seeded store and return control totals."""
    store = seeded_store(spark, data_dir, (DAILY, HISTORY))
    return _metric_totals(store.create_if_absent(METRIC_TABLES))


def sink_metric_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three metric tables, replacing the stored rows, and return control totals."""
    options = RefreshOptions(tables=METRIC_TABLES, replace=True)
    contacts = read_source(spark, data_dir, "contacts")
    return _metric_totals(refresh(contacts, seeded_store(spark, data_dir), options))


def sink_occurrences_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's occurrence counts as a snapshot and read them back."""
    occurrences = metrics.raw_occurrences(read_table(spark, data_dir, "detail_archive"))
    return empty_store(spark).publish({OCCURRENCES: occurrences}).read(OCCURRENCES)


def _metric_totals(snapshot: Snapshot) -> DataFrame:
    return control_totals({table: snapshot.read(table) for table in METRIC_TABLES})
