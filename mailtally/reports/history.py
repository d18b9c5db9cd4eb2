"""Historical report built from the three metric tables, without reading contact rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, stack

from mailtally.functions.dates import DateRange, date_literal
from mailtally.functions.numbers import total
from mailtally.operators.contacts import filter_created_within
from mailtally.operators.joins import union_all
from mailtally.operators.ranking import number_rows, top_rows
from mailtally.reports.filtered import TOP_DOMAINS, FilteredReport, as_section
from mailtally.schemas import DAILY_MEASURES, METRIC_TABLES
from mailtally.sources.store import Snapshot

PAGE_SIZE = 10
TOTALS = (
    "total_rows",
    "with_email",
    "valid_emails",
    "sendable_emails",
    "unique_valid_emails",
)


@dataclass(frozen=True)
class HistoryReport:
    """Views over the metric tables. Stored values are reported as is, even if inconsistent."""

    daily: DataFrame
    domains: DataFrame
    history: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> "HistoryReport":
        """Build the report from a single snapshot, so it never mixes tables from different runs."""
        return cls(*(snapshot.read(table) for table in METRIC_TABLES))

    def totals(self) -> DataFrame:
        """Sum the metrics over all days. ``unique_valid_emails`` counts an address once per day."""
        return self.daily.agg(*[total(name).alias(name) for name in TOTALS])

    def series(self) -> DataFrame:
        """Unpivot the nine daily measures for a line chart. Missing days are not filled."""
        return self.daily.unpivot(
            "metric_date", list(DAILY_MEASURES), "variable", "value"
        )

    def top_domains(self, k: int = TOP_DOMAINS) -> DataFrame:
        """Return the top ``k`` domains by valid row count over all days."""
        domain_totals = self.domains.groupBy("domain").agg(F.sum("cnt").alias("cnt"))
        return top_rows(domain_totals, k, "cnt", "domain")

    def page(self, page_index: int = 0, size: int = PAGE_SIZE) -> DataFrame:
        """Return one page of addresses, most frequent first. Use ``pages`` for deep pagination."""
        sorted_df = self._addresses().orderBy(desc("occurrences"), "email")
        return sorted_df.offset(page_index * size).limit(size)

    def pages(self, size: int = PAGE_SIZE) -> DataFrame:
        """Return all addresses with a 0-based ``page`` and a 1-based ``line`` within the page."""
        ranked_df = number_rows(self._addresses(), [desc("occurrences"), "email"])
        row_index = col("place") - 1
        pagination_cols = {
            "page": floor(row_index / size),
            "line": (row_index % size + 1).cast("int"),
        }
        return ranked_df.withColumns(pagination_cols).drop("place")

    def headlines(self) -> DataFrame:
        """Return the totals, top domains and first page as ``section``, ``label``, ``value``."""
        totals = self.totals().select(
            stack(lit(len(TOTALS)), *[c for name in TOTALS for c in (lit(name), name)])
        )
        return union_all(
            [
                as_section(totals.toDF("name", "sum"), "total", "name", "sum"),
                as_section(self.top_domains(), "domain", "domain", "cnt"),
                as_section(
                    self.page(),
                    "address",
                    "email",
                    "occurrences",
                    "first_seen",
                    "last_seen",
                ),
            ]
        )

    def as_rows(self) -> DataFrame:
        """Return the union of ``headlines`` and the daily time series."""
        series = as_section(self.series(), "series", "variable", "value", "metric_date")
        return union_all([self.headlines(), series]).select(
            "section", "label", "metric_date", "value", "first_seen", "last_seen"
        )

    def _addresses(self) -> DataFrame:
        return self.history.select("email", "occurrences", "first_seen", "last_seen")


def date_bounds(daily: DataFrame) -> DataFrame:
    """Return the min and max stored dates, which form the dashboard's default date range."""
    return daily.agg(
        F.min("metric_date").alias("date_min"), F.max("metric_date").alias("date_max")
    )


def opening_kpis(daily: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the default date range and the KPIs for the rows within it.

    The bounds are collected first so that they can filter the scan as literals.
    """
    bounds = date_bounds(daily).first()
    filtered_df = (
        filter_created_within(detail, DateRange(*bounds))
        if bounds.date_min
        else detail.limit(0)
    )
    bound_cols = [
        date_literal(day).alias(name) for name, day in bounds.asDict().items()
    ]
    return FilteredReport(filtered_df).kpis().select(*bound_cols, "*")
