"""Report metrics for a filtered slice of the detail table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    isnull,
    lit,
    lower,
    stack,
    struct,
)

from mailtally.functions import emails
from mailtally.functions.numbers import percent, total
from mailtally.operators.joins import union_all
from mailtally.operators.metrics import class_counts, kpi_aggregates
from mailtally.operators.ranking import top_rows
from mailtally.operators.slices import SliceFilter
from mailtally.sources.detail import scan_date_range

TOP_DOMAINS = 10
TOP_DUPLICATES = 20
KPI_COLUMNS = ("total", "with_email", "valid", "sendable", "unique_sendable")


def read_slice(partitioned_df: DataFrame, slice_filter: SliceFilter) -> DataFrame:
    """Read the detail rows matching a filter, pruning month partitions outside its date range."""
    return scan_date_range(partitioned_df, slice_filter.days).filter(
        slice_filter.condition()
    )


def summarise(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``class_counts`` into ``KPI_COLUMNS`` and the row count of duplicated addresses.

    Every valid row is sendable: nothing is suppressed or deduplicated.
    """
    is_duplicate = col("address").isNotNull() & (col("row_count") > 1)
    return (
        counts.groupBy(*by)
        .agg(
            *kpi_aggregates(unique="unique_sendable"),
            total("row_count", is_duplicate).alias("repeated_rows"),
        )
        .withColumn("sendable", col("valid"))
    )


def as_section(
    rows: DataFrame, section: str, label_col: str, value_col: str, *extra_cols: str
) -> DataFrame:
    """Convert a report section to long format: ``section``, ``label``, ``value``."""
    return rows.select(
        lit(section).alias("section"),
        col(label_col).alias("label"),
        col(value_col).alias("value"),
        *extra_cols,
    )


class FilteredReport:
    """Lazily evaluated KPIs, percentages, data quality breakdown and top-k lists for a slice."""

    def __init__(self, rows: DataFrame, null_is_empty: bool = False):
        self._rows = rows
        self._counts = class_counts(rows, null_is_empty=null_is_empty)

    def kpis(self) -> DataFrame:
        """Return a single row of KPIs, all zero for an empty slice."""
        return summarise(self._counts).select(*KPI_COLUMNS)

    def percentages(self) -> DataFrame:
        """Return each KPI as a percentage of all rows, or of rows with an email for ``valid``."""
        return summarise(self._counts).select(
            _unpivot_metrics(_percentages()).alias("category", "pct")
        )

    def reasons(self) -> DataFrame:
        """Count rows per data quality reason under two definitions.

        ``cnt_reference`` follows the dashboard's existing definition: ``ok`` overlaps
        ``duplicate``, which is the row count of duplicated addresses minus the total number of
        distinct addresses and can be negative. ``cnt_exclusive`` uses mutually exclusive
        categories, so it sums to the total row count.
        """
        exclusive_counts = _reasons() | {
            "ok": col("unique_sendable"),
            "duplicate": col("valid") - col("unique_sendable"),
        }
        reason_counts = _unpivot_metrics(_reasons(), exclusive_counts).alias(
            "reason", "cnt_reference", "cnt_exclusive"
        )
        return summarise(self._counts).select(reason_counts)

    def top_domains(self, k: int = TOP_DOMAINS, fold_case: bool = False) -> DataFrame:
        """Return the top ``k`` domains by valid row count, case-sensitive unless ``fold_case``."""
        valid_df = self._rows.select(
            explode(emails.valid_email_list(col("email"))).alias("email")
        )
        domain = emails.domain(lower("email") if fold_case else col("email"))
        return top_rows(
            valid_df.groupBy(domain.alias("domain")).count(), k, "count", "domain"
        )

    def top_duplicates(self, k: int = TOP_DUPLICATES) -> DataFrame:
        """Return the ``k`` most frequent addresses that occur more than once."""
        counts = self._counts.select(
            col("address").alias("email"), col("row_count").alias("occurrences")
        )
        # Sort nulls last and drop them after the limit. An earlier filter would be pushed down to
        # the scan, preventing this query from reusing the KPI shuffle.
        return (
            counts.filter(col("occurrences") > 1)
            .orderBy(isnull("email"), desc("occurrences"), "email")
            .limit(k)
            .dropna()
        )

    def as_rows(self) -> DataFrame:
        """Return the full report as one DataFrame of ``section``, ``label`` and ``value``."""
        sections = {"kpi": _kpis(), "pct": _percentages(), "reason": _reasons()}
        metric_structs = [
            struct(lit(section), lit(label), value.cast("double").alias("value"))
            for section, metrics in sections.items()
            for label, value in metrics.items()
        ]
        exploded_metrics = inline(array(*metric_structs)).alias(
            "section", "label", "value"
        )
        return union_all(
            [
                summarise(self._counts).select(exploded_metrics),
                as_section(self.top_domains(), "domain", "domain", "count"),
                as_section(self.top_duplicates(), "repeated", "email", "occurrences"),
            ]
        )


def _kpis() -> dict[str, Column]:
    return {name.removesuffix("_sendable"): col(name) for name in KPI_COLUMNS}


def _percentages() -> dict[str, Column]:
    return {
        label: percent(count, "with_email" if label == "valid" else "total")
        for label, count in _kpis().items()
    }


def _reasons() -> dict[str, Column]:
    return {
        "ok": col("valid"),
        "duplicate": col("repeated_rows") - col("unique_sendable"),
        "empty": col("total") - col("with_email"),
        "invalid_format": col("with_email") - col("valid"),
    }


def _unpivot_metrics(*metric_maps: Mapping[str, Column]) -> Column:
    """Build a ``stack`` expression with one row per label and one value column per mapping."""
    rows = [
        [lit(label), *(metrics[label] for metrics in metric_maps)]
        for label in metric_maps[0]
    ]
    return stack(lit(len(rows)), *[cell for row in rows for cell in row])
