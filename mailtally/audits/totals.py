"""Control totals for reconciling two copies of the metric tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, length, lit

from mailtally.functions.numbers import total
from mailtally.operators.joins import union_all
from mailtally.schemas import (
    DAILY,
    DETAIL,
    DOMAINS,
    HISTORY,
    PRIMARY_MEASURES,
    SQL_NAMES,
    TEXT,
    Table,
)
from mailtally.sources.names import CatalogNames
from mailtally.sources.store import Snapshot


def control_totals(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute control totals for each metric table, excluding audit timestamp columns.

    The totals are the row count, primary measure sum, null count, text length and date range.
    """
    return union_all(_table_totals(table, df) for table, df in tables.items())


def _table_totals(table: Table, df: DataFrame) -> DataFrame:
    fields = [field for field in table.schema if field.name not in table.stamps]
    lengths = [total(length(field.name)) for field in fields if field.dataType == TEXT]
    start_col, end_col = (
        ("first_seen", "last_seen") if table == HISTORY else ("metric_date",) * 2
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        total(PRIMARY_MEASURES[table]).alias("measure_sum"),
        sum(count_if(isnull(field.name)) for field in fields).alias("null_cells"),
        sum(lengths, lit(0).cast("long")).alias("text_chars"),
        F.min(start_col).alias("first_day"),
        F.max(end_col).alias("last_day"),
    )


def merge_totals(
    snapshot: Snapshot, recomputed: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the row count, primary measure sum and kept rows of each published metric table.

    ``kept_rows`` counts the rows whose key was not recomputed.
    """
    # Every recomputed key is in the table, so the others can be counted without a join.
    return union_all(
        union_all(
            [snapshot.read(table), updates_df.select(lit(1).alias("recomputed"))]
        ).agg(
            lit(table.name).alias("table_name"),
            count(PRIMARY_MEASURES[table]).alias("row_count"),
            total(PRIMARY_MEASURES[table]).alias("measure_sum"),
            (count(PRIMARY_MEASURES[table]) - count("recomputed")).alias("kept_rows"),
        )
        for table, updates_df in recomputed.items()
    )


def snapshot_totals(snapshot: Snapshot) -> DataFrame:
    """Summarise a snapshot in one row: date coverage, total rows and per-table row counts."""
    count_cols = {DOMAINS: "domain_rows", HISTORY: "addresses", DETAIL: "detail_rows"}
    marker_dfs = [
        snapshot.read(table).select(lit(1).alias(name))
        for table, name in count_cols.items()
    ]
    return union_all([snapshot.read(DAILY), *marker_dfs]).agg(
        count("metric_date").alias("day_count"),
        F.min("metric_date").alias("first_day"),
        F.max("metric_date").alias("last_day"),
        total("total_rows").alias("total_rows"),
        *[count(name).alias(name) for name in count_cols.values()],
    )


def named_totals(names: CatalogNames) -> DataFrame:
    """Return row counts and primary measure sums of the metric and detail tables in the catalog."""
    return union_all(
        names.spark.table(names.of(table)).agg(
            lit(SQL_NAMES[table]).alias("table_name"),
            count("*").alias("row_count"),
            total(measure).alias("measure_sum"),
        )
        for table, measure in {**PRIMARY_MEASURES, DETAIL: lit(1)}.items()
    )


def month_totals(detail_df: DataFrame) -> DataFrame:
    """Return the row count, distinct raw email count and date range per monthly partition."""
    return detail_df.groupBy(*DETAIL.partition_by).agg(
        count("*").alias("row_count"),
        count_distinct("email").alias("raw_emails"),
        F.min("created_at").alias("first_day"),
        F.max("created_at").alias("last_day"),
    )
