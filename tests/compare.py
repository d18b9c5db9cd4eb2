"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mailtally.schemas import DERIVED_TABLES
from mailtally.sources.store import Snapshot
from mailtally.sources.tables import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return _sort_rows(df.collect())


def collect_tables(snapshot: Snapshot) -> dict[str, list[tuple]]:
    """Collect the sorted rows of all five derived tables, keyed by table name."""
    return {
        table.name: collect_sorted(snapshot.read(table)) for table in DERIVED_TABLES
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows = collect_sorted(actual)
    expected_rows = (
        collect_sorted(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_equal(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first got, wanted: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(
    sql: str, data_dir: Path | str, **dataframes: DataFrame
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the input tables and given DataFrames in DuckDB; return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def _rows_equal(left: tuple, right: tuple) -> bool:
    def values_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
        return a == b

    return len(left) == len(right) and all(map(values_equal, left, right))
