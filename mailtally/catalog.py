"""Registry of named queries and their reference SQL.

Each topic package has a ``queries`` module whose functions take a session and a data directory.
Alongside it, ``sql/NAME.sql`` defines the expected result of query ``NAME`` in DuckDB SQL, written
for clarity rather than scale. The tests validate the Spark code against these definitions.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "plans",
    "sources",
    "operators",
    "reports",
    "audits",
    "analytics",
    "cleanup",
    "streaming",
    "sketches",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all named queries, ordered by topic and then by name."""
    modules = [import_module(f"mailtally.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return each query's reference SQL, if any, as one statement over the input table views."""
    sql_by_name = _sql_files()
    return {
        name: expand_sql(sql_by_name[name])
        for name in all_queries()
        if name in sql_by_name
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``${other}`` with the contents of ``other.sql`` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expand_sql(_sql_files()[match[1]])})", sql
    )


@cache
def _sql_files() -> dict[str, str]:
    sql_dirs = [resources.files(f"mailtally.{topic}") / "sql" for topic in TOPICS]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
