"""Registry of corpus queries and the reference DuckDB SQL they are tested against."""

import inspect
from importlib import resources

from mailtally.catalog import Query
from mailtally.llm import queries


def all_queries() -> dict[str, Query]:
    """Return all corpus queries, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }


def sql_definition(name: str) -> str:
    """Read the statement in ``sql/NAME.sql``, which queries views of the input tables."""
    return (resources.files("mailtally.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
