"""Stable Spark catalog names for a store's tables, whose directories change with every run.

Each name is a view over an external table that has one partition per published directory. The view
selects only the current partitions, so newly registered directories stay invisible to readers until
a single view update exposes them all at once. Nothing is ever dropped.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from mailtally.schemas import SQL_NAMES, Table, quoted

Folders = Mapping[str, list[str]]


class CatalogNames:
    """Exposes the five derived tables of the store at ``root`` as ``namespace.name`` views."""

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark = spark
        self.namespace = quoted(namespace)
        self.home = f"{root}/catalog"

    def of(self, table: Table, suffix: str = "") -> str:
        """Return the qualified catalog name of a table."""
        return f"{self.namespace}.{SQL_NAMES[table]}{suffix}"

    def register(self, table_paths: Folders) -> None:
        """Register directories as external table partitions without updating the views."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_sql_string_literal(self.home)}"
        )
        for table in SQL_NAMES:
            files_table = self.of(table, "_files")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {files_table} ({table.schema.toDDL()}, folder STRING)"
                f" USING parquet PARTITIONED BY ({', '.join([*table.partition_by, 'folder'])})"
                f" LOCATION {_sql_string_literal(f'{self.home}/{table.name}')}"
            )
            if partitions := [
                _partition_clause(table, path)
                for path in table_paths.get(table.name, [])
            ]:
                self.spark.sql(
                    f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(partitions)}"
                )

    def show(self, table_paths: Folders, earlier: Folders) -> None:
        """Point all views at the given registered paths, rolling back to ``earlier`` on failure."""
        updated_tables = []
        try:
            for table in SQL_NAMES:
                self._point(table, table_paths)
                updated_tables.append(table)
        except BaseException:
            for table in updated_tables:
                self._point(table, earlier)
            raise

    def _point(self, table: Table, table_paths: Folders) -> None:
        folder_ids = ", ".join(
            _sql_string_literal(_folder_id(path))
            for path in table_paths.get(table.name, [])
        )
        command = (
            "ALTER" if self.spark.catalog.tableExists(self.of(table)) else "CREATE"
        )
        self.spark.sql(
            f"{command} VIEW {self.of(table)} AS SELECT {', '.join(table.schema.names)}"
            f" FROM {self.of(table, '_files')} WHERE folder IN ({folder_ids or 'NULL'})"
        )


def _partition_clause(table: Table, path: str) -> str:
    partition_values = path.rsplit("/", len(table.partition_by))[1:]
    spec = ", ".join(
        [*partition_values, f"folder={_sql_string_literal(_folder_id(path))}"]
    )
    return f"PARTITION ({spec}) LOCATION {_sql_string_literal(path)}"


def _folder_id(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:32]


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
