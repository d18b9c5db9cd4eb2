"""CSV exports of the metric tables, for consumers without Spark or database access."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mailtally.schemas import Table
from mailtally.session import run_concurrently
from mailtally.sources.store import Draft, Snapshot, SnapshotStore

# Escape quotes by doubling them, as spreadsheets expect, and do not trim or rewrite values.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_table(table: Table) -> Table:
    """Return the definition of a table's CSV export, which excludes the audit timestamps."""
    fields = [field for field in table.schema if field.name not in table.stamps]
    return Table(f"{table.name}_csv", StructType(fields))


def export_csv(tables: Mapping[Table, DataFrame], store: SnapshotStore) -> Snapshot:
    """Publish one directory of CSV files per table, replacing any previous export.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    draft = store.draft()
    run_concurrently(
        store.spark, [partial(_write, draft, *item) for item in tables.items()]
    )
    return draft.publish()


def _write(draft: Draft, table: Table, rows: DataFrame) -> None:
    export_table = csv_table(table)
    output_dir = draft.new_folder(export_table)
    export_table.conform(rows).write.options(**_DIALECT).csv(output_dir)
    draft.link(export_table, [output_dir])


def read_csv(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table's CSV export using its declared schema."""
    export_table = csv_table(table)
    # Spark reads empty strings as null when nullValue is empty. With a sentinel that never occurs
    # in the data, only unquoted empty fields become null.
    reader = snapshot.spark.read.options(
        **_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(export_table.schema).csv(snapshot.folders_of(export_table))
