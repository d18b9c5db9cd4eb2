"""Publish multiple Parquet tables atomically as one snapshot.

Overwriting a Parquet directory deletes it before the new rows exist, and multiple directories
cannot be swapped atomically. A job therefore writes each table to a new directory and commits by
adding a small manifest that lists the current directories::

    ROOT/tables/daily/4f1c.../part-00000.parquet
    ROOT/snapshots/0000000007.json

Readers see all of a run or none of it, and a failed run needs no clean-up. This module never
modifies or deletes files; ``unused_folders`` lists what a retention job may remove, and only the
latest manifest is needed. A store supports one writer at a time.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from mailtally.functions.dates import DateRange
from mailtally.schemas import Table
from mailtally.session import run_concurrently
from mailtally.sources.files import FileSystem
from mailtally.sources.names import CatalogNames
from mailtally.workspace import TEXT_COMPRESSION

_MONTH = "year_month"


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a store's tables. Version 0 is the empty store."""

    spark: SparkSession
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return table.name in self.folders

    def folders_of(self, table: Table) -> list[str]:
        """Return a table's data directories, or its partition directories if it is partitioned."""
        return self.folders.get(table.name, [])

    def read(self, table: Table, paths: list[str] | None = None) -> DataFrame:
        """Read a table, or only ``paths``, with its declared schema. Empty if never published."""
        paths = self.folders_of(table) if paths is None else paths
        return _read_folders(self.spark, table, paths)

    def read_months(
        self, table: Table, date_range: DateRange
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of directories that may overlap the date range, and the pruned paths."""

        def can_prune(path: str) -> bool:
            match = re.search(rf"/{_MONTH}=(\d+)$", path)
            return bool(match) and not date_range.touches_month(
                *divmod(int(match[1]), 100)
            )

        selected_paths = [
            path for path in self.folders_of(table) if not can_prune(path)
        ]
        return self.read(table, selected_paths), list(
            filter(can_prune, self.folders_of(table))
        )


class SnapshotStore:
    """A directory of versioned tables. With a ``namespace``, they also get stable catalog names."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        if wildcard := re.search(r"[][{}*?\\]", self.root):
            raise ValueError(
                f"Spark would read the {wildcard[0]!r} in {self.root} as a wildcard"
            )
        self.names = CatalogNames(spark, namespace, self.root) if namespace else None

    def restore_names(self) -> None:
        """Point the catalog views at the current snapshot, e.g. in a session with a new catalog."""
        table_paths = self.current().folders
        self.names.register(table_paths)
        self.names.show(table_paths, table_paths)

    def current(self) -> Snapshot:
        """Return the latest snapshot, which stays readable and unchanged after later commits."""
        manifest_path = self.files.last_match(f"{self.root}/snapshots/*.json")
        if manifest_path is None:
            return Snapshot(self.spark)
        manifest = json.loads(self.files.read_text(manifest_path))
        table_paths = _replace_path_prefix(manifest["folders"], "./", f"{self.root}/")
        return Snapshot(self.spark, manifest["version"], table_paths, manifest["notes"])

    def draft(self) -> "Draft":
        """Start a draft based on the current snapshot."""
        return Draft(self, self.current())

    def publish(self, tables: Mapping[Table, DataFrame], **notes: Any) -> Snapshot:
        """Atomically replace the given tables, leaving the others unchanged."""
        draft = self.draft()
        run_concurrently(
            self.spark, [partial(draft.write, *item) for item in tables.items()]
        )
        return draft.publish(**notes)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a DataFrame as a table, using the DataFrame's schema, and read it back."""
        table = Table(name, rows.schema.toNullable())
        return self.publish({table: rows}).read(table)

    def create_if_absent(self, tables: Iterable[Table]) -> Snapshot:
        """Publish any missing tables as empty tables with their declared schemas."""
        current = self.current()
        missing = {
            table: table.empty(self.spark) for table in tables if not current.has(table)
        }
        return self.publish(missing) if missing else current

    def unused_folders(self) -> list[str]:
        """List the directories of superseded tables and uncommitted runs."""
        referenced = [
            f"{path}/" for paths in self.current().folders.values() for path in paths
        ]
        return [
            directory
            for directory in self.files.glob(f"{self.root}/tables/*/*")
            if not any(path.startswith(f"{directory}/") for path in referenced)
        ]


class Draft:
    """An uncommitted snapshot, invisible to readers until ``publish`` is called."""

    def __init__(self, store: SnapshotStore, base: Snapshot):
        self.store = store
        self.base = base
        self.notes = dict(base.notes)
        self._folders = dict(base.folders)

    def new_folder(self, table: Table) -> str:
        """Return a unique output path for a table's next write."""
        return f"{self.store.root}/tables/{table.name}/{uuid.uuid4().hex}"

    def link(self, table: Table, paths: Iterable[str]) -> None:
        """Point a table at existing directories without copying data."""
        self._folders[table.name] = list(paths)

    def write(self, table: Table, rows: DataFrame, keep: Iterable[str] = ()) -> None:
        """Stage ``rows`` as the table's contents, plus the existing directories in ``keep``."""
        path = self.new_folder(table)
        rows, part_cols = table.conform(rows), table.partition_by
        if date_col := table.monthly_by:
            rows, part_cols = rows.withColumn(
                _MONTH, year(date_col) * 100 + month(date_col)
            ), (_MONTH,)
        rows.write.partitionBy(*part_cols).parquet(path, compression=TEXT_COMPRESSION)
        partition_glob = "".join(f"/{column}=*" for column in part_cols)
        written_paths = (
            self.store.files.glob(path + partition_glob) if partition_glob else [path]
        )
        self.link(table, [*keep, *written_paths])

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this draft's uncommitted changes."""
        return _read_folders(self.store.spark, table, self._folders.get(table.name, []))

    def publish(self, **notes: Any) -> Snapshot:
        """Commit the draft. Raises ``FileExistsError`` if another run published first."""
        root = self.store.root
        version = self.base.version + 1
        notes = self.notes | notes
        # Paths under the root are stored as relative paths so the store can be moved or copied.
        paths = _replace_path_prefix(self._folders, f"{root}/", "./")
        manifest = json.dumps(
            {"version": version, "folders": paths, "notes": notes}, indent=1
        )
        if catalog := self.store.names:
            catalog.register(self._folders)
        self.store.files.create_text(f"{root}/snapshots/{version:010d}.json", manifest)
        if catalog:
            catalog.show(self._folders, earlier=self.base.folders)
        return Snapshot(self.store.spark, version, dict(self._folders), notes)


def _replace_path_prefix(
    table_paths: Mapping[str, list[str]], old: str, new: str
) -> dict[str, list[str]]:
    return {
        name: [
            new + path.removeprefix(old) if path.startswith(old) else path
            for path in paths
        ]
        for name, paths in table_paths.items()
    }


def _read_folders(
    spark: SparkSession, table: Table, directories: list[str]
) -> DataFrame:
    # Spark's partition discovery supports only one base path per read.
    paths_by_base = defaultdict(list)
    for directory in directories:
        base = (
            directory.rsplit("/", len(table.partition_by))[0]
            if table.partition_by
            else None
        )
        paths_by_base[base].append(directory)
    dfs = []
    for base, paths in paths_by_base.items():
        reader = spark.read.schema(table.schema)
        dfs.append(
            (reader.option("basePath", base) if base else reader).parquet(*paths)
        )
    return reduce(DataFrame.unionByName, dfs) if dfs else table.empty(spark)
