"""A merge-on-read table for streaming upserts whose cost scales with batch size, not table size."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from mailtally.schemas import LONG, Table, schema_of
from mailtally.sources.store import SnapshotStore


class UpsertTable:
    """A snapshot store table that resolves each key to the row with the highest batch ID.

    Each batch writes only its changed rows. Once ``max_folders`` writes have accumulated, the next
    one compacts them, so readers never scan more than that many versions of a key. Upserts are
    idempotent, so Spark can safely replay a batch after a restart.
    """

    def __init__(self, store: SnapshotStore, table: Table, max_folders: int = 32):
        self.store = store
        self.table = table
        self.max_folders = max_folders
        self._versions = replace(
            table, schema=StructType([*table.schema, *schema_of(batch_id=LONG)])
        )

    def writer(self, updates_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated rows of a streaming aggregation."""
        return updates_df.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key, and publish a new snapshot."""
        draft = self.store.draft()
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        existing_folders = draft.base.folders_of(self.table)
        if len(existing_folders) < self.max_folders:
            draft.write(self._versions, batch_df, keep=existing_folders)
        else:
            combined_df = self._versions.conform(batch_df).unionByName(
                draft.read(self._versions)
            )
            draft.write(self._versions, self._latest(combined_df))
        draft.publish()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions_df = self.store.current().read(self._versions)
        return self._latest(versions_df).select(self.table.schema.names)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        row_struct = struct(*self.table.values, "batch_id")
        latest_df = versions_df.groupBy(*self.table.keys).agg(
            max_by(row_struct, "batch_id").alias("row")
        )
        return latest_df.select(*self.table.keys, "row.*")
