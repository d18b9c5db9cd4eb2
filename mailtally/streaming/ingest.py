"""Append the live feed to the detail table's ``year=/month=`` partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from mailtally.schemas import DETAIL, LONG, schema_of
from mailtally.sources.detail import with_month_folders
from mailtally.sources.tables import INPUT_SCHEMAS
from mailtally.streaming.deliveries import deduplicate_deliveries
from mailtally.streaming.runner import StreamJob

_DETAIL_SCHEMA = StructType([*schema_of(message_id=LONG), *DETAIL.schema])


class DetailIngest(StreamJob):
    """Writes messages partitioned by creation month and quarantines those with no ``created_at``.

    Both outputs use Spark's file sink, whose metadata log gives exactly-once visibility per batch.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        dated_df = deduplicate_deliveries(
            with_month_folders(stream), *DETAIL.schema.names
        )
        payload_cols = stream.drop("message_id").columns
        undated_df = deduplicate_deliveries(
            stream.filter(isnull("created_at")), *payload_cols
        )
        writers = {
            "detail": dated_df.writeStream.partitionBy(*DETAIL.partition_by),
            "quarantine": undated_df.writeStream,
        }
        return {
            name: writer.format("parquet").option("path", f"{self.folder}/{name}")
            for name, writer in writers.items()
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(_DETAIL_SCHEMA).parquet(f"{self.folder}/detail")

    def quarantined(self) -> DataFrame:
        """Read the quarantined (undated) messages with all their original columns."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[self.reads])
        return reader.parquet(f"{self.folder}/quarantine")
