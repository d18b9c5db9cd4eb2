"""Match empty or invalid emails in the feed to the next valid email for the same booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from mailtally.functions import emails
from mailtally.functions.dates import MICROS_PER_DAY, timestamp_ntz_micros
from mailtally.operators.contacts import BOOKING, filter_with_booking
from mailtally.operators.timeline import forward_fill
from mailtally.schemas import LONG, TEXT, Table, schema_of
from mailtally.sources.store import SnapshotStore
from mailtally.streaming.runner import StreamJob
from mailtally.streaming.upserts import UpsertTable
from mailtally.workspace import materialize

CORRECTIONS = Table(
    "corrections",
    schema_of(message_id=LONG, correction_id=LONG, corrected_email=TEXT),
    keys=("message_id",),
)
_LOG_SCHEMA = schema_of(
    message_id=LONG, locator=TEXT, agency=TEXT, address=TEXT, received=LONG, day=LONG
)


class Corrections(StreamJob):
    """Matches each message with no valid email to its booking's next valid one within 24 hours.

    A stream-stream join would need a watermark, which drops late messages, and would produce a
    cross product for placeholder booking codes. Instead, each micro-batch is appended to a log
    partitioned by day. Its bookings are then rematched over only the affected days, and the
    results are upserted. Duplicates in the log, from redeliveries or replayed batches, do not
    change the results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = UpsertTable(SnapshotStore(spark, folder), CORRECTIONS)
        self._log = f"{self.output.store.root}/messages"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = (
            filter_with_booking(stream)
            .withColumn("address", emails.address(col("email")))
            .withColumn("received", timestamp_ntz_micros(col("received_at")))
            .withColumn(
                "day", floor(col("received").cast("decimal(19,0)") / MICROS_PER_DAY)
            )
            .select(_LOG_SCHEMA.names)
        )
        return {CORRECTIONS.name: messages.writeStream.foreachBatch(self._rematch)}

    def result(self) -> DataFrame:
        return self.output.read()

    def _rematch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: at most one row per calendar day.
        batch_days = {row.day for row in batch_df.select("day").distinct().collect()}
        if not batch_days:
            return
        batch_df.write.mode("append").partitionBy("day").parquet(self._log)
        # A new message can correct one from the previous day, or be corrected on the next day.
        affected_days = batch_days | {day - 1 for day in batch_days}
        candidates = self._read_days(affected_days | {day + 1 for day in batch_days})
        # Materialize the codes so Spark knows their size and can split a skewed placeholder key.
        booking_codes = materialize(batch_df.select("locator").distinct())
        candidates = candidates.join(booking_codes, "locator", "left_semi")
        corrections = match_corrections(candidates).filter(
            col("day").isin(affected_days)
        )
        self.output.upsert(corrections, batch_id)

    def _read_days(self, days: set[int]) -> DataFrame:
        partition_paths = self.output.store.files.glob(f"{self._log}/day=*")
        selected = [
            path for path in partition_paths if int(path.rpartition("=")[2]) in days
        ]
        return (
            self.spark.read.schema(_LOG_SCHEMA)
            .option("basePath", self._log)
            .parquet(*selected)
        )


def match_corrections(messages: DataFrame) -> DataFrame:
    """Match each logged message with no address to its booking's next valid one within 24 hours."""
    is_valid = isnotnull("address")
    received = col("received")
    # Negating timestamps with a one-microsecond offset turns "strictly later" into "at or before".
    timeline = messages.withColumns(
        {
            "instant": when(is_valid, -received).otherwise(-received - 1),
            "next": when(is_valid, struct("message_id", "address", "received")),
        }
    )
    within_one_day = col("next.received") - received <= MICROS_PER_DAY
    return forward_fill(timeline, BOOKING, "next").withColumns(
        {
            "correction_id": when(within_one_day, col("next.message_id")),
            "corrected_email": when(within_one_day, col("next.address")),
        }
    )
