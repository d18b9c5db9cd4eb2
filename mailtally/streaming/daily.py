"""Incrementally update the daily quality table from a stream of contact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from mailtally.functions.dates import utc_now
from mailtally.functions.numbers import coerce_number, total
from mailtally.operators.contacts import classify, with_metric_date, valid_rows
from mailtally.operators.joins import union_all
from mailtally.operators.merge import merge_daily
from mailtally.operators.metrics import daily_measures
from mailtally.schemas import DAILY, DATE, LONG, Table, schema_of
from mailtally.sources.store import SnapshotStore
from mailtally.streaming.deliveries import deduplicate_stream
from mailtally.streaming.runner import StreamJob

# The daily table stores sums as doubles, which would lose precision if accumulated across batches.
RUNNING_TOTALS = Table(
    "running_totals",
    schema_of(
        metric_date=DATE,
        **dict.fromkeys(("total", "with_email", "valid", "unique_valid"), LONG),
        **dict.fromkeys(("opens", "clicks"), DecimalType(38, 6)),
    ),
    keys=("metric_date",),
)


class DailyMetrics(StreamJob):
    """Upserts the changed days after every micro-batch, with exact distinct counts across batches.

    The streaming state holds only (date, address) keys, and each new key increments that day's
    distinct count. All other measures are additive, so each batch is added to running totals in
    the store. The totals are committed together with the batch ID, which is used to detect
    replayed batches.

    As in a batch refresh, every row is counted, including duplicates.
    """

    reads = "contacts"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = SnapshotStore(spark, folder)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = _daily_increments(stream).writeStream
        return {DAILY.name: writer.foreachBatch(self._upsert_days)}

    def result(self) -> DataFrame:
        return self.store.current().read(DAILY).drop(*DAILY.stamps)

    def _upsert_days(self, increments: DataFrame, batch_id: int) -> None:
        draft = self.store.draft()
        if batch_id <= draft.base.notes.get("batch_id", -1):
            # Already committed before the restart. The batch must still run to rebuild its state.
            increments.write.format("noop").mode("append").save()
            return
        combined_df = union_all([increments, draft.read(RUNNING_TOTALS)])
        sums = [total(name).alias(name) for name in RUNNING_TOTALS.values]
        draft.write(RUNNING_TOTALS, combined_df.groupBy("metric_date").agg(*sums))
        updated_df = daily_measures(draft.read(RUNNING_TOTALS))
        draft.write(DAILY, merge_daily(draft.read(DAILY), updated_df, utc_now()))
        draft.publish(batch_id=batch_id)


def _daily_increments(contacts: DataFrame) -> DataFrame:
    """Return the increments to the daily totals from each row and each new (date, address) pair."""
    increments = classify(with_metric_date(contacts)).select(
        "metric_date",
        lit(1).alias("total"),
        col("has_email").cast("int").alias("with_email"),
        isnotnull("address").cast("int").alias("valid"),
        *(coerce_number(col(name)).alias(name) for name in ("opens", "clicks")),
    )
    valid_df = valid_rows(with_metric_date(contacts)).select("metric_date", "address")
    unique_df = deduplicate_stream(valid_df, *valid_df.columns)
    return union_all(
        [increments, unique_df.select("metric_date", lit(1).alias("unique_valid"))]
    )
