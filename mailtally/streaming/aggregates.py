"""Streaming aggregations over the feed that upsert the changed rows after every micro-batch.

Each job counts a message once and pre-aggregates before the shuffle, so a hot key such as a default
address reaches the state store as one row per task. Results do not depend on batch order or size.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from mailtally.functions import emails
from mailtally.functions.numbers import percent
from mailtally.operators.contacts import valid_rows
from mailtally.operators.joins import union_all
from mailtally.operators.metrics import address_days, domain_counts
from mailtally.operators.ranking import top_per_group
from mailtally.schemas import (
    DATE,
    DOMAINS,
    DOUBLE,
    HISTORY,
    LONG,
    TEXT,
    TIME,
    Table,
    schema_of,
)
from mailtally.sources.store import SnapshotStore
from mailtally.streaming.deliveries import deduplicate_deliveries
from mailtally.streaming.runner import StreamJob
from mailtally.streaming.upserts import UpsertTable


class AggregateStream(StreamJob):
    """Base class for jobs that upsert a streaming aggregation into one keyed table."""

    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = UpsertTable(SnapshotStore(spark, folder), self.table)

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Build the streaming aggregation that populates the table."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.table.name: self.output.writer(self.aggregate(stream))}

    def result(self) -> DataFrame:
        return self.output.read()


class TopDomains(AggregateStream):
    """Top domains per day. All domains are counted, so one that ranks later has its full count."""

    table = Table("live_domains", DOMAINS.schema, DOMAINS.keys)
    places = 10

    def aggregate(self, feed: DataFrame) -> DataFrame:
        return domain_counts(
            address_days(deduplicate_deliveries(feed, "email", "created_at"))
        )

    def result(self) -> DataFrame:
        order_by = [desc("cnt"), "domain"]
        ranked_df = top_per_group(
            self.output.read(), self.places, ["metric_date"], order_by
        )
        return ranked_df.select("metric_date", "place", "domain", "cnt")


class AgencyWindows(AggregateStream):
    """Email capture quality per agency, in sliding windows over arrival time."""

    statuses = ("valid", "empty", "invalid")
    table = Table(
        "agency_windows",
        schema_of(
            window_start=TIME,
            agency=TEXT,
            messages=LONG,
            **{f"{status}_emails": LONG for status in statuses},
            valid_pct=DOUBLE,
        ),
        keys=("window_start", "agency"),
    )
    length = "1 hour"
    slide = "15 minutes"

    def aggregate(self, feed: DataFrame) -> DataFrame:
        status_df = feed.withColumn("status", emails.email_status(col("email")))
        counts = [
            count_if(col("status") == s).alias(f"{s}_emails") for s in self.statuses
        ]
        non_empty_count = col("valid_emails") + col("invalid_emails")
        return (
            deduplicate_deliveries(status_df, "received_at", "agency", "status")
            .groupBy(window("received_at", self.length, self.slide), "agency")
            .agg(count("*").alias("messages"), *counts)
            .withColumn("window_start", col("window.start"))
            .withColumn("valid_pct", percent("valid_emails", non_empty_count))
        )


class RepeatBursts(AggregateStream):
    """Sessionizes each address's messages into bursts, with at most ``gap`` between messages.

    Spark's session windows need a watermark to emit updates, which would drop late messages. The
    stream instead aggregates tumbling windows of length ``gap``. Messages in one window always
    belong to the same burst, so reading the result only has to merge adjacent windows, at most 48
    per address per day. A late message that bridges two bursts merges them.
    """

    table = Table(
        "address_slots",
        schema_of(
            email=TEXT, slot_start=TIME, first_at=TIME, last_at=TIME, messages=LONG
        ),
        keys=("email", "slot_start"),
    )
    gap = timedelta(minutes=30)

    def aggregate(self, feed: DataFrame) -> DataFrame:
        tumbling_window = window(
            "received_at", f"{self.gap.total_seconds():.0f} seconds"
        )
        return (
            valid_rows(deduplicate_deliveries(feed, "email", "received_at"))
            .groupBy(col("address").alias("email"), tumbling_window)
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("*").alias("messages"),
            )
            .withColumn("slot_start", col("window.start"))
        )

    def result(self) -> DataFrame:
        email_window = Window.partitionBy("email").orderBy("slot_start")
        continues_burst = col("first_at") - lag("last_at").over(email_window) <= lit(
            self.gap
        )
        return (
            self.output.read()
            .withColumn(
                "opens_at", when(continues_burst, None).otherwise(col("first_at"))
            )
            .withColumn("burst_start", F.max("opens_at").over(email_window))
            .groupBy("email", "burst_start")
            .agg(
                F.max("last_at").alias("burst_end"), F.sum("messages").alias("messages")
            )
            .filter(col("messages") > 1)
        )


class HistoryStream(AggregateStream):
    """Base class for jobs that initialise their state from the stored address history.

    The history is loaded into state in the first micro-batch, as a second streaming source. A
    stream-static join would instead scan and shuffle the whole table for every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        """Copy ``history`` into the store on the first run; it is ignored on restart."""
        super().__init__(spark, folder)
        snapshot = self.output.store.current()
        if not snapshot.has(HISTORY):
            snapshot = self.output.store.publish({HISTORY: history})
        self.stored = spark.readStream.schema(HISTORY.schema).parquet(
            *snapshot.folders_of(HISTORY)
        )


class AddressHistory(HistoryStream):
    """Incrementally updates the address history. Messages are new records, so counts are added."""

    table = Table(
        "live_history",
        schema_of(email=TEXT, occurrences=LONG, first_seen=DATE, last_seen=DATE),
        keys=("email",),
    )

    def aggregate(self, feed: DataFrame) -> DataFrame:
        increments = address_days(
            deduplicate_deliveries(feed, "email", "created_at")
        ).select(
            col("address").alias("email"),
            col("row_count").alias("occurrences"),
            col("metric_date").alias("first_seen"),
            col("metric_date").alias("last_seen"),
        )
        return (
            union_all([self.stored, increments])
            .groupBy("email")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )


class NewAddresses(HistoryStream):
    """Tracks the earliest message for each address that is not in the stored history.

    A late-arriving message with an earlier timestamp replaces the previously recorded one.
    """

    table = Table(
        "new_addresses",
        schema_of(email=TEXT, message_id=LONG, received_at=TIME, agency=TEXT),
        keys=("email",),
    )

    def aggregate(self, feed: DataFrame) -> DataFrame:
        # Duplicate deliveries cannot change a minimum, so no deduplication state is needed.
        captures = valid_rows(feed).select(
            col("address").alias("email"),
            struct("received_at", "message_id", "agency").alias("capture"),
        )
        return (
            union_all([self.stored.select("email"), captures])
            .groupBy("email")
            .agg(
                F.min("capture").alias("first"),
                bool_or(isnull("capture")).alias("is_stored"),
            )
            .filter(~col("is_stored"))
            .select("email", "first.*")
        )
