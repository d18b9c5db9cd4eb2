"""Start, resume and replay streaming jobs."""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from mailtally.session import session_settings
from mailtally.sources.files import FileSystem
from mailtally.workspace import new_folder

_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTING = threading.Lock()


@dataclass(frozen=True)
class StateStoreConfig:
    """State store settings. Spark pins them in the checkpoint when a query first starts.

    These jobs never drop late rows, so they have no watermark and state grows with the number of
    distinct keys. State is therefore always stored in RocksDB on executor disks. If ``partitions``
    is unset, the session's shuffle partition count is used.
    """

    partitions: int | None = None

    def settings(self) -> dict[str, str]:
        """Return the Spark session settings for this configuration."""
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        return partition_conf | _ROCKSDB


DEFAULT_STATE_CONFIG = StateStoreConfig()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints and output in one directory.

    Starting a job on a previous run's directory resumes that run without data loss or duplicates.
    """

    # Name of the input table that defines the stream's schema.
    reads = "contact_feed"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch. Safe to read while the job runs."""

    def start(
        self,
        stream_df: DataFrame,
        state_config: StateStoreConfig = DEFAULT_STATE_CONFIG,
        **trigger: str | bool,
    ) -> list[StreamingQuery]:
        """Start the job with an optional trigger, e.g. ``processingTime="1 minute"``."""
        # Each query copies the session settings at startup, so a temporary override is enough.
        with _STARTING, session_settings(self.spark, state_config.settings()):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(
        self,
        stream_df: DataFrame,
        state_config: StateStoreConfig = DEFAULT_STATE_CONFIG,
    ) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream_df, state_config, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default Spark skips files that are a week older than the newest one it has seen.
    return reader.options(maxFileAge="36500d", recursiveFileLookup=True).parquet(folder)


def replay(
    job: StreamJob,
    df: DataFrame,
    deliveries: int = 3,
    state_config: StateStoreConfig = DEFAULT_STATE_CONFIG,
) -> DataFrame:
    """Replay a static table through a streaming job, e.g. for a backfill, and return the result.

    Rows are randomly split into ``deliveries`` batches, so duplicates can span batches and events
    arrive out of order. The job stops after each batch and resumes from its checkpoint.
    """
    replay_dir = new_folder(job.spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    batched_df = df.withColumn("delivery", floor(rand(seed=0) * deliveries))
    batched_df.write.partitionBy("delivery").parquet(staging_dir)

    fs = FileSystem(job.spark, replay_dir)
    fs.make_folder(input_dir)
    for batch_index in range(deliveries):
        for partition_dir in fs.glob(f"{staging_dir}/delivery={batch_index}"):
            fs.move(partition_dir, f"{input_dir}/{batch_index}")
        job.catch_up(read_parquet_stream(job.spark, input_dir, df.schema), state_config)
    return job.result()
