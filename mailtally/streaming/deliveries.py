"""Deduplicate a stream by message ID or by other key columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``message_id`` and the given columns, keeping the first delivery of each message."""
    return deduplicate_stream(feed.select("message_id", *columns), "message_id")


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key.

    State never expires, so duplicates are dropped however late they arrive. Spark's streaming
    deduplication shuffles every row, so a hot key would overload a single task. To limit this
    skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
