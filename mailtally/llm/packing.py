"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence capacity. Spark counts the chunks by length, and
the cutting-stock solver turns that histogram into packing patterns. Spark then ranks the chunks of
each length and assigns them to the pattern slots of that length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from mailtally.llm.arrays import sizes_to_offsets, row_indices, concat_ranges
from mailtally.llm.batches import (
    Columns,
    binary_array,
    select_id_and_text,
    flatten_bytes,
    map_batches,
    map_slices,
)
from mailtally.llm.cutting_stock import Pattern, plan_patterns
from mailtally.llm.tokenizing import encoder_for
from mailtally.workspace import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# Chunks of each length are ranked in this many salt buckets (``lot``), each with the same number
# of independent sub-buckets (``share``).
_SALT_BUCKETS = 256

_SLICE_BYTES = 4 << 20
_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return all document chunks with their token ids, sequence id and offset in the sequence."""
    return assign_to_sequences(
        tokenize_and_chunk(docs, tokenizer_file, capacity), capacity
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    A chunk covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. ``ids``
    stores them as little-endian uint32. Null or empty text produces only the end token. Each row is
    a separate document, even with a null or duplicate id, and other columns are ignored.
    The tokenizer defaults to ``TOKENIZER_FILE`` in the ``TOKENIZER_DIR`` directory.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = encoder_for(tokenizer_json.value).encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_indices = row_indices(sizes_to_offsets(chunk_counts))
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": binary_array(
                np.insert(ids, offsets[1:], end_id), 4 * sizes_to_offsets(lengths)
            ),
            "doc_tokens": token_counts[doc_indices],
        }

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_slices(select_id_and_text(docs), tokenize_batch, schema, _SLICE_BYTES)


def assign_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and ``length``. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. The result is independent of partitioning;
    only chunks with the same id and start may swap positions. Empty input returns no rows.
    """
    payload = struct(chunks.drop("sequence_id", "offset").columns).alias("piece")
    sub_bucket = pmod(xxhash64("doc_id", "start"), lit(_SALT_BUCKETS**2))
    bucket = (sub_bucket % _SALT_BUCKETS).alias("lot")
    chunks = materialize(
        chunks.select("length", bucket, sub_bucket.alias("share"), payload)
    )
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    rank_ranges = _pattern_rank_ranges(
        chunks.sparkSession, plan_patterns(histogram, capacity)
    )

    sub_bucket_window = Window.partitionBy("length", "share").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        chunks.join(_rank_offsets(chunks), ["length", "share"])
        .withColumn("rank", col("before") + row_number().over(sub_bucket_window) - 1)
        .join(broadcast(rank_ranges), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS `offset`",
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``input_ids`` and its chunks' ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def assemble_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, byte_offsets = flatten_bytes(batch["ids"].flatten())
        sizes = (
            np.diff(
                byte_offsets[sizes_to_offsets(batch["ids"].value_lengths().to_numpy())]
            )
            // 4
        )
        offsets = sizes_to_offsets(np.where(sizes & (sizes - 1), capacity, sizes))
        ids = np.full(offsets[-1], pad_id, np.int32)
        ids[concat_ranges(offsets[:-1], sizes)] = np.frombuffer(data, "<u4")
        yield {
            "sequence_id": batch["sequence_id"],
            "input_ids": pa.ListArray.from_arrays(offsets, ids),
            "doc_ids": batch["doc_id"],
            "lengths": batch["length"],
        }

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return map_batches(
        sequences.select("sequence_id", "pieces.doc_id", "pieces.length", "pieces.ids"),
        assemble_batch,
        "sequence_id long, input_ids array<int>, doc_ids array<long>, lengths array<long>",
    )


def _rank_offsets(chunks: DataFrame) -> DataFrame:
    """Count the chunks of the same length that rank ``before`` each sub-bucket."""

    def preceding_count(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    bucket_offsets = (
        chunks.groupBy("length", "lot")
        .count()
        .withColumn("count", preceding_count("lot", "length"))
    )
    return (
        chunks.groupBy("length", "lot", "share")
        .count()
        .join(bucket_offsets.withColumnRenamed("count", "before"), ["length", "lot"])
        .withColumn("before", col("before") + preceding_count("share", "length", "lot"))
        .select("length", "share", "before")
    )


def _pattern_rank_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return the rank range per pattern and chunk length. The table size is bounded by capacity."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(Counter(pattern.lengths).items(), reverse=True):
            end_rank = next_rank[length] + copies * pattern.sequences
            rows.append(
                (length, next_rank[length], end_rank, copies, first_sequence, offset)
            )
            next_rank[length] = end_rank
            offset += copies * length
        first_sequence += pattern.sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_FIELDS, columns))))
