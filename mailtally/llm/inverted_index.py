"""Positional inverted index with phrase and proximity search.

The index is partitioned by document, as in search engines: each row is a segment holding the
postings for a few megabytes of text. Frequent terms are therefore spread across all segments, and
neither indexing nor searching requires a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from mailtally.llm.arrays import (
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    slices_by_size,
)
from mailtally.llm.batches import (
    Columns,
    binary_array,
    select_id_and_text,
    flatten_bytes,
    map_batches,
    map_slices,
)
from mailtally.llm.words import NON_ALPHANUMERIC, split_words
from mailtally.workspace import new_folder

SEGMENT_BYTES = 4 << 20

# Maximum bytes of query text per broadcast. Larger inputs require additional index scans.
BLOCK_BYTES = 4 << 20

# Maximum number of candidates (postings of the rarest terms) a task checks at once.
_CANDIDATES = 250_000

_SEGMENT_FIELDS = "doc_ids array<long>, doc_words array<long>, terms array<binary>, postings array<binary>"
_MATCH_FIELDS = "segment long, slot int, doc_id long, item_id string, exact boolean, start long, end long"

# Segment rows are large, so Parquet must check buffer sizes after each and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the index to a new directory (in the workspace by default) and return its DataFrame.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    input row occupies one slot in a ``segment``'s ``doc_ids`` and ``doc_words`` arrays. For each of
    the segment's ``terms``, ``postings`` holds ascending little-endian 32-bit word positions,
    relative to the start of the segment.
    """

    def build_segment(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = split_words(batch["text"], NON_ALPHANUMERIC, lower=True)
        positions = np.sort(
            _posting_keys(words.codes, np.arange(len(words.codes)))
        ).astype("<u4")
        columns = {
            "doc_ids": batch["doc_id"],
            "doc_words": pa.array(words.counts),
            "terms": words.vocabulary,
            "postings": binary_array(
                positions, 4 * sizes_to_offsets(np.bincount(words.codes))
            ),
        }
        yield {
            name: pa.ListArray.from_arrays([0, len(col)], col)
            for name, col in columns.items()
        }

    segments = map_slices(
        select_id_and_text(docs), build_segment, _SEGMENT_FIELDS, SEGMENT_BYTES
    )
    segments = segments.withColumn("segment", monotonically_increasing_id())
    path = path or new_folder(docs.sparkSession, "index")
    segments.write.options(**_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(segments.schema).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``segment``, ``slot``, ``doc_id`` and ``n_words`` of every indexed row."""
    slots = posexplode(arrays_zip("doc_ids", "doc_words")).alias("slot", "doc")
    exploded = index.select("segment", slots).select("segment", "slot", "doc.*")
    return exploded.toDF("segment", "slot", "doc_id", "n_words")


def search(
    index: DataFrame,
    items: DataFrame,
    width: int,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the index for each sliding window of ``width`` words in the query items.

    ``items`` has ``item_id`` and ``text``. An item shorter than ``width`` forms a single window,
    and an item with no words forms none. A match is either ``exact`` or contains the window's words
    in order with up to ``slop`` extra words among them. Overlapping matches of the same type and
    item are merged into the word span ``[start, end)``. Each row also includes the document's
    ``segment`` and ``slot``.
    """
    if width < 1 or slop < 0:
        raise ValueError("A window needs a word, and the slop cannot be negative")
    spark = index.sparkSession
    output_paths = []
    for item_batch in _batch_items(items, block_bytes):
        windows = spark.sparkContext.broadcast(_Windows.of(item_batch, width))

        def search_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
            for row in batch.to_struct_array():
                yield from _Segment(row).matches(windows.value, slop)

        output_paths.append(new_folder(spark, "matches"))
        map_batches(index, search_segments, _MATCH_FIELDS).write.parquet(
            output_paths[-1]
        )
        windows.destroy()
    if not output_paths:
        return spark.createDataFrame([], _MATCH_FIELDS)
    return spark.read.schema(_MATCH_FIELDS).parquet(*output_paths)


def _batch_items(items: DataFrame, max_bytes: int) -> Iterator[list[tuple[str, str]]]:
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    sized_items = items.filter("text != ''").withColumn(
        "size", octet_length(concat_ws("", "*"))
    )
    batch, batch_bytes = [], 0
    for item_id, text, size in sized_items.toLocalIterator():
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, text))
        batch_bytes += size
    if batch:
        yield batch


def _posting_keys(terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack terms and positions into integer keys that sort by term, then by position."""
    return (terms.astype(np.int64) << 32) + positions


@dataclass(frozen=True)
class _Windows:
    """Query windows. Window ``i`` spans ``sizes[i]`` codes from ``starts[i]``, for ``items[i]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, item_batch: list[tuple[str, str]], width: int) -> "_Windows":
        item_ids, texts = (pa.array(column, pa.string()) for column in zip(*item_batch))
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        items = row_indices(sizes_to_offsets(counts))
        starts = concat_ranges(words.bounds[:-1], counts)
        sizes = np.minimum(words.counts, width)[items]
        return cls(item_ids, words.vocabulary, words.codes, items, starts, sizes)


class _Segment:
    """One index row, decoded for searching."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.number = row["segment"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.doc_bounds = sizes_to_offsets(row["doc_words"].values.to_numpy())
        self.terms = row["terms"].values.cast(pa.large_binary())
        data, byte_offsets = flatten_bytes(row["postings"].values)
        self.positions = np.frombuffer(data, "<u4").astype(np.int64)
        self.term_bounds = byte_offsets // 4
        self.frequencies = np.diff(self.term_bounds)
        sentinel = 1 << 62
        self.keys = np.r_[
            -sentinel,
            _posting_keys(row_indices(self.term_bounds), self.positions),
            sentinel,
        ]

    def matches(self, windows: _Windows, slop: int) -> Iterator[Columns]:
        """Yield matching spans, skipping windows with a term that is missing from this segment."""
        term_ids = (
            pc.index_in(windows.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()[windows.codes]
        )
        missing_cumsum = sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[windows.starts + windows.sizes]
            == missing_cumsum[windows.starts]
        )
        for size in np.unique(windows.sizes[has_all_terms]):
            selected = np.flatnonzero(has_all_terms & (windows.sizes == size))
            terms = term_ids[windows.starts[selected, None] + np.arange(size)]
            for chunk in slices_by_size(
                self.frequencies[terms].min(axis=1), _CANDIDATES
            ):
                window_ids, first, last = self._intersect(terms[chunk], slop)
                items = windows.items[selected[chunk][window_ids]]
                for exact in (True, False):
                    mask = (last - first < size) == exact
                    if mask.any():
                        spans = self._spans(
                            windows, items[mask], first[mask], last[mask] + 1
                        )
                        yield {**spans, "exact": np.full(len(spans["slot"]), exact)}

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Match equal-sized windows, returning each match's window index, first and last position.

        Candidates come from the postings of each window's rarest term. The remaining terms, rarest
        first, filter them by requiring a posting within ``slop`` of the expected position.
        """
        size = terms.shape[1]
        rarity_order = np.argsort(self.frequencies[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), rarity_order[:, 0]]
        window_ids = row_indices(sizes_to_offsets(self.frequencies[rarest]))
        first = self.positions[
            concat_ranges(self.term_bounds[rarest], self.frequencies[rarest])
        ]
        first -= rarity_order[window_ids, 0]
        for rank in range(1, size):
            offsets = rarity_order[window_ids, rank]
            expected = first + offsets
            within_slop = (
                self._next(terms[window_ids, offsets], expected - slop)
                <= expected + slop
            )
            window_ids = window_ids[within_slop]
            first = first[within_slop]

        # Match the terms in order from every start position the slop allows.
        window_ids = np.repeat(window_ids, slop + 1)
        first = last = self._next(
            terms[window_ids, 0], (first[:, None] - np.arange(slop + 1)).ravel()
        )
        for offset in range(size):
            if offset:
                last = self._next(terms[window_ids, offset], last + 1)
            within_slop = (last < len(self.positions)) & (last - first <= offset + slop)
            window_ids = window_ids[within_slop]
            first = first[within_slop]
            last = last[within_slop]

        # Keep minimal matches: one containing a later start of the same window is redundant.
        latest_start = last
        for offset in range(size - 2, -1, -1):
            latest_start = self._previous(terms[window_ids, offset], latest_start - 1)
        is_valid = (latest_start == first) & (self._slots(first) == self._slots(last))
        return window_ids[is_valid], first[is_valid], last[is_valid]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after a position, or else a past-the-end value."""
        return self.keys[
            np.searchsorted(self.keys, _posting_keys(terms, positions))
        ] - _posting_keys(terms, 0)

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        indices = (
            np.searchsorted(self.keys, _posting_keys(terms, positions), "right") - 1
        )
        return self.keys[indices] - _posting_keys(terms, 0)

    def _slots(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def _spans(
        self, windows: _Windows, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        order = np.argsort(_posting_keys(items, starts))
        items = items[order]
        starts = starts[order]
        ends = ends[order]
        max_ends = np.maximum.accumulate(_posting_keys(items, ends))
        span_offsets = np.flatnonzero(
            np.r_[True, _posting_keys(items, starts)[1:] >= max_ends[:-1]]
        )
        slots = self._slots(starts[span_offsets])
        return {
            "segment": np.full(len(slots), self.number),
            "slot": slots,
            "doc_id": self.doc_ids.take(slots),
            "item_id": windows.item_ids.take(items[span_offsets]),
            "start": starts[span_offsets] - self.doc_bounds[slots],
            "end": np.maximum.reduceat(ends, span_offsets) - self.doc_bounds[slots],
        }
