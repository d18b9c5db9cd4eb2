"""Blockwise similarity comparison for variants of a text that candidate filters cannot prune.

Thousands of variants may all fall just below the pairwise similarity threshold. Enumerating them
would shuffle two texts per pair. Instead, documents are partitioned into bounded blocks. Each task
computes all intersection sizes between two blocks with one matrix product and emits only edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from mailtally.llm.arrays import sizes_to_offsets, distinct, row_indices, concat_ranges
from mailtally.llm.batches import Columns, map_groups
from mailtally.llm.groups import with_group_aggregates
from mailtally.llm.minhash import MinHashSettings, shingle_sets
from mailtally.workspace import materialize

# Approximate block size limits in shingles and documents, whichever is reached first.
BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 1 << 10

# Maximum number of columns per matrix in a single multiplication.
_PRODUCT_COLUMNS = 2048


def block_links(
    postings: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect the clusters of all similar candidate pairs.

    ``postings`` has one row per ``doc_id`` and ``shingle``, with the shingle set's ``size`` and the
    suffix length from that shingle on (``rest``). Two documents are candidates if they share a
    shingle and either probes it (``asks``). ``docs`` maps each ``doc_id`` to its cluster
    (``star``) and ``text``.
    """
    blocks = materialize(_assign_blocks(postings))
    by_shingle = postings.join(blocks, "doc_id").groupBy("shingle", "block")
    block_shingles = materialize(by_shingle.agg(F.max("asks").alias("asks")))
    other_blocks = block_shingles.select("shingle", col("block").alias("other"))
    block_pairs = (
        block_shingles.filter("asks")
        .join(other_blocks, "shingle")
        .select(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .distinct()
        .withColumn("block", explode(array_distinct(array("low", "high"))))
    )
    block_docs = materialize(
        docs.select("doc_id", "star", "text").join(blocks, "doc_id")
    )

    def compare_blocks(batch: pa.RecordBatch) -> Columns:
        ids, clusters, block_ids = (
            batch[name].to_numpy() for name in ("doc_id", "star", "block")
        )
        left, right = (
            np.flatnonzero(block_ids == batch[side][0].as_py())
            for side in ("low", "high")
        )
        sets = shingle_sets(batch["text"], settings.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = intersection_sizes(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        similar = settings.reached(overlaps, sizes[left, None], sizes[right])
        edges = np.array(
            list(_spanning_edges(similar, clusters[left], clusters[right])), int
        ).reshape(-1, 2)
        return {"a": ids[left[edges[:, 0]]], "b": ids[right[edges[:, 1]]]}

    block_pair_docs = block_docs.join(materialize(block_pairs), "block")
    return map_groups(
        block_pair_docs, ["low", "high"], compare_blocks, "a long, b long"
    )


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets in ``left`` and ``right``."""
    unions = (distinct(np.concatenate(sets)) for sets in (left, right))
    common = np.intersect1d(*unions, assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)
    for lhs, rhs in zip(
        _incidence_matrices(left, common), _incidence_matrices(right, common)
    ):
        counts += (lhs @ rhs.T).astype(np.int32)
    return counts


def _incidence_matrices(
    sets: list[np.ndarray], elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary incidence matrix of ``sets`` by sorted ``elements``, in column chunks."""
    values = np.concatenate(sets)
    rows = row_indices(sizes_to_offsets([len(members) for members in sets]))
    order = np.argsort(values)
    values, rows = values[order], rows[order]
    for offset in range(0, len(elements), _PRODUCT_COLUMNS):
        columns = elements[offset : offset + _PRODUCT_COLUMNS]
        starts = np.searchsorted(values, columns)
        counts = np.searchsorted(values, columns, "right") - starts
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        matrix[
            rows[concat_ranges(starts, counts)], row_indices(sizes_to_offsets(counts))
        ] = 1
        yield matrix


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` to a ``block``.

    Any assignment finds all edges, but a good one compares fewer block pairs. Documents are
    grouped by their rarest shingle in ``postings`` and by similar size. Probing documents get
    separate blocks, so a few documents outside a large cluster cost only one pass over it.
    """
    doc_stats = postings.groupBy("doc_id").agg(
        F.max(struct("rest", "shingle"))["shingle"].alias("rarest"),
        F.max("asks").alias("asks"),
        greatest(F.max("size"), lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias("load"),
    )
    blocking_key = xxhash64("rarest", "asks", floor(log2("load"))).alias("family")
    keyed = materialize(doc_stats.select("doc_id", "load", blocking_key))
    with_counts = with_group_aggregates(
        keyed, "family", "doc_id", blocks=ceil(F.sum("load") / BLOCK_SHINGLES)
    )
    block = xxhash64("family", pmod(xxhash64("doc_id"), "blocks"))
    return with_counts.select("doc_id", block.alias("block"))


def _spanning_edges(
    similar: np.ndarray, row_clusters: np.ndarray, column_clusters: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) of each similar pair that merges two still separate clusters."""
    labels = np.concatenate([row_clusters, column_clusters])
    column_labels = labels[len(row_clusters) :]
    for row in np.flatnonzero(similar.any(axis=1)):
        columns = np.flatnonzero(similar[row] & (column_labels != labels[row]))
        merged_labels, first_indices = np.unique(
            column_labels[columns], return_index=True
        )
        labels[np.isin(labels, merged_labels)] = labels[row]
        yield from ((row, column) for column in columns[first_indices])
