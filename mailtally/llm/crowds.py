"""Exact candidate generation for MinHash buckets too large for all-pairs comparison.

An oversized bucket typically holds texts that share a long passage, or variants of one text.
Prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008) finds every potentially similar
pair: with shingles globally ordered by ascending frequency, the first shared shingle must leave a
long enough suffix in both sets. The shingles that cause the skew are frequent and sort last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct

from mailtally.llm.arrays import sizes_to_offsets, row_indices
from mailtally.llm.batches import Columns, map_slices
from mailtally.llm.blocks import block_links
from mailtally.llm.groups import with_group_aggregates
from mailtally.llm.minhash import MinHashSettings, shingle_sets
from mailtally.workspace import materialize

# Number of hash cells for counting shingles (16 MB in total). The counts only determine the sort
# order, and any order finds all similar pairs.
FREQUENCY_CELLS = 1 << 22

# A shingle probed by more than this many documents is treated as a hot key.
FEW_ASKING = 4


def candidate_pairs(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return enough candidate pairs (``a``, ``b``) to connect all clusters with similar documents.

    The pairs still need verification. ``docs`` has ``doc_id``, ``text``, the cluster of documents
    known to be linked (``star``) and that cluster's ``weight``. A document probes only clusters
    ranked higher by weight, starting with a summary per shingle and set size, so members of one
    large cluster are never paired. Pairs are enumerated only for shingles with few probes. Hot
    shingles are handled by ``blocks``.
    """
    prefixes = materialize(
        _prefixes(docs, _shingle_frequencies(docs, settings), settings)
    )
    ranked = prefixes.select(
        "shingle", "doc_id", "size", "rest", struct("weight", "star")
    )
    probes = ranked.toDF("sought", "a", "size_a", "rest_a", "star_a")
    targets = ranked.toDF("shingle", "b", "size_b", "rest_b", "star_b")
    target_summary = materialize(
        targets.groupBy("shingle", "size_b").agg(
            F.max("rest_b").alias("rest_b"), F.max("star_b").alias("star_b")
        )
    )
    is_candidate = expr("sought = shingle AND star_a < star_b") & settings.reached(
        least("rest_a", "rest_b"), col("size_a"), col("size_b")
    )
    matched = materialize(probes.join(target_summary, is_candidate, "semi"))
    matched = materialize(
        with_group_aggregates(matched, "sought", "a", is_busy=count("*") > FEW_ASKING)
    )
    direct_pairs = (
        matched.filter("NOT is_busy").join(targets, is_candidate).select("a", "b")
    )

    hot_probes = matched.filter("is_busy")
    if hot_probes.isEmpty():
        return direct_pairs
    probe_summary = hot_probes.groupBy("sought", "size_a").agg(
        F.max("rest_a").alias("rest_a"), F.min("star_a").alias("star_a")
    )
    hot_targets = targets.join(materialize(probe_summary), is_candidate, "semi")
    postings = (
        hot_probes.select("sought", "a", "size_a", "rest_a", lit(True))
        .union(hot_targets.select("shingle", "b", "size_b", "rest_b", lit(False)))
        .toDF("shingle", "doc_id", "size", "rest", "asks")
    )
    return direct_pairs.union(block_links(materialize(postings), docs, settings))


def _shingle_frequencies(docs: DataFrame, settings: MinHashSettings) -> np.ndarray:
    def count_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles = np.concatenate(shingle_sets(batch["text"], settings.shingle_words))
        cells, counts = np.unique(shingles % FREQUENCY_CELLS, return_counts=True)
        yield {"cell": cells, "texts": counts}

    cell_counts = (
        map_slices(docs.select("text"), count_shingles, "cell int, texts long")
        .groupBy("cell")
        .agg(F.sum("texts").cast("float").alias("texts"))
        .filter("texts > 1")
        .toArrow()
    )
    frequencies = np.ones(FREQUENCY_CELLS, np.float32)
    frequencies[cell_counts["cell"].to_numpy()] = cell_counts["texts"].to_numpy()
    return frequencies


def _prefixes(
    docs: DataFrame, frequencies: np.ndarray, settings: MinHashSettings
) -> DataFrame:
    """Return each text's rarest shingles. ``rest`` is the suffix length, including the shingle."""
    frequencies_bc = docs.sparkSession.sparkContext.broadcast(frequencies)

    def extract_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = shingle_sets(batch["text"], settings.shingle_words)
        offsets = sizes_to_offsets([len(shingles) for shingles in sets])
        shingles, rows = np.concatenate(sets), row_indices(offsets)
        shingles = shingles[
            np.lexsort((frequencies_bc.value[shingles % FREQUENCY_CELLS], rows))
        ]
        sizes = np.diff(offsets)[rows]
        suffix_lengths = offsets[rows + 1] - np.arange(len(rows))
        in_prefix = 100 * suffix_lengths >= settings.percent * sizes
        yield {
            **{
                name: batch[name].take(rows[in_prefix])
                for name in ("doc_id", "star", "weight")
            },
            "shingle": shingles[in_prefix].view(np.int64),
            "size": sizes[in_prefix],
            "rest": suffix_lengths[in_prefix],
        }

    schema_ddl = (
        "doc_id long, star long, weight long, shingle long, size long, rest long"
    )
    return map_slices(docs, extract_prefixes, schema_ddl)
