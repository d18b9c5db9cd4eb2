"""Shingle sets and their MinHash signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from mailtally.llm.arrays import (
    sizes_to_offsets,
    distinct,
    concat_ranges,
    slices_by_size,
    splitmix64_mix,
)
from mailtally.llm.batches import Columns, map_batches, map_slices
from mailtally.llm.words import split_words

# Number of shingles to min-hash at a time, sized to fit in the CPU cache.
_SHINGLE_CHUNK_SIZE = 32_768

# False negative probability of signature verification for a pair exactly at the threshold.
_VERIFICATION_RISK = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH banding parameters.

    Two texts are similar if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``percent``. With the default banding, the probability that a pair shares no bucket is
    about one in eight million at 80% similarity, and one in fifteen billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Unusable settings: {self}")

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum matching signature values; pairs with fewer are almost certainly not similar."""
        threshold, cdf = self.percent / 100, 0.0
        for n_matches in range(self.hashes):
            combinations = math.comb(self.hashes, n_matches)
            cdf += (
                combinations
                * threshold**n_matches
                * (1 - threshold) ** (self.hashes - n_matches)
            )
            if cdf > _VERIFICATION_RISK:
                return n_matches
        return self.hashes

    def reached(
        self, overlap: Column | int, size_a: Column | int, size_b: Column | int
    ) -> Column | bool:
        """Check whether two sets with ``overlap`` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, lower=True)
    positions = np.arange(len(words.codes)) + words.texts * width
    padded = np.zeros(len(positions) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = splitmix64_mix(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[
        concat_ranges(words.bounds[:-1] + np.arange(len(texts)) * width, counts)
    ]
    return [distinct(row) for row in np.split(hashes, np.cumsum(counts)[:-1])]


def compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute the shingle set ``size``, 128-bit ``digest`` and ``signature`` per ``doc_id``."""

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = shingle_sets(batch["text"], settings.shingle_words)
        min_hashes = _minhash_signatures(sets, settings).view(np.int32).ravel()
        yield {
            "doc_id": batch["doc_id"],
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "signature": pa.FixedSizeListArray.from_arrays(min_hashes, settings.hashes),
        }

    return map_slices(
        docs,
        sketch_batch,
        "doc_id long, size long, digest binary, signature array<int>",
    )


def verify_pairs(pairs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose ``text_a`` and ``text_b`` meet the Jaccard threshold.

    Similarity is computed exactly, on word shingles rather than hashes.
    """

    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        width = min(settings.shingle_words, len(words))
        return set(zip(*(words[start:] for start in range(width))))

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        cached_shingles = lru_cache(maxsize=4)(get_shingles)
        texts = [batch[name].cast(pa.binary()) for name in ("text_a", "text_b")]
        sets = (
            (cached_shingles(a.as_py()), cached_shingles(b.as_py()))
            for a, b in zip(*texts)
        )
        is_similar = [
            bool(a) and settings.reached(len(a & b), len(a), len(b)) for a, b in sets
        ]
        yield {
            name: batch[name].filter(pa.array(is_similar, pa.bool_()))
            for name in ("a", "b")
        }

    return map_batches(
        pairs.select("a", "b", "text_a", "text_b"), verify_batch, "a long, b long"
    )


def _minhash_signatures(
    sets: list[np.ndarray], settings: MinHashSettings
) -> np.ndarray:
    """Compute each set's MinHash signature using the multiply-add-shift universal hash family."""
    rng = np.random.default_rng(settings.seed)
    hash_params = rng.integers(0, 2**64, (settings.hashes, 2), dtype=np.uint64)
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    signatures = np.zeros((len(sets), settings.hashes), np.uint32)
    for chunk in slices_by_size(sizes[non_empty], _SHINGLE_CHUNK_SIZE):
        rows = non_empty[chunk]
        keys = np.concatenate([sets[row] for row in rows]) >> np.uint64(32)
        starts = sizes_to_offsets(sizes[rows])[:-1]
        hashed = np.empty_like(keys)
        min_hashes = np.empty((settings.hashes, len(rows)), np.uint64)
        for (multiplier, addend), min_hash_row in zip(hash_params, min_hashes):
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            np.minimum.reduceat(hashed, starts, out=min_hash_row)
        signatures[rows] = min_hashes.T >> np.uint64(32)
    return signatures
