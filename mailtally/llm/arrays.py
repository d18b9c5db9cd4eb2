"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array.

Row ``i`` is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the mean of each row, or 0 for an empty row."""
    return row_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For 64-bit hashes, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
