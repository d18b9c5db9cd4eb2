"""Plan sequence packing from a histogram of piece lengths.

This is the cutting-stock problem, solved by Gilmore and Gomory's column generation. The problem
size depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

# The linear program has at most this many rows. With a larger capacity, lengths are rounded up.
LENGTH_CLASSES = 2048

# Pricing stops when the dual bound proves the solution is within one sequence or this relative gap
# of the optimum. Every intermediate solution is feasible.
_GAP_TOLERANCE = 1e-4
_EPSILON = 1e-9


@dataclass(frozen=True)
class Pattern:
    """A packing pattern: the piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns with exactly one slot for every piece in the histogram.

    Pattern counts from the LP relaxation are rounded down. The remaining pieces, a few per
    pattern, are packed using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    class_width = -(-capacity // LENGTH_CLASSES)
    scaled_capacity = capacity // class_width
    classes: dict[int, list[int]] = {}
    for length in sorted(histogram):
        classes.setdefault(min(-(-length // class_width), scaled_capacity), []).append(
            length
        )
    class_lengths = list(classes.values())
    demands = [
        sum(histogram[length] for length in lengths) for lengths in class_lengths
    ]
    columns, counts = solve_relaxation(
        np.array(list(classes), int), np.array(demands, float), scaled_capacity
    )

    remaining, patterns = Counter(histogram), []
    for column, count in zip(columns.T, counts):
        slots = [
            class_lengths[row] for row in np.repeat(np.arange(len(column)), column)
        ]
        patterns += _assign_piece_lengths(slots, int(count + 1e-6), remaining)
    return _best_fit(patterns, +remaining, capacity)


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the pattern columns and their fractional counts.

    Minimises the number of sequences needed to meet the demands. The revised simplex method is
    warm-started with greedy patterns. Its dual prices then serve as knapsack item values, and any
    pattern worth more than one sequence enters the basis. ``sizes`` must be in ascending order.
    """
    basis = _Basis(demands)
    unpacked = list(range(len(sizes)))
    while unpacked:
        unpacked.remove(
            basis.enter(_greedy_pattern(unpacked, sizes, basis.uses, capacity))
        )

    lower_bound = sizes @ demands / capacity
    while len(sizes):
        patterns = _solve_knapsacks(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound, basis.uses.sum() / basis.prices[patterns[0]].sum()
        )
        if basis.uses.sum() <= lower_bound * (1 + _GAP_TOLERANCE) + 1:
            break
        for pattern in patterns:
            if basis.prices[pattern].sum() > 1 + _GAP_TOLERANCE:
                basis.enter(pattern)
    return basis.columns, basis.uses


class _Basis:
    """A simplex basis with as many patterns as items, initialised to one piece per sequence."""

    def __init__(self, demands: np.ndarray) -> None:
        self.columns = np.eye(len(demands), dtype=np.int16)
        self.inverse = np.eye(len(demands))
        self.uses = demands.astype(float)
        self.prices = np.ones(len(demands))

    def enter(self, pattern: list[int]) -> int:
        """Pivot a pattern into the basis and return the index of the leaving column."""
        direction = self.inverse[:, pattern].sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin((self.uses[candidates] + _EPSILON) / direction[candidates])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]
        for index in np.flatnonzero(np.abs(direction) > 1e-12):
            self.inverse[index] -= direction[index] * pivot_row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.inverse[leaving], self.uses[leaving] = pivot_row, step
        self.columns[:, leaving] = np.bincount(pattern, minlength=len(pivot_row))
        self.prices -= (self.prices[pattern].sum() - 1) * pivot_row
        return leaving


def _greedy_pattern(
    items: list[int], sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> list[int]:
    """Build a pattern from the largest item, adding others to fill it exactly where possible.

    ``items`` must be in ascending order. Sizes with many ``remaining`` pieces are preferred, so
    later patterns still have a choice. This warm start saves thousands of pivots when one length
    is very common.
    """
    counts_by_size = np.zeros(capacity + 1)
    counts_by_size[sizes[items]] = remaining[items] + _EPSILON
    chosen = [sizes[items[-1]]]
    while (feasible := counts_by_size[: capacity - sum(chosen) + 1]).any():
        if feasible[-1]:
            chosen.append(len(feasible) - 1)
        elif (pairs := feasible * feasible[::-1]).any():
            chosen.append(pairs.argmax())
        else:
            chosen.append((feasible * np.arange(len(feasible))).argmax())
    return np.searchsorted(sizes, chosen).tolist()


def _solve_knapsacks(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the best knapsack solution containing each item, sorted by descending value."""
    best_values = np.zeros(capacity + 1)
    solutions: list[list[int]] = [[]]
    for limit, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(1, capacity + 1), "right"), 1
    ):
        values = prices[:n_feasible] + best_values[limit - sizes[:n_feasible]]
        if n_feasible and values[item := int(values.argmax())] > best_values[limit - 1]:
            best_values[limit] = values[item]
            solutions.append([item, *solutions[limit - sizes[item]]])
        else:
            best_values[limit] = best_values[limit - 1]
            solutions.append(solutions[-1])
    order = np.argsort(-(prices + best_values[capacity - sizes]), kind="stable")
    return [[item, *solutions[capacity - sizes[item]]] for item in order]


def _assign_piece_lengths(
    slots: list[list[int]], n_sequences: int, remaining: Counter
) -> list[Pattern]:
    """Fill up to ``n_sequences``, consuming ``remaining``. Each slot lists its allowed lengths."""
    patterns = []
    while n_sequences:
        assigned = Counter()
        for lengths in slots:
            assigned.update(
                [length for length in lengths if remaining[length] > assigned[length]][
                    -1:
                ]
            )
        if not assigned:
            break
        repeats = min(
            n_sequences,
            *(remaining[length] // copies for length, copies in assigned.items()),
        )
        patterns.append(Pattern(tuple(assigned.elements()), repeats))
        remaining.subtract(
            {length: copies * repeats for length, copies in assigned.items()}
        )
        n_sequences -= repeats
    return patterns


def _best_fit(patterns: list[Pattern], pieces: Counter, capacity: int) -> list[Pattern]:
    def free_space(pattern: Pattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns = sorted(patterns, key=free_space)
    for length, remaining in sorted(pieces.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=free_space)
            target = patterns.pop(index) if index < len(patterns) else Pattern((), 1)
            copies = min(free_space(target) // length, remaining)
            filled = min(target.sequences, remaining // copies)
            insort(
                patterns,
                Pattern(target.lengths + (length,) * copies, filled),
                key=free_space,
            )
            if filled < target.sequences:
                insort(
                    patterns,
                    Pattern(target.lengths, target.sequences - filled),
                    key=free_space,
                )
            remaining -= filled * copies
    return patterns
