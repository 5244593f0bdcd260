"""Planning which piece lengths share a sequence, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al. 2021). The problem size depends on the window,
not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences (`repeats`) that use it."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(
    histogram: Mapping[int, int], window: int, max_depth: int = 3, bins: int = 256
) -> list[PackingPattern]:
    """Return packing patterns that use every piece in the histogram exactly once and never exceed the window.

    Lengths are rounded up into `bins` bins. All combinations of at most `max_depth` bins that fill the window are
    enumerated, and their repeat counts are fitted to the histogram and rounded. Remaining pieces are packed greedily.
    """
    bin_width = -(-window // bins)
    remaining = Counter(histogram)
    bin_counts = np.zeros(window // bin_width + 2)
    for length, count in remaining.items():
        bin_counts[-(-length // bin_width)] += count
    combinations = [
        parts
        for parts in _integer_partitions(window // bin_width, max_depth, window)
        if bin_counts[list(parts)].all()
    ]
    packing_matrix = np.zeros((len(bin_counts), len(combinations)))
    for column, parts in enumerate(combinations):
        np.add.at(packing_matrix[:, column], list(parts), 1)
    repeats = np.rint(nonnegative_least_squares(packing_matrix, bin_counts)).astype(
        np.int64
    )
    patterns = []
    for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        patterns += _allocate_pieces(
            remaining, combinations[column], int(repeats[column]), bin_width
        )
    return _pack_best_fit(patterns, +remaining, window)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ||matrix @ x - target||, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.intp)
    tolerance = 1e-9 * np.abs(target).max(initial=1)
    for _ in range(3 * len(solution)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            if (trial >= 0).all():
                solution[passive_set] = trial
                break
            infeasible = np.flatnonzero(trial < 0)
            step_sizes = current[infeasible] / (current[infeasible] - trial[infeasible])
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, infeasible[step_sizes.argmin()])
    return solution


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of `total` into at most `max_parts` non-increasing integers no greater than `max_value`."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), -(-total // max_parts) - 1, -1):
            for rest in _integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


def _allocate_pieces(
    remaining: Counter, bin_indices: tuple[int, ...], repeats: int, bin_width: int
) -> Iterator[PackingPattern]:
    """Allocate pieces to up to `repeats` copies of a bin combination, longest first, stopping if a bin runs out.

    Allocated pieces are subtracted from `remaining` in place.
    """
    while repeats:
        allocated = Counter()
        for bin_index in bin_indices:
            bin_lengths = range(bin_index * bin_width, (bin_index - 1) * bin_width, -1)
            length = next(
                (
                    length
                    for length in bin_lengths
                    if remaining[length] > allocated[length]
                ),
                None,
            )
            if length is None:
                return
            allocated[length] += 1
        count = min(
            repeats,
            *(
                remaining[length] // per_sequence
                for length, per_sequence in allocated.items()
            ),
        )
        remaining.subtract(
            {length: per_sequence * count for length, per_sequence in allocated.items()}
        )
        repeats -= count
        yield PackingPattern(tuple(allocated.elements()), count)


def _pack_best_fit(
    patterns: list[PackingPattern], remaining: Counter, window: int
) -> list[PackingPattern]:
    """Pack the remaining pieces using best-fit decreasing, updating sequences with the same pattern in bulk."""

    def get_free_space(pattern: PackingPattern) -> int:
        return window - sum(pattern.lengths)

    patterns = sorted(patterns, key=get_free_space)
    for length, num_remaining in sorted(remaining.items(), reverse=True):
        while num_remaining:
            index = bisect_left(patterns, length, key=get_free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern((), num_remaining)
            )
            per_sequence = min(get_free_space(best_fit) // length, num_remaining)
            count = min(best_fit.repeats, num_remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(best_fit.lengths + (length,) * per_sequence, count),
                key=get_free_space,
            )
            if best_fit.lengths and count < best_fit.repeats:
                insort(
                    patterns,
                    PackingPattern(best_fit.lengths, best_fit.repeats - count),
                    key=get_free_space,
                )
            num_remaining -= per_sequence * count
    return patterns
