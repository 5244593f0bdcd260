"""Bucket-by-bucket search for close pairs between two large blocks within a task.

Once shuffled to a task, a vector can be reused for any number of hash tables, avoiding one shuffle per table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyweave.operators.vectors.blocks import (
    Block,
    BlockComparison,
    Pairs,
    compare_blocks,
)

# Buckets with at most this many pairs are too small to justify a separate matrix multiplication.
_SMALL_BUCKET_PAIRS = 32
# A bucket is oversized if it has more than _MAX_PAIRS pairs or more than _MAX_MATCHES matches per row.
_MAX_PAIRS = 1 << 19
_MAX_MATCHES = 8
_PAIRS_PER_BATCH = 256


@dataclass(frozen=True, kw_only=True)
class CandidateComparison(BlockComparison):
    """A block comparison whose candidate pairs are limited to the left and right indices in `listed`."""

    listed: tuple[np.ndarray, np.ndarray]

    def closer_than(self, max_distance: float) -> Pairs:
        """Return the candidate pairs with a cosine distance strictly below `max_distance`."""
        pairs = self.measure_listed(*self.listed)
        return pairs.where(pairs.distance < max_distance)


def compare_buckets(
    left: Block, right: Block | None, table: int, max_distance: float, block_rows: int
) -> Iterator[BlockComparison]:
    """Yield comparisons covering every pair below `max_distance` that shares a bucket in `table`.

    If `right` is None, `left` is compared with itself. Oversized buckets are compared in blocks of `block_rows`.
    Candidates from all other buckets are combined into one `CandidateComparison`.
    """
    is_self_join = right is None
    right = left if is_self_join else right
    min_cosine = 1 - max_distance - BlockComparison(left, right).slack
    left_order, left_buckets, left_spans = grouped = _group_by_bucket(
        left.buckets[:, table]
    )
    right_order, right_buckets, right_spans = (
        grouped if is_self_join else _group_by_bucket(right.buckets[:, table])
    )
    _, left_idx, right_idx = np.intersect1d(
        left_buckets, right_buckets, assume_unique=True, return_indices=True
    )
    spans = np.hstack([left_spans[left_idx], right_spans[right_idx]])
    is_small = spans[:, 1] * spans[:, 3] <= _SMALL_BUCKET_PAIRS

    left_idx, right_idx = _enumerate_bucket_pairs(spans[is_small])
    candidates = [
        _filter_pairs_above_threshold(
            left, left_order[left_idx], right, right_order[right_idx], min_cosine
        )
    ]
    for left_start, left_size, right_start, right_size in spans[~is_small].tolist():
        left_idx = left_order[left_start : left_start + left_size]
        right_idx = right_order[right_start : right_start + right_size]
        if left_size * right_size <= _MAX_PAIRS:
            left_directions = left.directions.take(left_idx, axis=0)
            right_directions = (
                left_directions
                if is_self_join
                else right.directions.take(right_idx, axis=0)
            )
            rows, columns = np.divmod(
                np.flatnonzero(right_directions @ left_directions.T > min_cosine),
                left_size,
            )
            if len(rows) <= _MAX_MATCHES * (left_size + right_size):
                candidates.append((left_idx[columns], right_idx[rows]))
                continue
        yield from _compare_in_blocks(
            left, left_idx, right, right_idx, table, block_rows, is_self_join
        )

    left_idx, right_idx = map(np.concatenate, zip(*candidates, strict=True))
    if is_self_join:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    order = right_idx.argsort()
    yield CandidateComparison(
        left, right, table, listed=(left_idx[order], right_idx[order])
    )


def _group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices sorted by bucket, the distinct buckets, and each bucket's (start, size) in that order."""
    order = np.ascontiguousarray(buckets).argsort()
    sorted_buckets = buckets[order]
    starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    return (
        order,
        sorted_buckets[starts],
        np.column_stack([starts, np.diff(starts, append=len(order))]),
    )


def _enumerate_bucket_pairs(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Cartesian product of each bucket's left and right indices, given the (start, size) of both sides."""
    counts = spans[:, 1] * spans[:, 3]
    left_starts, left_sizes, right_starts, _ = spans.repeat(counts, axis=0).T
    rows, columns = np.divmod(
        np.arange(len(left_starts)) - (counts.cumsum() - counts).repeat(counts),
        left_sizes,
    )
    return left_starts + columns, right_starts + rows


def _filter_pairs_above_threshold(
    left: Block,
    left_idx: np.ndarray,
    right: Block,
    right_idx: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, ...]:
    mask = np.empty(len(left_idx), bool)
    for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        mask[batch] = (
            np.vecdot(
                left.directions.take(left_idx[batch], 0),
                right.directions.take(right_idx[batch], 0),
            )
            > min_cosine
        )
    return left_idx[mask], right_idx[mask]


def _compare_in_blocks(
    left: Block,
    left_idx: np.ndarray,
    right: Block,
    right_idx: np.ndarray,
    table: int,
    block_rows: int,
    is_self_join: bool,
) -> Iterator[BlockComparison]:
    for left_start in range(0, len(left_idx), block_rows):
        block = left.pick(left_idx[left_start : left_start + block_rows])
        if is_self_join:
            yield from compare_blocks(block, None, table)
        for right_start in range(
            left_start + block_rows if is_self_join else 0, len(right_idx), block_rows
        ):
            yield from compare_blocks(
                block,
                right.pick(right_idx[right_start : right_start + block_rows]),
                table,
            )
