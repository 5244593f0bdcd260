"""Pairwise comparison of two blocks of vectors within a task.

A single-precision matrix product selects candidate pairs, and exact distances are computed only for those. To avoid
duplicates, each pair is emitted only for the first of the blocks' hash tables in which it collides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyweave.functions.vectors import ZERO_DISTANCE
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.plans.batches import to_matrix_view

# Matrix products and vector gathers run in chunks small enough to fit in the CPU cache.
_STRIP_ROWS = 256
_CHUNK_ROWS = 512
_GATHER_BYTES = 120 << 10
_LONG_RUN_LENGTH = 24


@dataclass(frozen=True)
class Block:
    """A batch of vectors with their passthrough `columns`, hash `buckets` and float32 unit vectors (`directions`)."""

    columns: pa.StructArray
    vectors: np.ndarray
    norms: np.ndarray
    directions: np.ndarray
    buckets: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, side: str, planes: Hyperplanes) -> "Block":
        """Build a block from a record batch, hashing the vectors unless it already has a `buckets` column."""
        vectors = to_matrix_view(batch[f"{side}_vector"], planes.dimension)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        directions = np.divide(
            vectors,
            np.where(norms > 0, norms, 1)[:, None],
            np.empty(vectors.shape, np.float32),
        )
        is_hashed = "buckets" in batch.schema.names
        buckets = (
            batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
            if is_hashed
            else planes.buckets(vectors)
        )
        return cls(batch[side], vectors, norms, directions, buckets)

    def __len__(self) -> int:
        return len(self.vectors)

    def __getitem__(self, row_slice: slice) -> "Block":
        return Block(**{name: values[row_slice] for name, values in vars(self).items()})

    def pick(self, indices: np.ndarray) -> "Block":
        """Return a new block with the rows at `indices`."""
        arrays = (self.vectors, self.norms, self.directions, self.buckets)
        return Block(self.columns.take(indices), *(array[indices] for array in arrays))

    def take(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Return the passthrough columns of the rows at `indices`."""
        return {
            field.name: self.columns.field(field.name).take(indices)
            for field in self.columns.type
        }


@dataclass(frozen=True)
class Pairs:
    """Pairs of `left` and `right` row indices, with their first colliding hash `table` and exact `dot` and `distance`.

    Pairs are sorted by right index.
    """

    left: np.ndarray
    right: np.ndarray
    table: np.ndarray
    dot: np.ndarray
    distance: np.ndarray

    def where(self, mask: np.ndarray) -> "Pairs":
        """Return the pairs for which `mask` is true."""
        return Pairs(
            self.left[mask],
            self.right[mask],
            self.table[mask],
            self.dot[mask],
            self.distance[mask],
        )


@dataclass(frozen=True)
class BlockComparison:
    """A pairwise comparison of two blocks. Matrices have one row per right vector and one column per left vector.

    `table` is the hash table the blocks were joined on, or None if they are compared regardless of their buckets. With
    `overlapping`, the right block is a suffix of the left one, and each of its rows is compared only with earlier rows.
    """

    left: Block
    right: Block
    table: int | None = None
    overlapping: bool = False

    @cached_property
    def rough_cosines(self) -> np.ndarray:
        """All cosine similarities in single precision, used to select candidate pairs for exact scoring."""
        return self.right.directions @ self.left.directions.T

    @property
    def slack(self) -> float:
        """A strict upper bound on the rounding error in `rough_cosines`."""
        return (self.left.vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def maybe_above(self, threshold: float | np.ndarray) -> np.ndarray:
        """Return a mask of all pairs with cosine similarity above `threshold`, possibly with a few false positives."""
        return self.rough_cosines > threshold - self.slack

    def colliding(self) -> np.ndarray:
        """Return a mask of the pairs that share a bucket in `table`, or in any hash table if `table` is None."""
        tables = (
            slice(None) if self.table is None else slice(self.table, self.table + 1)
        )
        return collision_mask(
            self.left.buckets[:, tables], self.right.buckets[:, tables]
        )

    def measure(self, mask: np.ndarray) -> Pairs:
        """Compute exact distances for the colliding pairs in `mask`, skipping those another comparison emits."""
        right_idx, left_idx = np.divmod(np.flatnonzero(mask), len(self.left))
        if self.overlapping:
            is_earlier = left_idx < right_idx + len(self.left) - len(self.right)
            left_idx = left_idx[is_earlier]
            right_idx = right_idx[is_earlier]
        return self.measure_listed(left_idx, right_idx)

    def measure_listed(self, left_idx: np.ndarray, right_idx: np.ndarray) -> Pairs:
        """Like `measure`, but for pairs given as row indices. `right_idx` must be in ascending order."""
        left_idx, right_idx, table = self._owned(left_idx, right_idx)
        dot = self._dots(left_idx, right_idx)
        norm_products = self.left.norms[left_idx] * self.right.norms[right_idx]
        distance = 1 - dot / np.where(norm_products > 0, norm_products, 1)
        return Pairs(
            left_idx,
            right_idx,
            table,
            dot,
            np.where(distance < ZERO_DISTANCE, 0.0, distance),
        )

    def closer_than(self, max_distance: float) -> Pairs:
        """Return this comparison's pairs with a cosine distance strictly below `max_distance`."""
        mask = np.empty((len(self.right), len(self.left)), bool)
        threshold = 1 - max_distance - self.slack
        for start in range(0, len(self.left), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            np.greater(
                self.right.directions @ self.left.directions[chunk].T,
                threshold,
                out=mask[:, chunk],
            )
        pairs = self.measure(mask)
        return pairs.where(pairs.distance < max_distance)

    def columns(self, pairs: Pairs) -> dict[str, pa.Array]:
        """Return the passthrough columns from both sides of each pair."""
        return self.left.take(pairs.left) | self.right.take(pairs.right)

    def _owned(
        self, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.table is None:
            collisions = self.left.buckets.take(
                left_idx, axis=0
            ) == self.right.buckets.take(right_idx, axis=0)
            first_table = collisions.argmax(axis=1)
            mask = collisions[:, 0] | (first_table > 0)
            return left_idx[mask], right_idx[mask], first_table[mask]
        for table in range(self.table + 1):
            mask = (
                self.left.buckets[left_idx, table]
                == self.right.buckets[right_idx, table]
            ) == (table == self.table)
            left_idx = left_idx[mask]
            right_idx = right_idx[mask]
            if not left_idx.size:
                break
        return left_idx, right_idx, np.full(len(left_idx), self.table)

    def _dots(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        # Gathering one pair's vectors costs about as much as computing 32 elements of the full matrix product.
        if 32 * len(left_idx) > len(self.left) * len(self.right):
            return (_to_float64(self.right.vectors) @ _to_float64(self.left.vectors).T)[
                right_idx, left_idx
            ]
        # When consecutive pairs share a right vector, only their left vectors need to be gathered.
        starts = np.flatnonzero(np.diff(right_idx, prepend=-1))
        if len(left_idx) > _LONG_RUN_LENGTH * len(starts):
            runs = zip(
                np.split(left_idx, starts[1:]),
                _to_float64(self.right.vectors[right_idx[starts]]),
                strict=True,
            )
            return np.concatenate(
                [
                    _to_float64(self.left.vectors.take(run, axis=0)).dot(vector)
                    for run, vector in runs
                ]
            )
        dots = np.empty(len(left_idx))
        chunk_size = max(_GATHER_BYTES // (8 * self.left.vectors.shape[1]), 1)
        for chunk in np.split(
            left_idx.argsort(), range(chunk_size, len(left_idx), chunk_size)
        ):
            dots[chunk] = np.vecdot(
                _to_float64(self.left.vectors[left_idx[chunk]]),
                _to_float64(self.right.vectors[right_idx[chunk]]),
            )
        return dots


def compare_blocks(
    left: Block, right: Block | None, table: int | None = None
) -> Iterator[BlockComparison]:
    """Yield comparisons of two blocks in row chunks, or of `left` with itself if `right` is None.

    Duplicate vectors collide in every hash table but are emitted only for the first. In later tables, a chunk whose
    rows all share one bucket of the first table therefore skips the left rows in that bucket.
    """
    is_self_join = right is None
    right = left if is_self_join else right
    if table and len(right) > 4 * _STRIP_ROWS:
        right = right.pick(right.buckets[:, 0].argsort())
    for start in range(0, len(right), _STRIP_ROWS):
        chunk = right[start : start + _STRIP_ROWS]
        left_rows, overlapping = (
            (right[: start + _STRIP_ROWS], True) if is_self_join else (left, False)
        )
        first_buckets = chunk.buckets[:, 0]
        if table and first_buckets.min() == first_buckets.max():
            left_rows = left_rows.pick(
                np.flatnonzero(left_rows.buckets[:, 0] != first_buckets[0])
            )
            overlapping = False
        if len(left_rows):
            yield BlockComparison(left_rows, chunk, table, overlapping)


def collision_mask(left_buckets: np.ndarray, right_buckets: np.ndarray) -> np.ndarray:
    """Return a right-by-left mask of the vector pairs that share a bucket in any hash table."""
    mask = np.zeros((len(right_buckets), len(left_buckets)), bool)
    for left, right in zip(
        np.ascontiguousarray(left_buckets.T), right_buckets.T, strict=True
    ):
        mask |= right[:, None] == left
    return mask


def _to_float64(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float64, copy=False)
