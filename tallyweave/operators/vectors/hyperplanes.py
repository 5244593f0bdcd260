"""Random-hyperplane locality-sensitive hashing for cosine similarity (Charikar, 2002)."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyweave.functions.draws import DEFAULT_SEED
from tallyweave.plans.batches import to_list_array, to_matrix

MAX_BITS = 30

# Approximate bucket size at which comparing a row with its bucket costs as much as shuffling the row.
_ROWS_PER_BUCKET = 1024
# Misses are correlated across similar pairs, so even a small dataset needs more than two or three hash tables.
_MIN_TABLES = 6
# Inner hash tables need no shuffle, which makes smaller buckets and more tables worthwhile.
_ROWS_PER_INNER_BUCKET = 128
# Probability that the inner tables find a pair at the distance threshold, given both rows are in the same task.
_INNER_RECALL = 0.9


def num_tables_for_recall(collision_prob: float, recall: float) -> int:
    """Return the number of independent hash tables needed for `recall`, given the per-table collision probability."""
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


@dataclass(frozen=True, eq=False)
class Hyperplanes:
    """A set of `tables` hash tables with `bits` planes each. `normals` has one row per plane, ordered by table.

    Two vectors collide if all their signs match in at least one table. More bits reduce false positives, and
    more tables reduce false negatives.
    """

    normals: np.ndarray
    tables: int
    bits: int

    @classmethod
    def draw(
        cls, dimension: int, tables: int, bits: int = 1, seed: int = DEFAULT_SEED
    ) -> "Hyperplanes":
        """Generate planes with +1 and -1 entries from the top bit of the MD5 hash of `seed:plane:entry`.

        A plane depends on nothing else, so a model with fewer tables is a prefix of one with more.
        """
        if dimension < 1 or tables < 1 or not 1 <= bits <= MAX_BITS:
            raise ValueError(
                f"hashing needs a dimension, at least one table, and 1 to {MAX_BITS} bits per table"
            )
        hash_keys = (
            f"{seed}:{plane}:{entry}"
            for plane in range(tables * bits)
            for entry in range(dimension)
        )
        first_bytes = np.array(
            [
                hashlib.md5(key.encode(), usedforsecurity=False).digest()[0]
                for key in hash_keys
            ]
        )
        return cls(
            np.where(first_bytes >= 0x80, 1.0, -1.0).reshape(-1, dimension),
            tables,
            bits,
        )

    @classmethod
    def for_recall(
        cls,
        dimension: int,
        num_rows: int,
        max_distance: float,
        recall: float,
        seed: int = DEFAULT_SEED,
    ) -> "Hyperplanes":
        """Generate planes with enough bits to keep buckets small and enough tables for `recall` at `max_distance`.

        The planes are Gaussian so that the collision probability depends only on the angle. Planes with +1 and -1
        entries separate close vectors far more often when a few components dominate.
        """
        bits = min(math.ceil(math.log2(max(num_rows / _ROWS_PER_BUCKET, 2))), MAX_BITS)
        tables = max(
            num_tables_for_recall(_same_sign_probability(max_distance) ** bits, recall),
            _MIN_TABLES,
        )
        return cls(
            np.random.default_rng(seed).standard_normal((tables * bits, dimension)),
            tables,
            bits,
        )

    @classmethod
    def exhaustive(cls, dimension: int) -> "Hyperplanes":
        """Return an empty set of planes, so that all vectors collide and the search is exact."""
        return cls(np.empty((0, dimension)), 1, 0)

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return self.normals.shape[1]

    def above(self, vectors: np.ndarray) -> np.ndarray:
        """Return a vector-by-plane mask that is true where the dot product is non-negative."""
        return vectors @ self.normals.T >= 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Pack each vector's signs into one bucket ID per table, with the first plane as the least significant bit."""
        bits = self.above(vectors).reshape(len(vectors), self.tables, self.bits)
        return bits @ (1 << np.arange(self.bits, dtype=np.int32))

    def signature_column(self, vectors: Column) -> Column:
        """Return a column of each vector's signs (+1 or -1) in plane order."""

        @arrow_udf("array<int>")
        def signature(values: pa.Array) -> pa.Array:
            return to_list_array(
                np.where(
                    self.above(to_matrix(values, self.dimension)),
                    np.int32(1),
                    np.int32(-1),
                )
            )

        return signature(vectors)

    def buckets_column(self, vectors: Column) -> Column:
        """Return a column of each vector's bucket IDs, one per hash table."""

        @arrow_udf("array<int>")
        def buckets(values: pa.Array) -> pa.Array:
            return to_list_array(self.buckets(to_matrix(values, self.dimension)))

        return buckets(vectors)


@dataclass(frozen=True, eq=False)
class NestedHyperplanes(Hyperplanes):
    """Two-level LSH: a few coarse tables assign rows to tasks, where many `inner` tables subdivide their buckets.

    Two vectors collide if they share a bucket in a coarse table and in one of its inner tables. All `inner` plane sets
    start with the same table, which is searched only under the first coarse table so duplicates are paired once.
    """

    inner: tuple[Hyperplanes, ...]


def build_planes_for_tasks(
    dimension: int,
    num_rows: int,
    rows_per_task: int,
    max_distance: float,
    recall: float,
    seed: int = DEFAULT_SEED,
) -> Hyperplanes:
    """Return `Hyperplanes.for_recall`, or nested planes with the same recall if they at least halve the shuffle.

    Coarse buckets are sized to fit in `rows_per_task`, with 25% headroom for skew.
    """

    def count_coarse_tables(bits: int) -> int:
        return max(
            num_tables_for_recall(
                _INNER_RECALL * _same_sign_probability(max_distance) ** bits, recall
            ),
            _MIN_TABLES,
        )

    flat_planes = Hyperplanes.for_recall(
        dimension, num_rows, max_distance, recall, seed
    )
    bits = min(
        math.ceil(math.log2(max(1.25 * num_rows / rows_per_task, 2))), flat_planes.bits
    )
    while bits < flat_planes.bits and count_coarse_tables(
        bits + 1
    ) == count_coarse_tables(bits):
        bits += 1
    tables = count_coarse_tables(bits)
    if 2 * tables > flat_planes.tables:
        return flat_planes

    inner_bits = min(
        max(round(math.log2(num_rows / _ROWS_PER_INNER_BUCKET)) - bits, 1),
        MAX_BITS - bits,
    )
    inner_tables = num_tables_for_recall(
        _same_sign_probability(max_distance) ** inner_bits, _INNER_RECALL
    )
    sample_gaussian = np.random.default_rng(seed).standard_normal
    shared_normals = sample_gaussian((inner_bits, dimension))
    per_table_normals = sample_gaussian((tables, inner_tables * inner_bits, dimension))
    inner_planes = (
        np.vstack([shared_normals, normals], dtype=np.float32)
        for normals in per_table_normals
    )
    inner_planes = tuple(
        Hyperplanes(normals, inner_tables + 1, inner_bits) for normals in inner_planes
    )
    return NestedHyperplanes(
        sample_gaussian((tables * bits, dimension)), tables, bits, inner_planes
    )


def _same_sign_probability(distance: float) -> float:
    """Return the probability that two vectors at this cosine distance lie on the same side of a Gaussian plane."""
    return 1 - math.acos(1 - distance) / math.pi
