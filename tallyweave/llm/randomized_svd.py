"""Randomized singular value decomposition of a distributed sparse matrix (Halko, Martinsson and Tropp 2011)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_STRIP_SCHEMA = "strip long, cells binary"
_NUM_STRIPS = 16

# Converts a task's batches into row blocks: distinct column indices, and a few rows' values for those columns.
RowBlockReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def compute_truncated_svd(
    rows: DataFrame,
    dimensions: int,
    rank: int,
    oversampling: int = 8,
    power_iterations: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest singular values and a matrix with their right singular vectors as columns.

    Each row of `rows` is a sparse row of the matrix A, with distinct `indices` and their `values`. Each pass multiplies
    a thin basis by A^T A on the executors. Only `dimensions` x (`rank` + `oversampling`) matrices are transferred.
    """
    rows = rows.select("indices", "values")
    basis_size = min(rank + oversampling, dimensions)
    basis = np.random.default_rng(seed).standard_normal(
        (dimensions, basis_size), np.float32
    )
    for _ in range(max(power_iterations, 1)):
        basis = np.linalg.qr(_gram_product(rows, _iter_single_row_blocks, basis)).Q
    eigvals, eigvecs = np.linalg.eigh(
        basis.T @ _gram_product(rows, _iter_single_row_blocks, basis)
    )
    return np.sqrt(np.maximum(eigvals[::-1][:rank], 0)), basis @ np.ascontiguousarray(
        eigvecs[:, ::-1][:, :rank]
    )


def compute_nystrom_sketch(
    rows: DataFrame,
    read_blocks: RowBlockReader,
    column_weights: np.ndarray,
    rank: int,
    seed: int = 0,
) -> np.ndarray:
    """Compute a Nystrom sketch R of A, with at most `rank` rows, in a single pass.

    R^T R approximates A^T A in its leading directions. The approximation is most accurate when `column_weights` is
    roughly proportional to the column norms of A.
    """
    basis = (
        np.random.default_rng(seed).standard_normal((len(column_weights), rank))
        * column_weights[:, None]
    ).astype(np.float32)
    product = _gram_product(rows, read_blocks, basis).astype(np.float64)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    above_tolerance = eigvals > eigvals.max(initial=0) * rank * np.finfo(np.float32).eps
    return (
        product @ (eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance]))
    ).T.astype(np.float32)


def _iter_single_row_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        yield from (
            (indices, values[None]) for indices, values in zip(*columns, strict=True)
        )


def _gram_product(
    rows: DataFrame, read_blocks: RowBlockReader, basis: np.ndarray
) -> np.ndarray:
    """Compute A^T A @ basis. Each task produces a partial product, and these are summed per strip on the executors."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for indices, values in read_blocks(batches):
            product[indices] += np.dot(
                values.T, values @ broadcast_basis.value.take(indices, axis=0)
            )
        for strip_id, strip in enumerate(np.array_split(product, _NUM_STRIPS)):
            if strip.any():
                yield pa.record_batch({"strip": [strip_id], "cells": [strip.tobytes()]})

    def sum_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for strip_id, cells in zip(
                batch["strip"].to_pylist(), batch["cells"], strict=True
            ):
                sums[strip_id] = sums.get(strip_id, 0) + np.frombuffer(
                    cells.as_buffer(), np.float32
                )
        for strip_id, strip in sums.items():
            yield pa.record_batch({"strip": [strip_id], "cells": [strip.tobytes()]})

    partials = rows.mapInArrow(multiply, _STRIP_SCHEMA)
    totals = partials.repartitionById(
        _NUM_STRIPS, partials["strip"].cast("int")
    ).mapInArrow(sum_strips, _STRIP_SCHEMA)
    product = np.zeros_like(basis)
    strips = np.array_split(product, _NUM_STRIPS)
    for strip_id, cells in totals.collect():
        strips[strip_id][:] = np.frombuffer(cells, np.float32).reshape(
            strips[strip_id].shape
        )
    broadcast_basis.destroy()
    return product
