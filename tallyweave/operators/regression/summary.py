"""Compress regression data with tall-skinny QR (TSQR), preserving the squared error of every linear model.

If the rows [1, features, label] form a matrix A = QR, then |Av| = |Rv| for every v, and factorizing stacked R factors
gives the R factor of the combined rows (Demmel et al., 2012). Unlike a Gram matrix, R loses no precision to badly
scaled features or to a near-perfect fit.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from tallyweave.operators.regression.model import LinearModel
from tallyweave.plans.batches import to_list_array, to_matrix, vector_values

SUMMARY_SCHEMA = "n bigint, factor array<double>"

# Each group's partial summaries are merged down to at most this many before being collected to the driver.
_MERGE_LANES = 64
_MOST_HELD_GROUPS = 4096


@dataclass(frozen=True)
class Summary:
    """A summary of `n` rows. `factor` has the columns [1, features, label] and no more rows than columns."""

    n: int
    factor: np.ndarray

    @classmethod
    def from_row(cls, row: Row, width: int) -> "Summary":
        """Create a summary from a row matching `SUMMARY_SCHEMA`."""
        return cls(row.n, np.reshape(row.factor, (-1, width + 2)))

    @classmethod
    def merge(cls, parts: Iterable["Summary"]) -> "Summary":
        """Merge one or more summaries into a summary of their combined rows."""
        parts = list(parts)
        return cls(
            sum(part.n for part in parts),
            _qr_compress(np.vstack([part.factor for part in parts])),
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return self.factor.shape[1] - 2

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on the summarized rows."""
        return float(batch_rmse(self.factor, self.n, np.array(model.coefficients)))


def batch_rmse(
    factors: np.ndarray, counts: np.ndarray | int, coefficients: np.ndarray
) -> np.ndarray:
    """Compute `Summary.rmse`, vectorized over batches of factors and coefficients."""
    with np.errstate(over="ignore", invalid="ignore"):
        residuals = (factors[..., :-1] @ coefficients[..., None])[..., 0] - factors[
            ..., -1
        ]
        return np.sqrt(np.square(residuals).sum(axis=-1) / counts)


def summarize_groups(rows: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
    """Aggregate already validated rows into one `SUMMARY_SCHEMA` row per group.

    Each task pre-aggregates its partition, so the shuffle moves one summary per task and group.
    """
    schema = StructType([*rows.select(*by).schema, *StructType.fromDDL(SUMMARY_SCHEMA)])
    examples = rows.select(
        *by,
        vector_values(rows, "features").alias("features"),
        col("label").cast("double")
    )
    partials = examples.mapInArrow(
        partial(_summarize_partition, by=by, width=width), schema
    )
    return (
        partials.repartition(*by)
        .sortWithinPartitions(*by)
        .mapInArrow(partial(_merge_sorted, width=width), schema)
    )


def collect_group_summaries(
    rows: DataFrame, width: int, group_col: str
) -> dict[object, Summary]:
    """Collect one summary per value of a low-cardinality column, such as a fold or a split."""
    salted = rows.withColumn("_lane", spark_partition_id() % _MERGE_LANES)
    partials: dict[object, list[Summary]] = {}
    for row in summarize_groups(salted, width, [group_col, "_lane"]).collect():
        partials.setdefault(row[group_col], []).append(Summary.from_row(row, width))
    return {value: Summary.merge(summaries) for value, summaries in partials.items()}


def summarize(rows: DataFrame, width: int) -> Summary | None:
    """Summarize all rows, or return None if there are none."""
    return collect_group_summaries(
        rows.withColumn("_part", lit(0)), width, "_part"
    ).get(0)


def _qr_compress(matrix: np.ndarray) -> np.ndarray:
    return (
        np.linalg.qr(matrix, mode="r") if matrix.shape[0] > matrix.shape[1] else matrix
    )


def _rows_to_summaries(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Convert each row to a single-row summary."""
    ones = np.ones(batch.num_rows, np.int64)
    matrix = np.column_stack(
        [ones, to_matrix(batch["features"], width), batch["label"].to_numpy()]
    )
    keys = batch.drop_columns(["features", "label"])
    return keys.append_column("n", pa.array(ones)).append_column(
        "factor", to_list_array(matrix)
    )


def _summarize_partition(
    batches: Iterable[pa.RecordBatch], by: Sequence[str], width: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a partition by group, flushing the buffer whenever it exceeds `_MOST_HELD_GROUPS` groups."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, _rows_to_summaries(batch, width)])
        buffer = [
            _merge_adjacent_summaries(
                combined.sort_by([(key, "ascending") for key in by]), width
            )
        ]
        if buffer[0].num_rows > _MOST_HELD_GROUPS:
            yield buffer.pop()
    yield from buffer


def _merge_sorted(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge summaries that are sorted by group, keeping only one batch in memory at a time."""
    pending = []
    for batch in batches:
        merged = _merge_adjacent_summaries(pa.concat_batches([*pending, batch]), width)
        pending = [merged[-1:]]
        yield merged[:-1]
    yield from pending


def _merge_adjacent_summaries(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Merge adjacent summaries that have equal keys."""
    keys = batch.drop_columns(["n", "factor"])
    codes = np.column_stack(
        [key.dictionary_encode(null_encoding="encode").indices for key in keys.columns]
    )
    starts = np.flatnonzero(np.diff(codes, axis=0, prepend=-1).any(axis=1))
    flat_factors = batch["factor"].flatten().to_numpy()
    ends = np.cumsum(
        np.add.reduceat(batch["factor"].value_lengths().to_numpy(), starts)
    )
    factors = [
        _qr_compress(run.reshape(-1, width + 2)).ravel()
        for run in np.split(flat_factors, ends[:-1])
    ]
    counts = np.add.reduceat(batch["n"].to_numpy(), starts)
    return pa.record_batch(
        [*keys.take(starts).columns, counts, factors], schema=batch.schema
    )
