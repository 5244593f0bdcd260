"""Conversions between Spark rows, Arrow record batches and NumPy arrays."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, that Spark can read without starting Python tasks."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy or Arrow columns, casting them to the schema's types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def vector_values(df: DataFrame, col_name: str) -> Column:
    """Return a vector column in a format that `to_matrix` accepts. Sparse `pyspark.ml` vectors stay sparse."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, VectorUDT):
        return unwrap_udt(col_name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, (FloatType, DoubleType)
    ):
        return col(col_name)
    raise TypeError(
        f"column {col_name} must hold vectors or arrays of floats, not {data_type.simpleString()}"
    )


def pack_vectors(vectors: Column, data_type: DataType) -> Column:
    """Pack non-null float arrays as binary, so Spark passes them to `to_matrix` without per-element conversion."""
    if not isinstance(data_type, ArrayType):
        return vectors

    @arrow_udf("binary")
    def as_bytes(list_array: pa.Array) -> pa.Array:
        values = list_array.flatten().to_numpy()
        offsets = np.r_[
            0, np.cumsum(list_array.value_lengths()) * values.itemsize
        ].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(list_array),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    return as_bytes(vectors)


def to_records(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy view of the records in non-null binary values, and each value's offset into it."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    records = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return records, (offsets - offsets[0]) // dtype.itemsize


def from_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the records between each pair of consecutive offsets into one binary value. Inverse of `to_records`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector. Every vector must have `dimension` elements."""
    return to_matrix_view(vectors, dimension).astype(np.float64, copy=False)


def to_matrix_view(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Like `to_matrix`, but vectors packed by `pack_vectors` keep their precision and are not copied."""
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        itemsize = len(vectors[0].as_py()) // dimension
        return to_records(vectors, np.dtype(f"f{itemsize}"))[0].reshape(
            len(vectors), dimension
        )
    is_struct = pa.types.is_struct(vectors.type)
    list_array = vectors.field("values") if is_struct else vectors
    values = (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
    )
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    sizes = (
        vectors.field("size").fill_null(-1).to_numpy()
        if is_struct
        else np.full(len(vectors), -1)
    )
    is_sparse = sizes >= 0
    if np.any(np.where(is_sparse, sizes, lengths) != dimension):
        raise ValueError(f"every vector must have {dimension} entries")
    if not is_sparse.any():
        return values.reshape(len(vectors), dimension)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    matrix = np.zeros((len(vectors), dimension))
    matrix[~is_sparse] = values[~is_sparse[row_indices]].reshape(-1, dimension)
    matrix[
        row_indices[is_sparse[row_indices]],
        vectors.field("indices").flatten().to_numpy(),
    ] = values[is_sparse[row_indices]]
    return matrix


def to_list_array(
    matrix: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)
