"""Utilities for processing a text column in Arrow chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from tallyweave.plans.batches import arrow_schema

CHUNK_BYTES = 1 << 20
_NUM_CODE_POINTS = 0x110000

# A function that `mapInArrow` applies to the batches of one partition.
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `limit` bytes in `column`, or a single oversized row. Rows are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy() + 1
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame,
    text_col: str,
    carry: Sequence[str],
    result_ddl: str,
    func: Callable[[pa.Array], Sequence[Any]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to a text column without a shuffle, returning the `carry` and result columns for each input row.

    `func` receives a chunk of texts, with nulls replaced by empty strings, and returns one column per field in
    `result_ddl`. Result columns replace `carry` columns of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in carry if name.lower() not in result_schema.names
    ]
    source = df.select(
        *passthrough_cols, make_valid_utf8(col(text_col).cast("string")).alias("_text")
    )
    dtypes = arrow_schema(result_schema).types

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, len(passthrough_cols), chunk_bytes):
            *passthrough, texts = chunk.columns
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts.fill_null("")), dtypes, strict=True)
            ]
            yield pa.record_batch(
                [*passthrough, *results],
                names=[*passthrough_cols, *result_schema.names],
            )

    return source.mapInArrow(
        with_memory_cleanup(apply),
        StructType([*source.schema.fields[:-1], *result_schema.fields]),
    )


def with_memory_cleanup(func: PartitionFunction) -> PartitionFunction:
    """Wrap a partition function to release unused memory to the operating system when it finishes.

    Python workers outlive their tasks and their allocators retain freed memory, so an idle worker would otherwise stay
    at its peak memory usage while later stages fill the executor's heap.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # NumPy and the tokenizers use the system allocator, and Arrow only releases the currently active pool.
        for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
            pa.set_memory_pool(pool)
            pool.release_unused()

    return wrapper


def broadcast_by_value(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size with its code. Python workers reuse it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class CharacterTable:
    """A lookup table that maps a text's characters to positive integers, calling `func` once per distinct character."""

    def __init__(
        self, func: Callable[[str], int], kind: type[np.unsignedinteger]
    ) -> None:
        self._function = func
        self._values = np.zeros(_NUM_CODE_POINTS, kind)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        values = self._values.take(code_points)
        if values.all():
            return values
        uncached = np.flatnonzero(np.bincount(code_points[values == 0]))
        self._values[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._values.take(code_points)
