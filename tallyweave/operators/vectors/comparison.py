"""Blockwise comparison of vectors that share a hash bucket.

Spark shuffles each vector to its buckets and splits oversized buckets into tiles. If bucketing prunes too few pairs,
both inputs are partitioned into a grid of tiles instead. Within a task, two blocks are compared with one matrix
multiplication, and only the output of a `Selector` is emitted.

Inputs must have a `features` column of finite vectors; all other columns are passed through.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType, StructType

from tallyweave.operators.vectors.blocks import Block, BlockComparison, compare_blocks
from tallyweave.operators.vectors.buckets import compare_buckets
from tallyweave.operators.vectors.hyperplanes import (
    Hyperplanes,
    NestedHyperplanes,
    build_planes_for_tasks,
)
from tallyweave.plans.batches import (
    arrow_schema,
    pack_vectors,
    to_record_batch,
    vector_values,
)
from tallyweave.plans.joins import get_broadcast_threshold, measure
from tallyweave.plans.tiles import (
    compute_grid_shape,
    map_grid,
    map_tiles_between,
    map_tiles_within,
)
from tallyweave.plans.workspace import checkpoint

BLOCK_SETTING = "spark.tallyweave.blockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20

# Approximate cost of materializing a row and shuffling it to a bucket, measured in vector comparisons.
_SHUFFLE_COST = 4096
# Memory limit for one side of a tile, in dense blocks.
_TILE_BLOCKS = 4
# Memory limit for the rows a task buffers while streaming the other side, in dense blocks.
_HELD_BLOCKS = 16
# Buckets smaller than this are coalesced, since each tile has a fixed overhead.
_FEWEST_CELL_ROWS = 256
_HASHED_AT_ONCE = 1024
_TABLE_SHIFT = 32

# Selects the output columns from a comparison.
Selector = Callable[[BlockComparison], Mapping[str, Any]]


def build_output_schema(extra_fields_ddl: str, *tables: DataFrame) -> StructType:
    """Build a schema from the inputs' passthrough columns, followed by the fields in `extra_fields_ddl`."""
    passthrough_fields = [
        field for table in tables for field in table.schema if field.name != "features"
    ]
    return StructType([*passthrough_fields, *StructType.fromDDL(extra_fields_ddl)])


def compare_vectors(
    left: DataFrame,
    right: DataFrame,
    planes: Hyperplanes,
    selector: Selector,
    schema: StructType,
    max_distance: float | None = None,
) -> DataFrame:
    """Apply `selector` to comparisons that cover every colliding pair of left and right rows exactly once.

    If the right side's measured size is within the broadcast threshold, the left side is neither shuffled nor
    materialized, unless the buckets are so selective that shuffling by bucket is cheaper than comparing all pairs.

    Pass `max_distance` if `selector` only requests pairs `closer_than` that distance. Selective buckets are then
    matched within grid tiles, provided that replicates fewer rows than one copy per hash table would.
    """
    spark = left.sparkSession
    output_schema = arrow_schema(schema)
    block_rows = _get_rows_per_block(left, planes)
    hashed_right = _hash_rows(right, "right", planes)
    right_count, right_bytes = measure(hashed_right)
    if not right_count:
        return spark.createDataFrame([], schema)

    def compare_batches(
        left_batch: pa.RecordBatch, right_batch: pa.RecordBatch, table: int | None
    ) -> Iterator[pa.RecordBatch]:
        for left_start in range(0, len(left_batch), block_rows):
            left_block = Block.read(
                left_batch.slice(left_start, block_rows), "left", planes
            )
            for right_start in range(0, len(right_batch), block_rows):
                right_block = Block.read(
                    right_batch.slice(right_start, block_rows), "right", planes
                )
                yield from _apply_selector(
                    compare_blocks(left_block, right_block, table),
                    selector,
                    output_schema,
                )

    expected_pruned_rows = right_count * (1 - 0.5**planes.bits) ** planes.tables
    is_selective = planes.tables < 2**planes.bits
    replication_factor = planes.tables if max_distance is None else 1
    if right_bytes <= get_broadcast_threshold(spark) and (
        not is_selective or expected_pruned_rows <= _SHUFFLE_COST * replication_factor
    ):
        broadcast_right = spark.sparkContext.broadcast(
            pa.concat_batches(hashed_right.toArrow().to_batches())
        )

        def compare_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from compare_batches(batch, broadcast_right.value, None)

        return _pack_side(left, "left").mapInArrow(compare_with_broadcast, schema)

    def compare_tile(
        cell: int, left_batch: pa.RecordBatch, right_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return compare_batches(left_batch, right_batch, cell >> _TABLE_SHIFT)

    def compare_grid_tile(
        streamed: Iterator[pa.RecordBatch], buffered: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for left_batch in _rebatch(streamed, block_rows):
            for right_batch in buffered:
                yield from compare_batches(left_batch, right_batch, None)

    def compare_grid_tile_by_bucket(
        streamed: Iterator[pa.RecordBatch], buffered: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered[:] = [pa.concat_batches(buffered)]
        right_block = Block.read(buffered[0], "right", planes)
        for left_batch in _rebatch(streamed, stream_batch_rows):
            left_block = Block.read(left_batch, "left", planes)
            for table in range(planes.tables):
                yield from _apply_selector(
                    compare_buckets(
                        left_block, right_block, table, max_distance, block_rows
                    ),
                    selector,
                    output_schema,
                )

    stream_batch_rows = _estimate_dense_row_capacity(
        left, planes.dimension, _TILE_BLOCKS
    )
    hashed_left = _hash_rows(left, "left", planes)
    combined_df = hashed_left.unionByName(
        hashed_right, allowMissingColumns=True
    ).withColumn("is_left", isnotnull("left"))
    # Size tiles by the shuffled row size, which for sparse vectors is far smaller than the dense size.
    tile_rows = max(
        _TILE_BLOCKS * _get_block_bytes(left) * right_count // right_bytes, 1
    )
    left_count = hashed_left.count()
    parallelism = spark.sparkContext.defaultParallelism
    if not is_selective:
        shape = compute_grid_shape(
            left_count,
            right_count,
            tile_rows * _HELD_BLOCKS // _TILE_BLOCKS,
            parallelism,
        )
        return map_grid(combined_df, shape, compare_grid_tile, schema)
    if max_distance is not None:
        shape = compute_grid_shape(
            left_count,
            right_count,
            _estimate_dense_row_capacity(right, planes.dimension, _HELD_BLOCKS),
            parallelism,
        )
        if left_count * shape[1] + right_count * shape[0] < planes.tables * (
            left_count + right_count
        ):
            return map_grid(combined_df, shape, compare_grid_tile_by_bucket, schema)
    return map_tiles_between(
        _explode_to_cells(combined_df, _bucket_code(right_count)),
        tile_rows,
        compare_tile,
        schema,
    )


def compare_vectors_within(
    rows: DataFrame,
    planes: Hyperplanes,
    selector: Selector,
    schema: StructType,
    combiner: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    max_distance: float = 2,
) -> DataFrame:
    """Run the self-join variant of `compare_vectors`, applying `combiner` to each tile's selected output.

    Each row is shuffled with only its buckets for the first and current hash tables, so its size is independent of
    the number of tables. A pair that collides in the first table, as all duplicates do, is emitted once. Any other
    pair is emitted, in either order, once per table in which it collides. With nested planes, only pairs below
    `max_distance` are passed to `selector`.
    """
    output_schema = arrow_schema(schema)
    block_rows = _get_rows_per_block(rows, planes)
    hashed_df = _hash_rows(rows, "carried", planes)

    def compare_tile(
        cell: int, left_batch: pa.RecordBatch, right_batch: pa.RecordBatch | None
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            None if batch is None else Block.read(batch, "carried", planes)
            for batch in (left_batch, right_batch)
        )
        return combiner(
            _apply_selector(
                compare_blocks(*blocks, min(cell >> _TABLE_SHIFT, 1)),
                selector,
                output_schema,
            )
        )

    def compare_tile_by_bucket(
        cell: int, left_batch: pa.RecordBatch, right_batch: pa.RecordBatch | None
    ) -> Iterator[pa.RecordBatch]:
        inner_planes = planes.inner[cell >> _TABLE_SHIFT]
        blocks = [
            None if batch is None else _rehash_block(batch, inner_planes)
            for batch in (left_batch, right_batch)
        ]
        tables = range(min(cell >> _TABLE_SHIFT, 1), inner_planes.tables)
        comparisons = (
            comparison
            for table in tables
            for comparison in compare_buckets(*blocks, table, max_distance, block_rows)
        )
        return combiner(_apply_selector(comparisons, selector, output_schema))

    first_and_current_buckets = expr(
        f"array(buckets[0], buckets[int(shiftright(cell, {_TABLE_SHIFT}))])"
    )
    exploded_df = _explode_to_cells(
        hashed_df, _bucket_code(hashed_df.count())
    ).withColumn("buckets", first_and_current_buckets)
    if isinstance(planes, NestedHyperplanes):
        rows_per_task = _estimate_dense_row_capacity(
            rows, planes.dimension, _HELD_BLOCKS
        )
        return map_tiles_within(
            exploded_df,
            rows_per_task,
            compare_tile_by_bucket,
            schema,
            2 * planes.tables << planes.bits,
        )
    return map_tiles_within(exploded_df, block_rows, compare_tile, schema)


def build_planes_for_table(
    rows: DataFrame, dimension: int, max_distance: float, recall: float, seed: int
) -> Hyperplanes:
    """Build planes for `rows` so `compare_vectors_within` finds a pair at `max_distance` with probability `recall`."""
    rows_per_task = _estimate_dense_row_capacity(rows, dimension, _HELD_BLOCKS)
    return build_planes_for_tasks(
        dimension, rows.count(), rows_per_task, max_distance, recall, seed
    )


def _rehash_block(rows: pa.RecordBatch, inner_planes: Hyperplanes) -> Block:
    """Read a block and hash it with `inner_planes`, prefixing the first inner bucket with the first coarse bucket."""
    block = Block.read(rows, "carried", inner_planes)
    chunks = np.array_split(block.directions, len(block) // _HASHED_AT_ONCE + 1)
    buckets = np.concatenate(
        [inner_planes.buckets(chunk).T for chunk in chunks], axis=1, dtype=np.int32
    )
    buckets[0] |= block.buckets[:, 0] << inner_planes.bits
    return replace(block, buckets=np.ascontiguousarray(buckets).T)


def _apply_selector(
    comparisons: Iterator[BlockComparison], selector: Selector, output_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batches = (
        to_record_batch(selector(comparison), output_schema)
        for comparison in comparisons
    )
    return (batch for batch in batches if batch.num_rows)


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of size `rows`. The last batch may be smaller."""
    buffered, remaining = [], rows
    for batch in batches:
        while len(batch) >= remaining:
            full_batch = pa.concat_batches([*buffered, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffered, remaining = [], rows
            yield full_batch
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < rows:
        yield pa.concat_batches(buffered)


def _get_block_bytes(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _get_rows_per_block(rows: DataFrame, planes: Hyperplanes) -> int:
    return max(_get_block_bytes(rows) // (8 * planes.dimension), 1)


def _estimate_dense_row_capacity(
    rows: DataFrame, dimension: int, num_blocks: int
) -> int:
    """Estimate how many vectors fit in `num_blocks` blocks once a task has loaded them as dense arrays."""
    data_type = rows.schema["features"].dataType
    element_bytes = (
        4
        if isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
        else 8
    )
    return max(num_blocks * _get_block_bytes(rows) // (element_bytes * dimension), 1)


def _pack_side(rows: DataFrame, side: str) -> DataFrame:
    passthrough = struct(*(name for name in rows.columns if name != "features"))
    return rows.select(
        passthrough.alias(side), vector_values(rows, "features").alias(f"{side}_vector")
    )


def _hash_rows(rows: DataFrame, side: str, planes: Hyperplanes) -> DataFrame:
    """Pack the rows with their hash buckets and a salt for block assignment, checkpointing to keep both stable."""
    vectors = col(f"{side}_vector")
    hashed_df = _pack_side(rows, side).select(
        side,
        pack_vectors(vectors, rows.schema["features"].dataType).alias(f"{side}_vector"),
        planes.buckets_column(vectors).alias("buckets"),
        xxhash64(monotonically_increasing_id()).alias("spread"),
    )
    return checkpoint(hashed_df)


def _explode_to_cells(hashed_df: DataFrame, bucket_code: Column) -> DataFrame:
    exploded_df = hashed_df.select("*", posexplode("buckets").alias("table", "bucket"))
    cell = shiftleft(col("table").cast("bigint"), _TABLE_SHIFT) + bucket_code
    return exploded_df.select(*hashed_df.columns, cell.alias("cell"))


def _bucket_code(rows: int) -> Column:
    """Mask the bucket ID to its low bits so cells are large enough to justify the per-tile overhead."""
    bits = int(math.log2(max(rows / _FEWEST_CELL_ROWS, 1)))
    return col("bucket").bitwiseAND((1 << bits) - 1)
