"""Pairwise processing of rows in the same cell, using tiles of bounded size.

Cells, such as hash buckets, can be arbitrarily skewed. An oversized cell is split into blocks, and each pair of
blocks forms a tile, which distributes the cell's work across the cluster without dropping any row pairs.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyweave.plans.joins import LookupTable

# Receives the cell ID and the tile's two blocks. The second is None when a block is paired with itself.
TileFunction = Callable[
    [int, pa.RecordBatch, pa.RecordBatch | None], Iterator[pa.RecordBatch]
]
# Receives a tile's streamed left batches and all of its buffered right batches.
GridFunction = Callable[
    [Iterator[pa.RecordBatch], list[pa.RecordBatch]], Iterator[pa.RecordBatch]
]

# A grid's left blocks can be up to this many times the size of its right blocks, which Spark can still sort in memory.
_STREAMED_BLOCKS = 3


def compute_grid_shape(
    left_count: int, right_count: int, held_rows: int, cores: int
) -> tuple[int, int]:
    """Return the left and right block counts such that a tile buffers at most about `held_rows` right rows.

    Tiles have equal cost, so the counts fill the last wave of tasks on `cores` as far as whole blocks allow. Where the
    limit permits, left and right blocks are similar in size, which minimizes row replication.
    """
    balanced_blocks = min(
        round(math.sqrt(cores * right_count / max(left_count, 1))), cores
    )
    right_blocks = max(math.ceil(right_count / held_rows), balanced_blocks, 1)
    left_blocks = max(math.ceil(left_count / (_STREAMED_BLOCKS * held_rows)), 1)
    return (
        math.ceil(left_blocks * right_blocks / cores) * cores // right_blocks,
        right_blocks,
    )


def map_grid(
    df: DataFrame, shape: tuple[int, int], function: GridFunction, schema: StructType
) -> DataFrame:
    """Apply `function` to tiles that cover every left-right row pair exactly once, with one task per tile.

    `df` must have `is_left` and a uniformly distributed integer `spread`, plus the columns that `function` needs.
    Each task buffers only its right block and streams the left block.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right_batches = []
        for batch in batches:
            right_count = batch["is_left"].false_count
            if right_count:
                right_batches.append(batch.slice(0, right_count))
            if right_batches and right_count < len(batch):
                yield from function(
                    chain([batch.slice(right_count)], batches), right_batches
                )

    left_blocks, right_blocks = shape
    replicated_df = df.selectExpr(
        "*",
        f"pmod(spread, if(is_left, {left_blocks}, {right_blocks})) AS own",
        f"explode(sequence(0, if(is_left, {right_blocks}, {left_blocks}) - 1)) AS other",
    )
    tile_id = expr(
        f"int(if(is_left, own * {right_blocks} + other, other * {right_blocks} + own))"
    )
    tiles_df = replicated_df.withColumn("tile", tile_id).drop("spread", "own", "other")
    sorted_df = tiles_df.repartitionById(
        left_blocks * right_blocks, "tile"
    ).sortWithinPartitions("is_left")
    return sorted_df.mapInArrow(process_tile, schema)


def map_tiles_between(
    members: DataFrame,
    block_rows: int,
    function: TileFunction,
    schema: StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `function` to tiles that cover every left-right row pair in a cell exactly once.

    `members` must have `cell`, `is_left` and a uniformly distributed integer `spread`, plus the columns that `function`
    needs. Tiles are distributed across `tasks` partitions, defaulting to the session's shuffle partitions.
    """
    block_counts_df = members.groupBy("cell").agg(
        expr(f"int(ceil(count_if(is_left) / {block_rows})) AS left_blocks"),
        expr(f"int(ceil(count_if(NOT is_left) / {block_rows})) AS right_blocks"),
    )
    joined_df = LookupTable(
        block_counts_df.where("left_blocks > 1 OR right_blocks > 1"), ["cell"]
    ).join(members, "left")
    replicated_df = joined_df.selectExpr(
        "*",
        "pmod(spread, greatest(if(is_left, left_blocks, right_blocks), 1)) AS own",
        "explode(sequence(0, greatest(if(is_left, right_blocks, left_blocks), 1) - 1)) AS other",
    )
    return _apply_to_tiles(replicated_df, function, schema, tasks, within=False)


def map_tiles_within(
    members: DataFrame,
    block_rows: int,
    function: TileFunction,
    schema: StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `function` to tiles that cover every pair of rows in a cell exactly once.

    `members` must have `cell` and a uniformly distributed integer `spread`, plus the columns that `function` needs.
    Tiles are distributed across `tasks` partitions, defaulting to the session's shuffle partitions.
    """
    block_counts_df = members.groupBy("cell").agg(
        expr(f"int(ceil(count(*) / {block_rows})) AS blocks")
    )
    joined_df = LookupTable(
        block_counts_df.where("blocks > 1"), ["cell"], weight="blocks"
    ).join(members, "left")
    replicated_df = joined_df.selectExpr(
        "*",
        "pmod(spread, coalesce(blocks, 1)) AS own",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
    )
    return _apply_to_tiles(
        replicated_df.withColumn("is_left", expr("own <= other")),
        function,
        schema,
        tasks,
        within=True,
    )


def _apply_to_tiles(
    replicated_df: DataFrame,
    function: TileFunction,
    schema: StructType,
    tasks: int | None,
    within: bool,
) -> DataFrame:
    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell, left_block, right_block = (part.as_py() for part in key)
        if within and left_block == right_block:
            yield from function(cell, pa.concat_batches(list(batches)), None)
            return
        split_batches = (
            (batch.filter(batch["is_left"]), batch.filter(pc.invert(batch["is_left"])))
            for batch in batches
        )
        left, right = map(pa.concat_batches, zip(*split_batches, strict=True))
        if left.num_rows and right.num_rows:
            yield from function(cell, left, right)

    tile_cols = {
        "left_block": expr("if(is_left, own, other)"),
        "right_block": expr("if(is_left, other, own)"),
    }
    tiles_df = replicated_df.withColumns(tile_cols).drop(
        "spread", "own", "other", "blocks", "left_blocks", "right_blocks"
    )
    tiles_df = tiles_df.repartition(tasks, "cell", *tile_cols) if tasks else tiles_df
    return tiles_df.groupBy("cell", *tile_cols).applyInArrow(process_tile, schema)
