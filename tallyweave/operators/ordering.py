"""Row numbering and ordered splits that avoid sorting a whole table or group in a single task.

Rows are ordered by a unique integer key. Keys that differ only in their lowest 16 bits form a block, and blocks
that differ only in their next 24 bits form a region. A row's number is its position in its block, plus the row counts
of earlier blocks in its region and of earlier regions. Regardless of key skew, a window partition therefore holds
at most 65,536 rows, or a bounded number of counts.
"""

import math
import operator
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
)

from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import checkpoint

_BLOCK_BITS = 16
_REGION_BITS = 24


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "row_no",
    start: int = 0,
) -> DataFrame:
    """Number the rows of each `by` group consecutively from `start`.

    The last column of `order_by` must be an integer that is unique among rows tied on the preceding columns.
    Rows with a null in `order_by` or `by` are dropped.
    """
    *leading_cols, key = order_by
    block_keys = ["_block", *by, *leading_cols]
    with_blocks = _with_block(df, key, *by, *leading_cols)
    numbered = with_blocks.withColumn(
        name, F.row_number().over(Window.partitionBy(*block_keys).orderBy(key))
    )
    offsets = _block_offsets(with_blocks, by, leading_cols)
    row_number = col("_before") + col(name) + (start - 1)
    # The window has already partitioned and sorted the rows by block, so this join only shuffles the offsets.
    return numbered.join(offsets.hint("merge"), block_keys).select(
        *df.columns, row_number.alias(name)
    )


def ordered_split(df: DataFrame, key: str, train_fraction: float = 0.8) -> DataFrame:
    """Add `split`: `train` for the first floor(n * `train_fraction`) rows by `key`, and `test` for the rest."""
    bucket = _bucket_by_position(
        df, key, lambda total: [train_size(total, train_fraction)]
    )
    return df.withColumn("split", when(bucket == 0, "train").otherwise("test"))


def ordered_folds(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add `fold`: with n rows ordered by `key`, row i (zero-based) belongs to fold floor(`n_folds` * i / n)."""
    bucket = _bucket_by_position(
        df,
        key,
        lambda n: [math.ceil(Fraction(n * i, n_folds)) for i in range(1, n_folds)],
    )
    return df.withColumn("fold", bucket)


def train_size(total: int, train_fraction: float) -> int:
    """Return floor(total * train_fraction), treating the fraction as an exact decimal."""
    return math.floor(total * Fraction(str(train_fraction)))


def _bucket_by_position(
    df: DataFrame, key: str, get_boundaries: Callable[[int], list[int]]
) -> Column:
    """Return each row's bucket index. `get_boundaries` maps the row count to the start positions of buckets 1 and up.

    Only the keys at those positions are looked up, in the few blocks that contain them. The rows are not shuffled.
    """
    keys = _with_block(df.select(key), key)
    offsets = checkpoint(_block_offsets(keys, (), ()))
    total = offsets.agg(F.sum("_rows")).first()[0] or 0
    positions = [position for position in get_boundaries(total) if position < total]
    if not positions:
        return lit(0)

    has_boundary = exists(
        lit(positions),
        lambda pos: pos.between(col("_before"), expr("_before + _rows - 1")),
    )
    blocks = offsets.where(has_boundary).select("_block", "_before").collect()
    key_ranges = (
        col(key).between(block << _BLOCK_BITS, ((block + 1) << _BLOCK_BITS) - 1)
        for block, _ in blocks
    )
    boundary_offsets = create_small_dataframe(
        df.sparkSession, blocks, "_block bigint, _before bigint"
    )
    candidates = keys.where(reduce(operator.or_, key_ranges)).join(
        broadcast(boundary_offsets), "_block"
    )
    position = (
        col("_before")
        + F.row_number().over(Window.partitionBy("_block").orderBy(key))
        - 1
    )
    boundary_keys = dict(
        candidates.select(position.alias("_at"), key)
        .where(col("_at").isin(positions))
        .collect()
    )
    return sum(
        (col(key) >= boundary_keys[position]).cast("int") for position in positions
    )


def _with_block(df: DataFrame, key: str, *required_cols: str) -> DataFrame:
    # Filtering nulls here keeps Spark from adding a different filter to each branch, so the branches share one scan.
    non_null_df = df.where(reduce(operator.and_, map(isnotnull, (key, *required_cols))))
    return non_null_df.withColumn(
        "_block", coalesce(shiftright(key, _BLOCK_BITS), lit(0))
    )


def _block_offsets(
    df: DataFrame, by: Sequence[str], leading_cols: Sequence[str]
) -> DataFrame:
    """Compute each block's row count (`_rows`) and the number of rows in its group's earlier blocks (`_before`)."""
    region_keys = [*by, *leading_cols, "_region"]
    block_counts = (
        df.groupBy("_block", *by, *leading_cols)
        .agg(count("*").alias("_rows"))
        .withColumn("_region", shiftright("_block", _REGION_BITS))
    )
    region_offsets = (
        block_counts.groupBy(*region_keys)
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *region_keys,
            _rows_before(by, [*leading_cols, "_region"]).alias("_before_region")
        )
    )
    within_region = block_counts.withColumn(
        "_before", _rows_before(region_keys, ["_block"])
    )
    return within_region.join(region_offsets.hint("merge"), region_keys).select(
        *by,
        *leading_cols,
        "_block",
        "_rows",
        expr("_before + _before_region AS _before")
    )


def _rows_before(by: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.sum("_rows").over(Window.partitionBy(*by).orderBy(*order_by)) - col(
        "_rows"
    )
