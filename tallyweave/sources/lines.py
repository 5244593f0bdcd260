"""Read text files into a DataFrame of lines with `file_name`, `line_id` and `line` columns.

Within a file, `line_id` is unique and monotonically increasing, but not consecutive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)

from tallyweave.operators.ordering import number_rows
from tallyweave.operators.ranking import top_k_per_group
from tallyweave.plans.joins import LookupTable
from tallyweave.sources.tables import is_parquet

_MIN_SPLIT_BITS = 16
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, or, if the path ends in `.parquet`, an archive that already has one row per line.

    An archive of a single file may provide each line's byte offset, `line_pos`, instead of `file_name` and `line_id`.
    """
    if not is_parquet(path):
        return spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            _line_id().alias("line_id"),
            col("value").alias("line"),
        )
    archive = spark.read.parquet(path)
    if "line_pos" in archive.columns:
        return archive.withColumnRenamed("line_pos", "line_id").withColumn(
            "file_name", lit("")
        )
    return archive


def get_line_order_columns(path: str) -> list[str]:
    """Return the global sort columns: `line_id` for a Parquet archive, or `file_name` and `line_id` for text files."""
    return ["line_id"] if is_parquet(path) else ["file_name", "line_id"]


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`, the 1-based line number within each file."""
    return number_rows(lines, ["line_id"], by=["file_name"], name="line_no", start=1)


def head_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return the first `count` lines of each file as `file_name`, `line_no` and `line`."""
    first_lines = top_k_per_group(
        lines, ["file_name"], ["line_id"], count, name="line_no"
    )
    return first_lines.selectExpr("file_name", "bigint(line_no) AS line_no", "line")


def tail_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return the last `count` lines of each file, numbered from its line count to avoid shuffling the other lines."""
    last_lines = top_k_per_group(lines, ["file_name"], [desc("line_id")], count)
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("length"))
    return last_lines.join(line_counts, "file_name").selectExpr(
        "file_name", "length - place + 1 AS line_no", "line"
    )


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), F.count("*").alias("length")
    )
    joined = LookupTable(headers, ["file_name"], weight="length").join(lines)
    return joined.where("line_id > header_id").select(*lines.columns)


def _line_id() -> Column:
    """Build a line ID without a shuffle: split offset in the high bits, row index in the partition in the low bits."""
    split_offset = col("_metadata.file_block_start")
    split_id = when(
        split_offset.between(1, (1 << _MIN_SPLIT_BITS) - 1),
        raise_error("ordering lines needs file splits of at least 64 KiB"),
    ).otherwise(shiftright(split_offset, _MIN_SPLIT_BITS))
    return split_id * (1 << _ROW_BITS) + monotonically_increasing_id().bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
