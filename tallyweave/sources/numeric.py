"""Parsers for headerless numeric files with one number, summary or feature vector per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    mode,
    raise_error,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
)

from tallyweave.functions.numbers import (
    full_match_or_null,
    parse_decimal,
    parse_decimals,
)
from tallyweave.functions.vectors import is_finite_vector
from tallyweave.operators.ordering import number_rows
from tallyweave.plans.generators import with_column_once

_LINE_ORDER = ["file_name", "line_id"]


def parse_numbers(lines: DataFrame, output_col: str, strict: bool = False) -> DataFrame:
    """Parse each line as a number into `output_col`. Non-numeric lines become null, or raise an error if `strict`."""
    number = parse_decimal("line")
    if strict:
        number = coalesce(
            number,
            raise_error(format_string("%s: '%s' is not a number", "file_name", "line")),
        )
    return with_column_once(lines, output_col, number)


def parse_summaries(lines: DataFrame, require_variance: bool = False) -> DataFrame:
    """Parse lines of the form `count mean [variance]` into the columns `n`, `mean` and `variance`.

    A line is dropped unless its count is positive with at most 12 digits and its variance, if any, is non-negative.
    """
    tokenized = with_column_once(
        lines, "fields", regexp_extract_all("line", lit(r"[^ \t]+"), 0)
    )
    summary = struct(
        full_match_or_null(get("fields", 0), "[0-9]{1,12}").cast("bigint").alias("n"),
        parse_decimal(get("fields", 1)).alias("mean"),
        parse_decimal(get("fields", 2)).alias("variance"),
    )
    parsed = with_column_once(tokenized, "summary", summary).select("*", "summary.*")
    has_valid_variance = expr("size(fields) = 3 AND variance >= 0")
    is_well_formed = (
        has_valid_variance
        if require_variance
        else has_valid_variance | expr("size(fields) = 2")
    )
    return (
        parsed.where("n > 0 AND mean IS NOT NULL")
        .where(is_well_formed)
        .drop("line", "fields", "summary")
    )


def parse_matrix(lines: DataFrame, width: int) -> DataFrame:
    """Parse lines of `width` finite numbers into `features`, preserving invalid lines in `bad_line`.

    `row_no` is a 0-based index across all files, ordered by file name and line position.
    """
    parsed = number_rows(lines, _LINE_ORDER).withColumn(
        "features", parse_decimals("line", width)
    )
    valid = is_finite_vector("features", width)
    return parsed.select(
        "row_no",
        when(valid, col("features")).alias("features"),
        when(~valid, col("line")).alias("bad_line"),
    )


def infer_width(lines: DataFrame) -> int:
    """Return the most common number of comma-separated fields, or 1 for empty input."""
    return (
        lines.agg(mode(regexp_count("line", lit(",")) + 1, deterministic=True)).first()[
            0
        ]
        or 1
    )


def pair_by_position(
    feature_lines: DataFrame, target_lines: DataFrame, width: int
) -> DataFrame:
    """Full outer join feature and target lines on row number, returning `row_no`, `features` and `label`.

    A malformed line keeps its row number and parses to null, with its raw text in `bad_feature_line` or
    `bad_target_line`. Past the end of the shorter input, both of that input's columns are null.
    """
    features = parse_matrix(feature_lines, width).withColumnRenamed(
        "bad_line", "bad_feature_line"
    )
    targets = parse_numbers(number_rows(target_lines, _LINE_ORDER), "label")
    labels = targets.selectExpr(
        "row_no", "label", "if(label IS NULL, line, NULL) AS bad_target_line"
    )
    return features.join(labels, "row_no", "full")
