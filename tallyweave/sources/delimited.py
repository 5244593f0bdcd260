"""CSV with a header row: typed parsing, malformed record detection and type inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, min_by, posexplode, size, split, when
from pyspark.sql.types import StructField, StructType

from tallyweave.functions.csv import NULL_MARKER, is_record, record_fields
from tallyweave.functions.numbers import (
    is_blank,
    parse_bigint,
    parse_boolean,
    parse_decimal,
)
from tallyweave.plans.joins import LookupTable

_PARSERS = {"bigint": parse_bigint, "double": parse_decimal, "boolean": parse_boolean}
_NULL_VALUES = ("", NULL_MARKER)


def parse_unquoted_records(lines: DataFrame, schema: StructType) -> DataFrame:
    r"""Parse each line into a typed row, splitting on every comma and treating quotes as literal characters.

    Extra fields are ignored. Missing fields, `\N` and values that cannot be cast become null.
    """
    return _cast_fields(
        lines, split("line", ",", len(schema) + 1), schema, [NULL_MARKER]
    )


def parse_quoted_records(
    lines: DataFrame, schema: StructType, nulls: Sequence[str] = _NULL_VALUES
) -> DataFrame:
    """Parse well-formed CSV records whose field count matches the schema into typed rows, dropping other lines.

    Values in `nulls` and values that cannot be cast become null.
    """
    return _cast_fields(
        lines.where(is_record("line", len(schema))),
        record_fields("line"),
        schema,
        nulls,
    )


def find_malformed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines rejected by `parse_quoted_records`, with a `reason` column."""
    reason = (
        when(is_blank("line"), "blank")
        .when(is_record("line"), "field_count")
        .otherwise("quoting")
    )
    return lines.where(~is_record("line", len(schema))).withColumn("reason", reason)


def infer_column_types(
    lines: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Infer each file's schema, returning `column_no`, `column_name`, `n_values` and `inferred_type` per column.

    The type is the first of bigint, double, boolean and string that fits every value of the column. Lines that are
    malformed or differ from the header in field count are ignored. A file without a valid header produces no rows.
    """
    files = lines.groupBy(*file_keys).agg(
        F.min("line_id").alias("header_id"),
        min_by("line", "line_id").alias("header"),
        count("*").alias("length"),
    )
    column_names = when(
        is_record("header") & ~is_blank("header"), record_fields("header")
    )
    headers = LookupTable(
        files.withColumn("header", column_names), file_keys, weight="length"
    )

    records = headers.join(lines.where(is_record("line"))).where(
        "header IS NOT NULL AND line_id > header_id"
    )
    fields = records.select(
        *file_keys, size("header").alias("width"), record_fields("line").alias("fields")
    )
    values = fields.selectExpr(
        *file_keys,
        "posexplode(if(size(fields) = width, fields, NULL)) AS (position, value)",
    )
    inferred_types = (
        values.where(~col("value").isin(*_NULL_VALUES))
        .groupBy(*file_keys, "position")
        .agg(
            count("*").alias("n_values"),
            _infer_narrowest_type("value").alias("inferred_type"),
        )
    )
    columns = headers.table.select(
        *file_keys, posexplode("header").alias("position", "column_name")
    )
    return columns.join(inferred_types, [*file_keys, "position"], "left").selectExpr(
        *file_keys,
        "position + 1 AS column_no",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(inferred_type, 'string') AS inferred_type",
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header using Spark's built-in reader, inferring a single schema across all files."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def create_csv_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    sep: str = ",",
    quote: str = '"',
    header: bool = True,
) -> DataFrame:
    """Create an external catalog table over delimited files; `quote=""` disables quote handling."""
    options = {
        "header": str(header),
        "sep": sep,
        "quote": quote,
        "escape": '"',
        "nullValue": NULL_MARKER,
    }
    return spark.catalog.createTable(name, path, "csv", schema, **options)


def _cast_fields(
    lines: DataFrame, fields: Column, schema: StructType, nulls: Sequence[str]
) -> DataFrame:
    def cast_field(position: int, column: StructField) -> Column:
        field = get("fields", position)
        text = when(~field.isin(*nulls), field)
        parser = _PARSERS.get(column.dataType.simpleString())
        return (parser(text) if parser else text.try_cast(column.dataType)).alias(
            column.name
        )

    typed_columns = [
        cast_field(position, column) for position, column in enumerate(schema)
    ]
    return lines.withColumn("fields", fields).select(
        "file_name", "line_id", *typed_columns
    )


def _infer_narrowest_type(column: str) -> Column:
    row_count = count("*")
    return (
        when(count(parse_bigint(column)) == row_count, "bigint")
        .when(count(parse_decimal(column, padded=False)) == row_count, "double")
        .when(count(parse_boolean(column)) == row_count, "boolean")
        .otherwise("string")
    )
