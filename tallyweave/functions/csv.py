"""Validation and parsing of single-line CSV records with RFC 4180 quoting.

Spark's CSV reader silently repairs unescaped and unclosed quotes. These expressions detect such malformed lines so
that they can be quarantined during ingestion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from tallyweave.functions import ColumnOrName, as_column

NULL_MARKER = "\\N"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def is_record(line: ColumnOrName, width: int | None = None) -> Column:
    """Check whether the line is a well-formed CSV record, with exactly `width` fields if specified."""
    quantifier = "*" if width is None else f"{{{width - 1}}}"
    return as_column(line).rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){quantifier}+\z")


def record_fields(line: ColumnOrName) -> Column:
    """Split a well-formed CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
