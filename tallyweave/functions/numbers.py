"""Strict parsing of strings into numbers and booleans.

Spark's casts accept `85d`, `NaN` and `yes`. These functions validate the format first and return null on invalid input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, split, when

from tallyweave.functions import ColumnOrName, as_column

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDING = r"[ \t]*+"
_PADDED_DECIMAL = _PADDING + _DECIMAL + _PADDING


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return as_column(text).rlike(rf"\A{_PADDING}\z")


def is_finite(number: ColumnOrName) -> Column:
    """Check whether the number is finite. Returns false for NaN, which Spark orders above infinity; null stays null."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def parse_decimal(text: ColumnOrName, padded: bool = True) -> Column:
    """Parse a finite ASCII decimal such as `-3`, `+.5`, `7.` or `1e2`; `padded` allows surrounding spaces and tabs."""
    number = full_match_or_null(text, _PADDED_DECIMAL if padded else _DECIMAL).try_cast(
        "double"
    )
    # Unlike `when`, `nullif` evaluates its argument only once, which avoids rerunning the regex.
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_decimals(text: ColumnOrName, width: int) -> Column:
    """Parse exactly `width` comma-separated decimals into an array. Values that overflow a double become infinite."""
    line = full_match_or_null(
        text, f"{_PADDED_DECIMAL}(?:,{_PADDED_DECIMAL}){{{width - 1}}}+"
    )
    return split(line, ",").cast("array<double>")


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null on overflow."""
    return full_match_or_null(text, "[+-]?[0-9]+").try_cast("bigint")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse `true` or `false`, ignoring case."""
    return full_match_or_null(text, "(?i)true|false").try_cast("boolean")
