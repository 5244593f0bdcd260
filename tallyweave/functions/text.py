"""Tokenization, tag parsing and inverse document frequency."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

from tallyweave.functions import ColumnOrName, as_column

# Java matches an enumerated character class with one lookup, about twice as fast as the ranges a-z and 0-9.
NON_ALPHANUMERIC_PATTERN = f"[^{string.ascii_lowercase}{string.digits} ]"
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def tokenize_ascii(
    text: ColumnOrName, strip_pattern: str = NON_ALPHANUMERIC_PATTERN
) -> Column:
    """Lowercase the text, remove matches of `strip_pattern` and split on spaces. Null yields an empty array.

    Matches are not replaced with spaces: `Check-in` becomes `checkin`, and words separated by a line break are merged.
    """
    return array_remove(
        split(regexp_replace(_lower_or_empty(text), strip_pattern, ""), " "), ""
    )


def tokenize_unicode(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of Unicode letters, marks and numbers. Null yields an empty array."""
    return regexp_extract_all(_lower_or_empty(text), lit(UNICODE_WORD_PATTERN), 0)


def split_tags(tags: ColumnOrName, separator: str = ";", trim: bool = False) -> Column:
    """Split a delimited string into non-empty tags, preserving case and duplicates; `trim` strips spaces from each."""
    tag_array = split(tags, re.escape(separator))
    if trim:
        tag_array = transform(tag_array, lambda tag: F.trim(tag))
    return array_remove(tag_array, "")


def smooth_idf(num_docs: ColumnOrName, doc_freq: ColumnOrName) -> Column:
    """Compute ln((num_docs + 1) / (doc_freq + 1)), which is 0 for terms in all documents and finite for unseen ones."""
    return log((as_column(num_docs) + 1) / (as_column(doc_freq) + 1))


def _lower_or_empty(text: ColumnOrName) -> Column:
    return lower(coalesce(text, lit("")))
