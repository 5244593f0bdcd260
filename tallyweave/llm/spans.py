"""Column expressions for text spans. All run in the JVM, in near-linear time in the text length.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

_WIDE_BYTES = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive scan of a null-free array by stride doubling. Appending one by one would be quadratic."""

    def scan_step(totals: Column, level: Column) -> Column:
        def combine_with_previous(total: Column, index: Column) -> Column:
            previous = get(totals, index - call_function("shiftleft", lit(1), level))
            return coalesce(combine(previous, total), total)

        return transform(totals, combine_with_previous)

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return let(values, scan)


def find_spans(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping regex matches, as spans with the matched `value` and the context `before` it.

    The context has up to `context_chars` characters and stops at the previous match. The pattern must not match an
    empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, index: Column) -> Column:
            return struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                right(gaps[index], lit(context_chars)).alias("before"),
            )

        end_deltas = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(prefix_scan(end_deltas), to_span)

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_spans(values, gaps),
        ),
    )


def with_slices(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices the text by start and end offset without scanning from the beginning."""

    def make_slicer(encoded: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            length = coalesce((end - start) * _WIDE_BYTES, F.length(encoded))
            slice_bytes = substring(
                encoded, (start * _WIDE_BYTES + 1).cast("int"), length.cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return slice_text

    return let(encode(text, "UTF-32"), lambda encoded: body(make_slicer(encoded)))


def max_preceding_ends(
    spans: Column, get_end: Callable[[Column], Column] = operator.itemgetter("end")
) -> Column:
    """Return the maximum end offset preceding each span (0 for the first), followed by the overall maximum."""
    return prefix_scan(
        array_prepend(transform(spans, lambda span: get_end(span)), 0), greatest
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the spans, which must be sorted by start. Overlapping spans share the first one's replacement."""

    def rebuild(slicer: Callable[[Column, Column], Column], max_ends: Column) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            starts_run = span["start"] >= max_ends[index]
            return when(
                starts_run,
                concat(slicer(max_ends[index], span["start"]), replacement(span)),
            )

        return concat_ws(
            "",
            transform(spans, render_span),
            slicer(element_at(max_ends, -1), lit(None).cast("int")),
        )

    rebuilt = with_slices(
        text,
        lambda slicer: let(
            max_preceding_ends(spans), lambda ends: rebuild(slicer, ends)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
