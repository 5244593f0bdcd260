"""Counts and shares that tell prose from junk, as built-in expressions over whole texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweave.llm.spans import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule is the share of one count in another. Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutter_words", "n_words"),
}


def measure(text: Column) -> Column:
    """A struct of the counts that the rules need. A null text has no words, and all its counts are 0."""
    text = coalesce(text, lit(""))

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_stutter_words": size(
                F.filter(words, lambda word, place: word == get(words, place - 1))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: count(words, lines))
    )


def fails_base_rules(counts: Column) -> Column:
    """Whether a text is too short or too repetitive for any cutoff to save it."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def rule_score(counts: Column, rule: str) -> Column:
    """A rule's score, from 0 to 1."""
    part, whole = RULES[rule]
    return counts[part] / greatest(counts[whole], lit(1))


def _repeated_words(words: Column) -> Column:
    """The words that lie in a window found twice or more. Only texts in which two windows hash alike are sorted."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def window_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["text"].isin(
                get(ordered, place - 1)["text"], get(ordered, place + 1)["text"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = transform(
            found,
            lambda start, place: least(
                start - get(found, place - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(
            let(let(sort_array(transform(starts, window_at)), repeated_starts), covered)
        )
    )
