"""Regex patterns that find candidate PII spans, and feature extraction for those candidates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    exists,
    forall,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    translate,
    when,
)

from tallyweave.llm.spans import find_spans

CONTEXT_CHARS = 32

# Formats that always count as PII once validated. The lookbehinds and possessive quantifiers do not affect what
# matches; they keep matching linear and avoid stack overflows on long runs of letters or digits.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Formats that may be PII: obfuscated email addresses, IPv6 and MAC addresses, long numbers, long tokens that
# contain a digit or are uppercase, and values in key-value assignments.
CANDIDATE_PATTERNS = {
    "contact": r"(?<![\w.+-])[\w.+-]++ ?[\[({](?:at|AT)[\])}] ?[\w-]++(?:(?: ?[\[({](?:dot|DOT)[\])}] ?|\.)[\w-]++)++",
    "device": r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
    "number": r"[(0-9](?<![0-9A-Za-z].)(?:[ ()./,-]{0,2}+[0-9]){6,}+(?![A-Za-z])",
    "key": r"(?<![\w/+-])(?=[\w/+-]{16})(?=[A-Za-z_/+-]*+[0-9]|[A-Z]{20})[\w/+-]++",
    "secret": r"(?<==|[=:][ \"']|[=:] [\"'])[^\s\"'=/][^\s\"']{5,}+",
}

# A text must contain one of these substrings to match. Checking for them is much cheaper than running the regex.
_PREFILTER_SUBSTRINGS = {
    "email": ["@"],
    "contact": ["[", "(", "{"],
    "device": [":"],
    "secret": ["=", ":"],
}

# Value shapes and preceding keywords that make PII more or less likely. Used as features by the tree model.
_SHAPE_PATTERNS = {
    "hexadecimal": r"^[0-9a-fA-F]+$",
    "plain_word": r"^\p{L}+\p{Punct}*$",
    "date": r"(?<!\d)(?:(?:19|20)\d\d[-./]\d\d[-./]\d\d|\d\d[-./]\d\d[-./](?:19|20)\d\d)",
    "years": r"^\(?(?:1[5-9]|20)\d\d(?:\D{1,2}(?:1[5-9]|20)\d\d)++$",
    "amount": r"^(?:\d{1,3}(?:[, .]\d{3})++(?:[.,]\d\d)?|\d++\.\d++)$",
    "dialled": r"^(?:\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){1,4})$",
    "social_security": r"^\d{3}-\d\d-\d{4}$",
    "bank_account": r"^[A-Z]{2}\d\d[A-Z0-9]{11,30}$",
    "vendor_prefix": r"^(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)",
    "clock": r"^\d\d?:\d\d:\d\d$",
    "network": r"^(?=.*\d)\p{XDigit}++(?:(?::\p{XDigit}++){5}|(?::\p{XDigit}++){0,5}+::)",
    "link": r"://",
    "uuid": r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
}
_CUE_PATTERNS = {
    "secret_cue": "password|passwd|pwd|passphrase|secret|token|key|bearer|auth|credentials?",
    "personal_cue": "phone|tel|call|mobile|cell|fax|ssn|passport|card|account|iban|born|birth|address",
    "neutral_cue": "version|commit|checksum|sha\\d*|isbn|order|invoice|total|page|build|time|id",
}


def find_validated_spans(text: Column) -> Column:
    """Return the `STRICT_PATTERNS` matches that pass validation, each with its `kind`."""
    validators: dict[str, Callable[[Column], Column]] = {
        "email": lambda value: lit(True),
        "ip": lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        "card": lambda value: F.length(_extract_digits(value)).between(16, 19)
        & passes_luhn(value),
        "phone": lambda value: F.length(_extract_digits(value)).between(8, 15),
    }

    def find_valid(kind: str) -> Column:
        return F.filter(
            _find_labeled_spans(text, kind, STRICT_PATTERNS[kind], 0),
            lambda span: validators[kind](span["value"]),
        )

    return concat(*map(find_valid, STRICT_PATTERNS))


def find_candidate_spans(text: Column) -> Column:
    """Return all `CANDIDATE_PATTERNS` matches, each with its `kind` and context. Matches may overlap."""
    return concat(
        *(
            _find_labeled_spans(text, kind, pattern, CONTEXT_CHARS)
            for kind, pattern in CANDIDATE_PATTERNS.items()
        )
    )


def describe(span: Column) -> Column:
    """Return the feature vector of a candidate span as an array of doubles."""
    value = span["value"]
    length = F.length(value)
    features = [
        *(span["kind"] == kind for kind in CANDIDATE_PATTERNS),
        length,
        F.length(_extract_digits(value)),
        *(
            regexp_count(value, lit(pattern)) / length
            for pattern in ("[0-9]", "[A-Z]", "[a-z]", r"[^\p{L}0-9]")
        ),
        size(array_distinct(split(value, ""))) / length,
        F.length(_extract_digits(value)).between(13, 19) & passes_luhn(value),
        *(value.rlike(shape) for shape in _SHAPE_PATTERNS.values()),
        *(
            span["before"].rlike(rf"(?i)(?<![a-z])(?:{cues})(?:\W+\w{{1,6}})?\W*$")
            for cues in _CUE_PATTERNS.values()
        ),
        span["before"].rlike(r"=\W*$"),
    ]
    return array(*(feature.cast("double") for feature in features))


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of `value` pass the Luhn checksum. The value must contain at least one digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("long")
        )

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), weight_digit
    )
    return (
        aggregate(
            weighted_digits, lit(0).cast("long"), lambda total, digit: total + digit
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _find_labeled_spans(
    text: Column, kind: str, pattern: str, context_chars: int
) -> Column:
    if kind in _PREFILTER_SUBSTRINGS:
        text = when(
            exists(
                lit(_PREFILTER_SUBSTRINGS[kind]), lambda substr: text.contains(substr)
            ),
            text,
        ).otherwise("")
    return transform(
        find_spans(text, pattern, context_chars),
        lambda span: span.withField("kind", lit(kind)),
    )
