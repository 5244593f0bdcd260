"""Synthetic training examples for unlabeled corpora: fake PII and hard negatives embedded in text from the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    left,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from tallyweave.plans.workspace import checkpoint

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "~": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "*": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "%": "abcdefghijklmnopqrstuvwxyzABCD0123456789../-->=()[]",
}

_SECRET_PREFIXES = [
    "password=",
    "password: ",
    "pwd=",
    'token = "',
    "api_key=",
    "secret: '",
    'passphrase="',
    "auth: ",
]
_NON_SECRET_PREFIXES = [
    "note: ",
    "name=",
    'type = "',
    "said: '",
    "size=",
    'href="',
    "result = ",
]
_PASSWORD_TEMPLATES = ["^?????##!", "??????####", "********", "??#??_##"]
_PATH_TEMPLATES = [
    "???/??????/^?????/????/##",
    "???/??/#/???????/????",
    "????-?????-????#-??????",
    "???/????/" + "~" * 20,
]

# Each entry is (is PII, possible prefixes, value templates).
_EXAMPLE_TEMPLATES = [
    (
        True,
        ["", "mail "],
        [
            "?????? [at] example [dot] org",
            "????.?????(at)example.com",
            "?????## {at} ????.example",
        ],
    ),
    (
        True,
        ["", "address "],
        [
            "2001:db8:~~~~:~~~~:~~~:~~~~:~~~~:~~",
            "fe80::~~~~:~~~:~~~~",
            "~~:~~:~~:~~:~~:~~",
        ],
    ),
    (True, ["", "call ", "tel: "], ["(###) ###-####", "###-###-####", "###.###.####"]),
    (True, ["", "call ", "tel: "], ["0# ## ## ## ##", "0### #######"]),
    (True, ["", "ssn "], ["###-##-####"]),
    (
        True,
        ["phone ", "account ", "passport no. ", "card "],
        ["#########", "##########", "#### ###### #####"],
    ),
    (True, ["born ", "birth: "], ["19##-0#-1#", "1#/0#/19##"]),
    (True, ["", "iban "], ["DE" + "#" * 20, "GB##^^^^" + "#" * 14]),
    (
        True,
        ["", "", "key "],
        ["AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
    ),
    (True, ["Bearer ", "token ", "key "], ["*" * 24, "*" * 40, "~" * 32, "~" * 40]),
    (
        True,
        _SECRET_PREFIXES,
        ["~" * 12, "~" * 20, "~" * 32, "~" * 40, "*" * 16, "*" * 32],
    ),
    (True, _SECRET_PREFIXES, _PASSWORD_TEMPLATES),
    (False, ["", "at ", "time "], ["1#:3#:0#", "#:2#:4#"]),
    (
        False,
        ["", "on ", "date: "],
        ["20##-0#-1#", "1#/0#/20##", "2#.0#.19##", "19##-20##", "(19##, 20##"],
    ),
    (
        False,
        ["", "[", "from "],
        ["#.#.#) (20##-0#-1#", "##, ##, ##, ##", "#####-####", "###.###-####"],
    ),
    (
        False,
        ["", "total ", "$"],
        ["#,###,###", "##,###.##", "### ### ###", "#.########", "##.###.###"],
    ),
    (
        False,
        ["", "order ", "invoice no. ", "isbn "],
        ["#######", "#########", "##########", "978-#-###-#####-#"],
    ),
    (
        False,
        ["", "page ", "version "],
        ["## ## ### # ##", "###-####", "#.##.####", "#### ### ##### ## ####", "#" * 16],
    ),
    (
        False,
        ["", "commit ", "checksum: ", "sha256="],
        ["~" * 20, "~" * 32, "~" * 40, "~" * 64],
    ),
    (False, ["", "id=", "build "], ["~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"]),
    (False, ["", "id=", "build "], ["?????-??????-20##-v#", "????/???#/????_?????"]),
    (False, [""], ["^" * 20, "^" * 23, "^" * 28, "????????????????##"]),
    (
        False,
        _NON_SECRET_PREFIXES,
        ["???????", "^????????,", "????_????", "####px", "??#???"],
    ),
    (
        False,
        _NON_SECRET_PREFIXES,
        [*_PASSWORD_TEMPLATES, "~" * 12, "*" * 12, "#.##.#", "^^^-#.#", "_" * 12],
    ),
    (
        False,
        _NON_SECRET_PREFIXES,
        [
            "^????-^????",
            "????/????????",
            "^????????[???,",
            "?.?????()",
            "????,??????,?????",
        ],
    ),
    (
        False,
        _NON_SECRET_PREFIXES,
        [
            "https://www.example.org/",
            *(f"https://example.{path}" for path in _PATH_TEMPLATES),
        ],
    ),
    (
        False,
        _NON_SECRET_PREFIXES,
        ["%" * length for length in (7, 10, 14, 20, 30, 50, 90)],
    ),
    (False, _NON_SECRET_PREFIXES, ["?????>=#.#.##", "??????==20##.#", "v#.##.#-???"]),
    (
        False,
        ["", "example."],
        [
            *_PATH_TEMPLATES,
            "^^^^_^^^^^_##_^^^^^",
            "????_?????##_????_???",
            "???^????##^?????^???",
        ],
    ),
    (False, ["password: ", "key: "], ["^???????", "????????."]),
]

_MAX_CONTEXTS = 500
_CONTEXT_CHARACTERS = 40


def generate_synthetic_examples(
    docs: DataFrame, num_extra: int = 8000, text_col: str = "text"
) -> DataFrame:
    """Generate short texts labeled with PII `spans`: one per distinct document, plus `num_extra` to pad small corpora.

    Context comes from the start of a document, with non-letters replaced by spaces so that it has no unlabeled PII
    values. If there are no documents, the values have no context. The output is deterministic for the same documents.
    """
    snippet = regexp_replace(
        left(text_col, lit(2 * _CONTEXT_CHARACTERS)), r"\P{L}+", " "
    )
    doc_snippets = checkpoint(
        docs.select(xxhash64(text_col).alias("id"), snippet.alias("words")).distinct()
    )
    contexts = doc_snippets.groupBy(pmod("id", lit(_MAX_CONTEXTS)).alias("slot")).agg(
        F.max("words").alias("words")
    )
    slots = docs.sparkSession.range(num_extra, numPartitions=2).withColumn(
        "slot", _random_index("slot", lit(_MAX_CONTEXTS))
    )
    extra_snippets = slots.join(broadcast(contexts), "slot", "left").select(
        "id", "words"
    )
    templates = array(
        *(
            struct(
                lit(is_pii).alias("personal"),
                lit(prefixes).alias("leads"),
                lit(formats).alias("formats"),
            )
            for is_pii, prefixes, formats in _EXAMPLE_TEMPLATES
        )
    )
    alphabets = map_from_arrays(
        lit(list(_PLACEHOLDER_ALPHABETS)), lit(list(_PLACEHOLDER_ALPHABETS.values()))
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = try_element_at(alphabets, char)
        return coalesce(
            substring(alphabet, _random_index(index, F.length(alphabet)) + 1, 1), char
        )

    words = coalesce("words", lit(""))
    prefix = _random_choice("lead", col("recipe.leads"))
    span = expr(
        "struct(length(before) AS start, length(before) + length(value) AS end)"
    )
    return (
        extra_snippets.union(doc_snippets)
        .withColumn("recipe", _random_choice("recipe", templates))
        .select(
            concat_ws(" ", left(words, lit(_CONTEXT_CHARACTERS)), prefix).alias(
                "before"
            ),
            concat_ws(
                "",
                transform(
                    split(_random_choice("format", col("recipe.formats")), ""),
                    fill_placeholder,
                ),
            ).alias("value"),
            right(words, lit(_CONTEXT_CHARACTERS)).alias("after"),
            "recipe.personal",
        )
        .select(
            concat("before", "value", lit(" "), "after").alias("text"),
            array_repeat(span, col("personal").cast("int")).alias("spans"),
        )
    )


def _random_index(salt: Column | str, num_choices: Column) -> Column:
    return pmod(xxhash64("id", lit(salt)), num_choices).cast("int")


def _random_choice(salt: str, options: Column) -> Column:
    return options[_random_index(salt, size(options))]
