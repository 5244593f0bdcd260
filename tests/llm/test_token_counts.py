import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit
from sentencepiece import SentencePieceProcessor

from tallyweave.llm import queries, vocabularies
from tallyweave.llm.token_counts import (
    PrefixTokenCounter,
    count_prefixes,
    longest_prefix_length,
    tokens_in,
)
from tallyweave.llm.vocabularies import read_vocabulary
from tests.compare import assert_same_rows, data_folder
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    make_documents_from_texts,
    generate_text,
    load_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\t",
    "\r",
    *"▁ the tion al é 漢 😀 <s> </s> <0x41> -- = 1".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def counter(model):
    return PrefixTokenCounter(model)


def count_prefix_tokens(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_prefix_counts_match_encoding_each_prefix(library, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        count_prefix_tokens(library, text) for text in texts
    ]


def test_full_cache_does_not_affect_counts(library, model, monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHE_BYTES", 1000)
    counter = PrefixTokenCounter(model)
    for text in (generate_text(seed, 60) for seed in range(3)):
        assert counter.count(pa.array([text])).to_pylist() == [
            count_prefix_tokens(library, text)
        ]


def test_stored_counts_support_prefix_and_token_budget_lookups(spark, library, model):
    text = "An internationalization of unconstitutional 😀 misunderstandings"
    counts = count_prefix_tokens(library, text)
    assert counts != sorted(counts)
    prefix_tokens = col("prefix_tokens")
    limit = col("limit")
    limits_df = count_prefixes(
        make_documents_from_texts(spark, [text]), model
    ).withColumn("limit", explode(lit(list(range(-1, 70)))))
    expected = [
        (
            size,
            counts[: max(size, 0) + 1][-1],
            max((end for end, n in enumerate(counts) if n <= size), default=None),
        )
        for size in range(-1, 70)
    ]
    assert_same_rows(
        limits_df.select(
            limit,
            tokens_in(prefix_tokens, limit),
            longest_prefix_length(prefix_tokens, limit),
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_counts_tokens_for_every_row(spark, library, model, rows):
    counts_df = count_prefixes(
        with_conflicting_columns(make_documents(spark, rows)),
        model,
        carry=["doc_id", "prefix_tokens"],
    )
    expected = [(doc_id, len(library.encode(text or ""))) for doc_id, text, _ in rows]
    assert_same_rows(
        counts_df.select("doc_id", tokens_in(col("prefix_tokens"))), expected
    )


def test_query_matches_sentencepiece(spark, library):
    texts = {doc["doc_id"]: doc["text"] for doc in load_table_rows("documents")}
    counts = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.count_document_tokens(spark, data_folder("sf0.01")),
        [(*row, row[2] > 4096) for row in counts],
    )
