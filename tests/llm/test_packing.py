import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweave.llm import queries
from tallyweave.llm.encoding import Encoder
from tallyweave.llm.packing import assemble_sequences, pack_documents
from tallyweave.llm.packing_plan import (
    PackingPattern,
    nonnegative_least_squares,
    plan_patterns,
)
from tallyweave.llm.stages import PACKING_TOKENIZER
from tallyweave.llm.vocabularies import read_vocabulary
from tests.compare import data_folder
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    make_documents_from_texts,
    load_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x85",
    "\xa0",
    " ",
    "it",
    "'s",
    "é",
    "à",
    ".",
    ",",
    "!",
    "12",
    "漢",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    definition = read_vocabulary(request.param)
    return Encoder(definition), Tokenizer.from_buffer(definition)


def get_sequence_lengths(pieces: list, max_length: int) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and piece offsets are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= max_length
    )
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 100, 12).astype(float)
    solution = nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and negative_gradient.max() < 1e-6
        and np.abs(negative_gradient * solution).max() < 1e-6
    )


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    assert plan_patterns({4: 1000, 3: 2000}, 10) == [PackingPattern((4, 3, 3), 1000)]


@settings(max_examples=100, deadline=None)
@given(st.data(), st.sampled_from([1, 10, 300, 2048]))
def test_plan_assigns_every_piece_exactly_once(data, window):
    counts = st.integers(1, 20) | st.integers(1, 10**11)
    histogram = data.draw(st.dictionaries(st.integers(1, window), counts, max_size=60))
    assigned_counts = Counter()
    for lengths, repeats in plan_patterns(histogram, window):
        assert 0 < sum(lengths) <= window and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == histogram


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, definition, encode, any_size
):
    rows = make_edge_case_rows()
    packed_df = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)), definition, 1, window=256
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 7, 256).collect()
    }
    for sequence_id, length in enumerate(get_sequence_lengths(pieces, 256)):
        assert sequences[sequence_id][length:].tolist() == [7] * (256 - length)
    actual = Counter(
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start + i,
            sequences[piece.sequence_id][piece.offset + i],
        )
        for piece in pieces
        for i in range(piece.length)
    )
    encoded = [(doc_id, encode(text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_splits_poorly_fitting_documents_only_to_meet_min_fill(spark, definition):
    docs = make_documents_from_texts(spark, [" a" * 59] * 10)
    assert (
        get_sequence_lengths(
            pack_documents(docs, definition, 1, window=100).collect(), 100
        )
        == [100] * 6
    )
    assert (
        get_sequence_lengths(
            pack_documents(docs, definition, 1, window=100, min_fill=0).collect(), 100
        )
        == [60] * 10
    )


def test_empty_table_returns_no_pieces(spark, definition):
    assert pack_documents(make_documents(spark, []), definition, 1).count() == 0


def test_query_packs_every_token_once_with_little_padding(spark, encode):
    pieces = queries.summarize_packed_pieces(spark, data_folder("sf0.01")).collect()
    assert np.mean(get_sequence_lengths(pieces, 2048)) > 0.99 * 2048
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in load_table_rows("documents"):
        ids = np.array(encode(doc["text"]), "<u4")
        offset = 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            checksum = zlib.crc32(ids[offset : offset + piece.length])
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                offset,
                checksum,
                len(ids),
            )
            offset += piece.length
        assert offset == len(ids)
