"""Exact token counts for every prefix of a text, by dynamic programming over a SentencePiece BPE vocabulary.

A token sequence is the encoding of its text if and only if every adjacent token pair is the encoding of its own text.
The encoding of a prefix is therefore that of a shorter prefix plus the one compatible token, and a single
left-to-right pass finds the count at every character. Truncating a text can increase its token count, so the counts
are not monotonic and cannot be derived from the encoding of the full text.
"""

import operator
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    get,
    greatest,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)
from sentencepiece import SentencePieceProcessor

from tallyweave.llm.texts import flatten_bytes, map_texts, broadcast_by_value
from tallyweave.llm.vocabularies import WordCache

_SPACE_MARK = "▁"
_UNMERGED = "\U0010fffd"  # A private-use character that does not appear in any token.
_CACHED_PAIRS = 1 << 17
_CHUNK_BYTES = 2 << 20


def count_prefixes(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns and `prefix_tokens`, where entry i is the token count of the first i code points.

    `model` is a SentencePiece BPE model with byte fallback and no normalization. BOS and EOS tokens are not counted,
    and strings such as `</s>` are treated as ordinary text. Each row is processed independently of its id; a null or
    empty text gives `[0]`. A text is never split and needs about 30 bytes of memory per character. Empty input gives
    empty output, and the result column replaces a `carry` column of the same name.
    """
    PrefixTokenCounter(model).check_model()
    counter_bc = broadcast_by_value(docs.sparkSession, PrefixTokenCounter(model))
    return map_texts(
        docs,
        text_col,
        carry,
        "prefix_tokens array<int>",
        lambda texts: [counter_bc.value.count(texts)],
        _CHUNK_BYTES,
    )


def tokens_in(prefix_tokens: Column, num_chars: Column | int | None = None) -> Column:
    """Return the token count of the first `num_chars` code points, or of the full text by default."""
    last = size(prefix_tokens) - 1
    position = (
        last
        if num_chars is None
        else greatest(lit(0), least(lit(num_chars), last)).cast("int")
    )
    return get(prefix_tokens, position).cast("long")


def longest_prefix_length(prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the length in code points of the longest prefix within `max_tokens`, or null if the limit is negative."""
    from_end = array_position(
        transform(reverse(prefix_tokens), lambda count: count <= max_tokens), True
    )
    return size(prefix_tokens) - nullif(from_end, lit(0))


class PrefixTokenCounter:
    """Computes prefix token counts once per distinct word, splitting words at boundaries that no token can span."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._words = WordCache()

    def check_model(self) -> None:
        """Raise `ValueError` if per-word counting would give incorrect results for this model."""
        probe = f"a  ﬁ\tＡ\n{_UNMERGED} "
        processor = SentencePieceProcessor(model_proto=self._model)
        ids = processor.encode(probe)
        if processor.decode(ids) != probe or ids != self._encode(f" {probe}"):
            raise ValueError(
                "the model must keep text as it is, fall back to bytes and put a space before a text"
            )

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every prefix of each text."""
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        content, offsets = flatten_bytes(prefixed_texts)
        byte_pairs = np.ndarray(len(content) - 1, ">u2", content, strides=1)
        word_starts = np.flatnonzero(self._parts.take(byte_pairs)) + 1
        deltas, offsets = self._words.replace(
            content, offsets, word_starts, self._all_steps
        )
        counts = np.cumsum(deltas.view(np.int8), dtype=np.int32)
        counts -= np.repeat(
            np.r_[np.int32(0), counts[offsets[1:-1] - 1]], np.diff(offsets)
        )
        counts[offsets[:-1]] = 0  # The prepended space represents the empty prefix.
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _steps(self, word: str) -> bytes:
        """Return the token count delta for each character of the word, as signed bytes."""
        vocab, can_follow = self._tokens, self._follows
        # A prefix's last token is its final character, unless a longer token is compatible with the preceding token.
        last_tokens, resolved_end = ["", *word], -1
        for end, token in self._long_tokens.iter(word):
            if end > resolved_end and can_follow(
                last_tokens[end + 1 - len(token)], token
            ):
                last_tokens[end + 1], resolved_end = token, end
        counts = [0]
        for token in last_tokens[1:]:
            counts.append(
                counts[-len(token)] + (1 if token in vocab else len(token.encode()))
            )
        return array("b", map(operator.sub, counts[1:], counts)).tobytes()

    def _all_steps(self, words: pa.Array) -> pa.Array:
        return pa.array(map(self._steps, words.to_pylist()), pa.large_binary())

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        """A function that encodes a string as a mid-text fragment, without SentencePiece's dummy prefix space."""
        encode = SentencePieceProcessor(model_proto=self._model).encode
        num_sentinel_tokens = len(encode(_UNMERGED))
        return lambda fragment: encode(_UNMERGED + fragment)[num_sentinel_tokens:]

    @cached_property
    def _tokens(self) -> dict[str, int]:
        processor = SentencePieceProcessor(model_proto=self._model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        return {
            piece.replace(_SPACE_MARK, " "): token_id
            for token_id, piece in enumerate(pieces)
        }

    @cached_property
    def _long_tokens(self) -> Automaton:
        """An Aho-Corasick automaton that finds all multi-character tokens in a word, ordered by end position."""
        automaton = Automaton()
        for token in self._tokens:
            if len(token) > 1:
                automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _parts(self) -> np.ndarray:
        """A word boundary mask over byte pairs: true if a character starts between them and no token has the pair."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for first, second in {
            pair for token in self._tokens for pair in pairwise(token.encode())
        }:
            is_boundary[first, second] = False
        return is_boundary.reshape(-1)

    @cached_property
    def _follows(self) -> Callable[[str, str], bool]:
        encode, vocab = self._encode, self._tokens

        @lru_cache(_CACHED_PAIRS)
        def can_follow(previous: str, token: str) -> bool:
            return encode(previous + token) == [*encode(previous), vocab[token]]

        return can_follow
