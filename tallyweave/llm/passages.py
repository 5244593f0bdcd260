"""Splitting texts into overlapping passages of hashed words and computing their TF-IDF vectors.

Words are case-insensitive runs of letters and digits. A text is split into blocks of `BLOCK_WORDS` words, and each
pair of adjacent blocks forms a passage. Words are deduplicated per block, so a heavily repeated word cannot dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.texts import (
    CharacterTable,
    chunks,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
DIMENSIONS = 1 << 14
NO_WORD = 0

# A word's 32-bit hash gives its frequency bucket (high 20 bits), its dimension (high 14) and its sign (the 20th).
_BUCKET_SHIFT, _DIMENSION_SHIFT = 12, 18
_NUM_BUCKETS = 1 << (32 - _BUCKET_SHIFT)
_SEPARATOR_CODE = 1
_PADDING_BLOCKS = 2
_PIECE_PASSAGES = 32


class WordBlocks(NamedTuple):
    """Word hashes, one row per block, and each row's text index. Every text is padded with empty rows on both sides."""

    words: np.ndarray
    owners: np.ndarray


class WordHasher:
    """Vectorised word tokeniser and hasher. A hash covers the word's length and its first and last eight characters."""

    def __init__(self) -> None:
        self._characters = CharacterTable(_normalize_char, np.uint8)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all word hashes and each text's offset into it."""
        codes = self._characters(" ".join(["", *texts, " " * 8]))
        in_word = codes != _SEPARATOR_CODE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        windows = np.ndarray(len(codes) - 7, "<u8", codes, strides=1)
        excess_bits = (np.maximum(8 - lengths, 0) * 8).view(np.uint64)
        prefixes = windows[starts] << excess_bits
        suffixes = windows[starts + np.maximum(lengths - 8, 0)] << excess_bits
        hashes = (
            mix64(mix64(prefixes) + suffixes + lengths.view(np.uint64)) >> 32
        ).astype(np.uint32)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return np.maximum(hashes, 1 << _BUCKET_SHIFT), np.searchsorted(
            starts, text_starts
        )

    def blocks(self, texts: list[str]) -> WordBlocks:
        """Split the texts into blocks of word hashes, padding each text's last block with `NO_WORD`."""
        hashes, offsets = self.words(texts)
        counts = np.diff(offsets)
        row_offsets = lengths_to_offsets(-(-counts // BLOCK_WORDS) + _PADDING_BLOCKS)
        words = np.zeros((row_offsets[-1] + _PADDING_BLOCKS, BLOCK_WORDS), np.uint32)
        shifts = (row_offsets[:-1] + _PADDING_BLOCKS) * BLOCK_WORDS - offsets[:-1]
        words.reshape(-1)[np.arange(len(hashes)) + np.repeat(shifts, counts)] = hashes
        return WordBlocks(words, offsets_to_segment_ids(row_offsets))


@dataclass(frozen=True)
class WordWeights:
    """Signed IDF weights for 2^20 word buckets, treating each block as a document, and the total block count."""

    signed_idf: np.ndarray
    blocks: int

    @classmethod
    def learn(cls, texts: DataFrame) -> "WordWeights":
        """Fit IDF weights on the full text of every row. The `text` column must not contain nulls."""
        partial_counts = texts.select("text").mapInArrow(
            _count_buckets, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(_NUM_BUCKETS + 1)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        signed_idf = (1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))).astype(
            np.float32
        )
        signed_idf[1::2] *= -1
        signed_idf[NO_WORD] = 0
        return cls(signed_idf, int(counts[-1]))

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return the signed IDF weight of each word."""
        return self.signed_idf.take(words >> _BUCKET_SHIFT)

    def vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-normalised TF-IDF vector of `words` as sparse (indices, values)."""
        feature_indices, inverse = np.unique(
            get_feature_indices(words), return_inverse=True
        )
        values = np.bincount(inverse, self.of(words))
        return feature_indices.astype(np.int32), (
            values / (np.linalg.norm(values) or 1)
        ).astype(np.float32)

    def passage_norms(self, deduplicated_blocks: np.ndarray) -> np.ndarray:
        """Return the L2 norm of the TF-IDF vector of each pair of adjacent blocks."""
        words = np.sort(np.hstack([deduplicated_blocks[:-1], deduplicated_blocks[1:]]))
        squares = np.square(self.of(words))
        return np.sqrt(
            squares.sum(1)
            + 2 * (squares[:, 1:] * (words[:, 1:] == words[:, :-1])).sum(1)
        )

    def passage_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the unit vectors of all passages in `text` as mini-batches of (feature indices, dense matrix)."""
        hasher = WordHasher()
        for chunk in chunks(batches, "text"):
            blocks = deduplicate_block_words(
                hasher.blocks(chunk["text"].to_pylist()).words
            )
            norms = np.where(blocks[:-1].any(1), self.passage_norms(blocks), np.inf)
            weights = self.of(blocks)
            feature_indices = get_feature_indices(blocks)
            for start in range(0, len(norms), _PIECE_PASSAGES):
                rows = slice(start, start + _PIECE_PASSAGES + 1)
                active_features, columns = np.unique_inverse(feature_indices[rows])
                flat_indices = (
                    columns + len(active_features) * np.arange(len(columns))[:, None]
                )
                dense = np.bincount(
                    flat_indices.ravel(),
                    weights[rows].ravel(),
                    len(columns) * len(active_features),
                )
                dense = dense.astype(np.float32).reshape(-1, len(active_features))
                yield active_features, (dense[:-1] + dense[1:]) / norms[
                    start : start + _PIECE_PASSAGES, None
                ]

    def dimension_norms(self) -> np.ndarray:
        """Return the L2 norm of each column of the TF-IDF matrix of all blocks seen during fitting."""
        idf = np.abs(self.signed_idf)
        counts = np.rint((self.blocks + 1) * np.exp(1 - idf) - 1)
        return np.sqrt((counts * np.square(idf)).reshape(DIMENSIONS, -1).sum(1))


def get_feature_indices(words: np.ndarray) -> np.ndarray:
    """Map each word hash to its index in the feature vector."""
    return words >> _DIMENSION_SHIFT


def deduplicate_block_words(blocks: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicate words with `NO_WORD`."""
    words = np.sort(blocks)
    words[:, 1:] *= words[:, 1:] != words[:, :-1]
    return words


def hash_word_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of `ngram_size` consecutive words along the last axis."""
    factors = mix64(np.arange(1, ngram_size + 1, dtype=np.uint64)) | 1
    return (
        np.lib.stride_tricks.sliding_window_view(
            words.astype(np.uint64), ngram_size, axis=-1
        )
        @ factors
    )


def _normalize_char(character: str) -> int:
    if not character.isalnum():
        return _SEPARATOR_CODE
    code = ord(character.lower()[0])
    return code if code < 128 else 128 + code % 127


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's blocks per word bucket. An extra final bucket holds the total block count."""
    hasher = WordHasher()
    counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
    for chunk in chunks(batches, "text"):
        blocks = hasher.blocks(chunk["text"].to_pylist()).words
        np.add.at(
            counts, deduplicate_block_words(blocks).reshape(-1) >> _BUCKET_SHIFT, 1
        )
        counts[-1] += np.count_nonzero(blocks[:, 0])
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": buckets, "n": counts[buckets]})
