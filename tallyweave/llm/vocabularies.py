"""Tokenizer file loading, and a cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweave.llm.texts import unflatten_bytes, flatten_bytes

CACHE_BYTES = 32 << 20
_PART_BYTES = 1 << 20
_ENTRY = pa.schema({"word": pa.large_binary(), "value": pa.large_binary()})


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class WordCache:
    """A cache of the encoded bytes for each word. All calls on an instance must use the same encoding function.

    Entries are stored in small Arrow batches in insertion order. When the cache exceeds `CACHE_BYTES`, the newer half,
    which holds the rarer words, is evicted. The cache is never copied or indexed as a whole, which would take several
    times its size in memory.
    """

    def __init__(self) -> None:
        self._parts: list[pa.RecordBatch] = []

    def replace(
        self,
        content: np.ndarray,
        offsets: np.ndarray,
        word_starts: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its encoding, splitting at text boundaries and at `word_starts`.

        Both the input texts and the result are flattened bytes with offsets.
        """
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[word_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(content, boundaries).dictionary_encode()
        encoded, word_offsets = flatten_bytes(
            self._values_of(words.dictionary, encode).take(words.indices)
        )
        return encoded, word_offsets[np.searchsorted(boundaries, offsets)]

    def _values_of(
        self, distinct_words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        cached = pa.Table.from_batches(self._parts, _ENTRY)
        indices = pc.index_in(cached["word"], distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        new_entries = pa.record_batch(
            [new_words, encode(new_words.cast(pa.large_string()))], schema=_ENTRY
        )
        values = pa.concat_arrays(
            [*cached["value"].filter(indices.is_valid()).chunks, new_entries["value"]]
        )
        self._remember(new_entries)
        return values.take(np.argsort(np.r_[hits, misses]))

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        batches = self._parts
        partial_batches = (
            [batches.pop()] if batches and batches[-1].nbytes < _PART_BYTES else []
        )
        batches.append(pa.concat_batches([*partial_batches, new_entries]))
        while sum(batch.nbytes for batch in batches) > CACHE_BYTES:
            del batches[len(batches) // 2 :]
