"""Token ids from a `tokenizers` file."""

import json
import os
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyweave.llm.texts import unflatten_bytes, flatten_bytes, lengths_to_offsets
from tallyweave.llm.vocabularies import WordCache

ID_BYTES = 4
_WORD_DELIMITERS = "\n !,."
_PLAIN_WORD_PATTERN = r"^ \pL+$"
_WORD_BATCH_SIZE = 128


class Encoder:
    """Gives the ids that the tokenizer gives without added special tokens, truncation or padding.

    A plain byte-level tokenizer never joins a visible character with a space after it, or a letter with punctuation or
    a line break after it. So texts are cut there and each distinct word is encoded once. Others get whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._definition = definition
        self._by_word = _splits_at_delimiters(json.loads(definition))
        self._words = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and their offsets."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        content, offsets = flatten_bytes(texts)
        ids, offsets = self._words.replace(
            content, offsets, _find_word_ends(content), self._encode_words
        )
        return ids.view(np.uint32), offsets // ID_BYTES

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.extend(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes. A call costs more than a word, so plain words go in as one running text."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        content, offsets = flatten_bytes(words.filter(is_plain))
        runs = unflatten_bytes(
            content, np.r_[offsets[:-1:_WORD_BATCH_SIZE], len(content)]
        )
        plain_ids, _ = self._encode_each(runs.cast(pa.large_string()).to_pylist())
        plain_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[plain_ids]), offsets
        )
        other_ids, other_offsets = self._encode_each(
            words.filter(~is_plain).to_pylist()
        )
        ids = np.r_[plain_ids, other_ids]
        offsets = np.r_[plain_offsets[:-1], len(plain_ids) + other_offsets]
        places = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return unflatten_bytes(ids.view(np.uint8), offsets * ID_BYTES).take(places)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The bytes that each id stands for. A byte-level vocabulary spells each as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _find_word_ends(content: np.ndarray) -> np.ndarray:
    places = np.flatnonzero(content[2:] <= ord(max(_WORD_DELIMITERS))) + 2
    current = content[places]
    last = content[places - 1]
    lead = content[places - 2]
    after_letter = ((last | 0x20) >= ord("a")) & ((last | 0x20) <= ord("z"))
    # No white space lies among the visible ASCII characters or from U+00C0 to U+07FF.
    after_visible = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    return places[
        (after_visible & (current == ord(" ")))
        | (after_letter & np.isin(current, list(_WORD_DELIMITERS.encode())))
    ]


def _splits_at_delimiters(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens", [])
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and set(ByteLevel.alphabet()) <= dict(definition["model"]["vocab"]).keys()
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(_WORD_DELIMITERS)
            for token in added
        )
        and not any(token["rstrip"] for token in added)
    )
