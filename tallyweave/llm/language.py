"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each slot of the filter has one bit per language. The AND of an n-gram's slots is the mask of all languages that
contain it, so one lookup serves every language. Hits are counted per language and corrected for that language's
false positive rate, and the language with the highest score is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    make_valid_utf8,
    shiftrightunsigned,
)

from tallyweave.llm.scratch import passing_tables
from tallyweave.llm.texts import (
    CharacterTable,
    chunks,
    map_texts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    broadcast_by_value,
)
from tallyweave.plans.batches import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# An n-gram's slots are three 21-bit fields of its 64-bit hash. The filter takes 2 MiB per eight languages.
_PROBES = 3
_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS

_COUNTS = "lang string, gram long, n long"
_GAP = ord(" ")
_CHUNK_BYTES = 1 << 18
_HELD_COUNTS = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter language classifier.

    `languages` is ordered most common first. `masks` has one row of bytes per eight languages and one column per slot.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        language_col: str = "lang",
        orders: Sequence[int] = (1, 3, 5),
        min_rate: float = 4e-6,
        min_rate_ratio: float = 0.2,
    ) -> "LanguageFilter":
        """Fit the filter on the full text of all labelled documents. Duplicate rows are counted each time.

        An n-gram is added to a language if its relative frequency there is at least `min_rate`, and at least
        `min_rate_ratio` times its highest relative frequency in any language. The first threshold keeps the filter
        from saturating regardless of corpus size; the second excludes quotations and mislabelled text. Raises
        `ValueError` if there are more than `MAX_LANGUAGES` languages.
        """
        orders = tuple(orders)
        labelled = docs.select(
            col(language_col).cast("string").alias("lang"),
            make_valid_utf8(text_col).alias("text"),
        )
        partial_counts = labelled.dropna().mapInArrow(
            lambda batches: _count_ngrams(batches, orders), _COUNTS
        )
        with passing_tables(docs.sparkSession) as materialize:
            counts = materialize(
                partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
                "grams",
            )
            totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
            ranked = (
                totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
            )
            if len(ranked) > MAX_LANGUAGES:
                raise ValueError(
                    f"column {language_col} has more than {MAX_LANGUAGES} languages"
                )
            indexed = [(*row, bit) for bit, row in enumerate(ranked)]
            bit_lookup = F.broadcast(
                create_small_dataframe(
                    docs.sparkSession, indexed, "lang string, total long, bit long"
                )
            )
            frequent_ngrams = (
                counts.join(bit_lookup, "lang")
                .withColumn("rate", col("n") / col("total"))
                .where(col("rate") >= min_rate)
                .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
                .where(col("rate") >= min_rate_ratio * col("top_rate"))
            )
            return cls(
                tuple(row.lang for row in ranked),
                orders,
                _build_bloom_filter(frequent_ngrams, len(ranked)),
            )

    def identify(
        self,
        docs: DataFrame,
        text_col: str = "text",
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Predict each document's language, returning the `carry` columns, `lang_pred` and `score`.

        `score` is the fraction of the text's n-grams found in the predicted language. Each row is classified
        independently on its full text, regardless of its id. Ties go to the more common language. Null texts and texts
        without letters get `und` and 0, as do all texts if the filter has no languages. Empty input returns no rows,
        and an output column replaces a `carry` column of the same name.
        """
        broadcast = broadcast_by_value(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        return map_texts(
            docs,
            text_col,
            carry,
            schema,
            lambda texts: broadcast.value.decide(texts.to_pylist()),
            _CHUNK_BYTES,
        )

    def decide(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for hashes, text_indices in _hash_ngrams(texts, self.orders, self._letters):
            slots = [
                (hashes >> (probe * _SLOT_BITS)).view(np.int64) & (_SLOTS - 1)
                for probe in range(_PROBES)
            ]
            totals += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1, dtype=np.int32))
            )
            for byte, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    text_indices * 256 + hit_masks, minlength=len(texts) * 256
                )
                hits[:, byte] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        scores = scores.clip(0, 1)
        return np.where(
            totals > 0, np.array(self.languages)[scores.argmax(1)], UNDETERMINED
        ), scores.max(1)

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The Bloom filter's false positive rate for each language."""
        set_bits = [
            np.count_nonzero(self.masks[bit // 8] & (1 << bit % 8))
            for bit in range(len(self.languages))
        ]
        return (np.array(set_bits) / _SLOTS) ** _PROBES

    @cached_property
    def _letters(self) -> CharacterTable:
        return CharacterTable(_normalize_char, np.uint32)


def _normalize_char(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _GAP


def _hash_ngrams(
    texts: list[str], orders: Sequence[int], char_table: CharacterTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hashes and text indices of all n-grams that contain a letter.

    Consecutive non-letter characters are collapsed into a single separator.
    """
    codes = char_table("".join(f" {text} " for text in texts))
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    keep_mask = codes != _GAP
    keep_mask[1:] |= codes[:-1] != _GAP
    keep_mask[offsets[:-1]] = True
    codes = codes[keep_mask]
    text_indices = offsets_to_segment_ids(offsets)[keep_mask]
    rolling_hashes = codes.astype(np.uint64)
    for order in range(1, max(orders) + 1):
        if order > 1:
            rolling_hashes = (
                rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[order - 1 :]
            )
        if order in orders:
            end_text_indices = text_indices[order - 1 :]
            valid = (
                codes != _GAP
                if order == 1
                else text_indices[: len(rolling_hashes)] == end_text_indices
            )
            yield mix64(rolling_hashes[valid]), end_text_indices[valid]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing the buffer as needed to bound memory use."""
    char_table = CharacterTable(_normalize_char, np.uint32)
    buffer = []
    for chunk in chunks(batches, "text"):
        by_language = (
            pa.table(chunk)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, texts in zip(
            by_language["lang"], by_language["text_list"].to_pylist(), strict=True
        ):
            for hashes, _ in _hash_ngrams(texts, orders, char_table):
                hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(hashes)),
                            "gram": hashes,
                            "n": counts,
                        }
                    )
                )
        if sum(map(len, buffer)) > _HELD_COUNTS:
            buffer = [_sum_counts(buffer)]
            if len(buffer[0]) > _HELD_COUNTS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_counts(buffer).to_batches()


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def _build_bloom_filter(ngrams: DataFrame, num_languages: int) -> np.ndarray:
    """Build the Bloom filter on the executors and collect it to the driver as 64-bit words."""
    slots = [
        shiftrightunsigned("gram", probe * _SLOT_BITS).bitwiseAND(_SLOTS - 1)
        for probe in range(_PROBES)
    ]
    words = (
        ngrams.select("bit", explode(array(*slots)).alias("slot"))
        .selectExpr(f"((bit div 8) * {_SLOTS} + slot) * 8 + bit % 8 AS address")
        .groupBy(expr("address div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(address % 64))) AS bits"))
        .toArrow()
    )
    masks = np.zeros((-(-num_languages // 8), _SLOTS), np.uint8)
    masks.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return masks
