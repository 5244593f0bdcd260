"""Detect benchmark items in a corpus, including edited or paraphrased copies, using latent semantic retrieval.

1. Compute word weights over the whole corpus.
2. Build a latent space with a distributed randomized SVD of TF-IDF passage vectors, giving the benchmark and the
   corpus equal total weight. The corpus passages are summarized by a single-pass sketch.
3. Project every document passage into that space. Candidates are those with high cosine similarity to a benchmark
   passage, plus those sharing a 13-gram with one, which cosine alone can miss. The candidate count is not capped.
4. Confirm a candidate if its context shares with the benchmark passage a long common subsequence, a shorter one plus
   the item's answer, or a 13-gram.

The corpus is never shuffled. The benchmark is split into blocks of bounded size, each with its own latent space.
Each corpus scan searches several blocks, and only those blocks are broadcast during the scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyweave.llm.alignment import (
    select_best_windows,
    compute_lcs_lengths,
    flag_matched_words,
    build_match_masks,
    has_exact_match,
    has_common_ngram,
)
from tallyweave.llm.passages import (
    DIMENSIONS,
    NO_WORD,
    PASSAGE_WORDS,
    WordBlocks,
    WordHasher,
    WordWeights,
    get_feature_indices,
    deduplicate_block_words,
    hash_word_ngrams,
)
from tallyweave.llm.randomized_svd import compute_truncated_svd, compute_nystrom_sketch
from tallyweave.llm.texts import (
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    broadcast_by_value,
)
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import checkpoint

_VECTOR_SCHEMA = "indices array<int>, values array<float>"
_MATCH_METRICS_SCHEMA = "overlap double, answer_found boolean, cosine double"
_TRAILING_WORDS = 4
# A shared n-gram of this many words is a leak, regardless of its position in the item.
_QUOTE_WORDS = 13
_BLOCK_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. Fractions are relative to a benchmark passage: an item or up to 32 words of it."""

    rank: int = 128
    corpus_rank: int = 64  # Rank of the sketch that summarizes all corpus passages.
    min_cosine: float = (
        0.35  # For a 32-word passage. Scaled down for shorter ones, which fill less of a window.
    )
    min_overlap: float = (
        0.6  # Fraction of words in the longest common subsequence (LCS).
    )
    min_overlap_with_answer: float = 0.4
    min_weight: float = (
        0.45  # Fraction of total word weight that must match, so common words alone are not enough.
    )
    max_stretch: float = 1.5  # Maximum ratio of paraphrase length to passage length.
    min_words: int = 8  # Minimum LCS length. Shorter items require an exact match.
    block_bytes: int = (
        1 << 20
    )  # Approximate size of a benchmark block, whose items share a latent space.
    blocks_per_scan: int = 8  # Each block uses about 15 MB per Python worker.

    def find(
        self,
        docs_df: DataFrame,
        benchmark_df: DataFrame,
        answer: str | None = None,
        text_col: str = "text",
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return one row per document and leaked item: `carry`, `item_id`, `overlap`, `answer_found` and `cosine`.

        `benchmark_df` must have `item_id` and `text`. Without an `answer` column, an item's last four words are its
        answer, as in completion tasks. Metrics come from the best match. Quotes of 13 or more words are always found.

        Each row is searched independently and in full, regardless of its id. Null texts and texts without words never
        match, and items are deduplicated. The result is empty if either input is empty. Other columns are ignored.
        """
        texts_df = docs_df.select(_valid(text_col).alias("text")).dropna()
        weights = WordWeights.learn(texts_df)
        sketch_df = checkpoint(self._summary(texts_df, weights))
        leak_schema = StructType(
            [benchmark_df.schema["item_id"], *StructType.fromDDL(_MATCH_METRICS_SCHEMA)]
        )
        carry_cols = [name for name in carry if name not in leak_schema.names]
        result_ddl = f"_leaks array<{leak_schema.simpleString()}>"

        def scan_corpus(blocks: list[list[tuple]]) -> DataFrame:
            scanner_bc = broadcast_by_value(
                docs_df.sparkSession,
                LeakScanner(
                    [self._index(items, weights, sketch_df) for items in blocks]
                ),
            )
            scanned_df = map_texts(
                docs_df,
                text_col,
                carry_cols,
                result_ddl,
                lambda batch: [scanner_bc.value.leaks(batch.to_pylist())],
            )
            leaks_df = checkpoint(scanned_df.select(*carry_cols, inline("_leaks")))
            scanner_bc.destroy()
            return leaks_df

        return reduce(
            DataFrame.union, map(scan_corpus, self._scans(benchmark_df, answer))
        )

    def _scans(
        self, benchmark_df: DataFrame, answer: str | None
    ) -> Iterator[list[list[tuple]]]:
        """Yield the benchmark blocks for each corpus scan, each block a list of (id, text, answer) tuples."""
        answer_expr = (
            coalesce(_valid(answer), lit("")) if answer else lit(None).cast("string")
        )
        items_df = benchmark_df.select(
            "item_id", _valid("text").alias("text"), answer_expr.alias("answer")
        )
        items_df = checkpoint(items_df.dropna(subset="text").distinct())
        total_bytes = (
            items_df.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[
                0
            ]
            or 1
        )
        num_blocks = -(-total_bytes // self.block_bytes)
        bucketed_df = items_df.withColumn(
            "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
        )
        for start in range(0, num_blocks, self.blocks_per_scan):
            items_by_block = {
                block_id: []
                for block_id in range(
                    start, min(start + self.blocks_per_scan, num_blocks)
                )
            }
            for *item, block_id in bucketed_df.where(
                F.col("block").isin(list(items_by_block))
            ).collect():
                items_by_block[block_id].append(tuple(item))
            yield [sorted(rows, key=str) for rows in items_by_block.values()]

    def _summary(self, texts_df: DataFrame, weights: WordWeights) -> DataFrame:
        """Compute a low-rank sketch with the leading singular vectors and values of the corpus passage matrix."""
        sketch = compute_nystrom_sketch(
            texts_df,
            weights.passage_pieces,
            weights.dimension_norms(),
            self.corpus_rank,
        )
        vectors = [
            (np.flatnonzero(row).astype(np.int32), row[row != 0]) for row in sketch
        ]
        return create_small_dataframe(
            texts_df.sparkSession, vectors, _VECTOR_SCHEMA
        ).coalesce(1)

    def _index(
        self, items: list[tuple], weights: WordWeights, sketch_df: DataFrame
    ) -> "LatentIndex":
        passages = BenchmarkPassages.cut(items)
        vectors = [
            weights.vector(words) for words in deduplicate_block_words(passages.words)
        ]
        scale = lit(len(vectors) / max(weights.blocks, 1)) ** 0.5
        scaled_df = sketch_df.withColumn(
            "values", transform("values", lambda value: (value * scale).cast("float"))
        )
        matrix_df = scaled_df.union(
            create_small_dataframe(
                sketch_df.sparkSession, vectors, _VECTOR_SCHEMA
            ).coalesce(1)
        )
        _, basis = compute_truncated_svd(matrix_df, DIMENSIONS, self.rank)
        return LatentIndex(self, weights, passages, basis)


@dataclass(frozen=True)
class BenchmarkPassages:
    """The item id, words and item answer of each passage. Words and answers are padded with `NO_WORD`."""

    item_ids: list
    words: np.ndarray
    answers: np.ndarray

    @classmethod
    def cut(cls, items: list[tuple]) -> "BenchmarkPassages":
        """Split each (id, text, answer) into overlapping passages. Answers are truncated to 32 words."""
        hasher = WordHasher()
        item_ids = []
        passages = []
        answers = []
        for item_id, text, answer in items:
            words = hasher.words([text])[0]
            answer_words = (
                words[-_TRAILING_WORDS:]
                if answer is None
                else hasher.words([answer])[0][:PASSAGE_WORDS]
            )
            for chunk in _split_with_overlap(words) if len(words) else []:
                item_ids.append(item_id)
                passages.append(np.pad(chunk, (0, PASSAGE_WORDS - len(chunk))))
                answers.append(
                    np.pad(answer_words, (0, PASSAGE_WORDS - len(answer_words)))
                )
        return cls(
            item_ids,
            *(
                np.array(rows, np.uint32).reshape(-1, PASSAGE_WORDS)
                for rows in (passages, answers)
            ),
        )


@dataclass(frozen=True)
class LatentIndex:
    """A latent-space index of one benchmark block, used to search the texts in a task."""

    settings: LeakSearchConfig
    weights: WordWeights
    passages: BenchmarkPassages
    basis: np.ndarray

    def matches(self, word_blocks: WordBlocks) -> Iterator[tuple]:
        """Yield (text index, item id, metrics) for each confirmed match."""
        blocks, text_idx = word_blocks
        candidates = self.candidates(blocks)
        for start in range(0, len(candidates[0]), _CANDIDATE_BATCH_SIZE):
            block_idx, passage_idx, cosines = (
                values[start : start + _CANDIDATE_BATCH_SIZE] for values in candidates
            )
            is_leak, overlaps, has_answer = self.confirm(blocks, block_idx, passage_idx)
            for i in np.flatnonzero(is_leak):
                metrics = float(overlaps[i]), bool(has_answer[i]), float(cosines[i])
                yield text_idx[block_idx[i]], self.passages.item_ids[
                    passage_idx[i]
                ], metrics

    def candidates(self, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start block, benchmark passage and estimated cosine of each similarity or n-gram candidate."""
        words = deduplicate_block_words(blocks)
        norms = np.where(
            blocks[:-1, 0] == NO_WORD, np.inf, self.weights.passage_norms(words)
        )
        weights = self.weights.of(words)[:, None, :]
        feature_idx = get_feature_indices(words)
        results, num_passages = [], len(self._lengths)
        for start in range(0, len(norms), _BLOCK_BATCH_SIZE):
            batch = slice(start, start + _BLOCK_BATCH_SIZE + 1)
            embeddings = (weights[batch] @ self.basis.take(feature_idx[batch], axis=0))[
                :, 0
            ]
            scores = (embeddings[:-1] + embeddings[1:]) @ self._queries
            rows = np.flatnonzero(
                scores.max(1, initial=0) >= norms[start : start + _BLOCK_BATCH_SIZE]
            )
            hits, passage_idx = np.nonzero(scores[rows] >= norms[start + rows, None])
            pairs = (rows[hits], passage_idx), self._quotes(blocks[batch])
            rows, passage_idx = np.divmod(
                np.union1d(*(row * num_passages + col for row, col in pairs)),
                num_passages,
            )
            cosines = (
                scores[rows, passage_idx]
                / norms[start + rows]
                * self._limits[passage_idx]
            )
            results.append((start + rows, passage_idx, np.minimum(cosines, 1)))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def confirm(
        self, blocks: np.ndarray, block_idx: np.ndarray, passage_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate's leak flag, overlap and answer flag, using one block of context on each side."""
        config = self.settings
        lengths = self._lengths[passage_idx]
        regions = blocks[block_idx[:, None] + np.arange(-1, 3)].reshape(
            len(block_idx), -1
        )
        masks = build_match_masks(self.passages.words[passage_idx], regions)
        has_ngram = has_common_ngram(masks, _QUOTE_WORDS)
        # Words scattered across a region can align by chance, so limit the LCS to a window scaled to the passage.
        meets_min_words = compute_lcs_lengths(masks) >= config.min_words
        masks[:, meets_min_words] = select_best_windows(
            masks[:, meets_min_words], lengths[meets_min_words] * config.max_stretch
        )
        lcs_lengths = compute_lcs_lengths(masks)
        overlaps = lcs_lengths / lengths
        matched_weight = (
            flag_matched_words(masks) * self._weight_shares[passage_idx]
        ).sum(1)
        is_similar = (lcs_lengths >= config.min_words) & (
            matched_weight >= config.min_weight
        )
        is_similar &= overlaps >= config.min_overlap_with_answer
        is_similar |= has_ngram | has_exact_match(masks, lengths)
        answers = self.passages.answers[passage_idx[is_similar]]
        has_answer = np.zeros(len(block_idx), bool)
        has_answer[is_similar] = has_exact_match(
            build_match_masks(answers, regions[is_similar]),
            np.count_nonzero(answers, axis=1),
        )
        return (
            is_similar & ((overlaps >= config.min_overlap) | has_answer | has_ngram),
            overlaps,
            has_answer,
        )

    def _quotes(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block and benchmark passage indices of each shared n-gram that starts before the last block."""
        benchmark_hashes, passage_idx = self._runs
        hashes = hash_word_ngrams(blocks.reshape(-1), _QUOTE_WORDS)[: blocks[:-1].size]
        lower_bounds = np.searchsorted(benchmark_hashes, hashes)
        positions = np.flatnonzero(lower_bounds < len(benchmark_hashes))
        positions = positions[
            benchmark_hashes[lower_bounds[positions]] == hashes[positions]
        ]
        offsets = lengths_to_offsets(
            np.searchsorted(benchmark_hashes, hashes[positions], "right")
            - lower_bounds[positions]
        )
        segment_ids = offsets_to_segment_ids(offsets)
        entry_idx = (
            lower_bounds[positions[segment_ids]]
            + np.arange(len(segment_ids))
            - offsets[segment_ids]
        )
        return positions[segment_ids] // blocks.shape[1], passage_idx[entry_idx]

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of all benchmark n-grams, and the passage index of each."""
        passage_idx, starts = np.nonzero(self.passages.words[:, _QUOTE_WORDS - 1 :])
        hashes = hash_word_ngrams(self.passages.words, _QUOTE_WORDS)[
            passage_idx, starts
        ]
        order = np.argsort(hashes)
        return hashes[order], passage_idx[order]

    @cached_property
    def _queries(self) -> np.ndarray:
        """Benchmark passage embeddings as columns, scaled so a unit vector at a passage's cosine threshold scores 1.

        Dividing by each embedding's squared norm gives an exact copy the same score regardless of how well the latent
        space represents the passage.
        """
        embeddings = np.zeros((len(self._lengths), self.basis.shape[1]))
        for row, words in zip(
            embeddings, deduplicate_block_words(self.passages.words), strict=True
        ):
            feature_idx, values = self.weights.vector(words)
            row[:] = values @ self.basis[feature_idx]
        squared_norms = np.maximum(np.square(embeddings).sum(1), 1e-12)
        return np.ascontiguousarray(
            embeddings.T / (squared_norms * self._limits), np.float32
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.count_nonzero(self.passages.words, axis=1)

    @cached_property
    def _limits(self) -> np.ndarray:
        return self.settings.min_cosine * np.sqrt(self._lengths / PASSAGE_WORDS)

    @cached_property
    def _weight_shares(self) -> np.ndarray:
        weights = np.abs(self.weights.of(self.passages.words))
        return weights / weights.sum(1, keepdims=True)


@dataclass(frozen=True)
class LeakScanner:
    """Searches the benchmark blocks of one corpus scan, tokenizing and hashing each text only once."""

    indexes: list[LatentIndex]

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the best confirmed match per benchmark item for each text."""
        word_blocks = self._hasher.blocks(texts)
        best_matches: list[dict] = [{} for _ in texts]
        for index in self.indexes:
            for text_idx, item_id, metrics in index.matches(word_blocks):
                best_matches[text_idx][item_id] = max(
                    best_matches[text_idx].get(item_id, ()), metrics
                )
        return [
            [(item_id, *metrics) for item_id, metrics in matches.items()]
            for matches in best_matches
        ]

    @cached_property
    def _hasher(self) -> WordHasher:
        return WordHasher()


def _split_with_overlap(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of nearly equal length, overlapping enough that every `_QUOTE_WORDS`-gram fits within one."""
    chunks, start = np.array_split(words, -(-len(words) // PASSAGE_WORDS)), 0
    for chunk in chunks[:-1]:
        stride = min(-(-len(chunk) // 2), len(chunk) - _QUOTE_WORDS + 1)
        yield from (
            words[offset : offset + len(chunk)]
            for offset in range(start, start + len(chunk), stride)
        )
        start += len(chunk)
    yield chunks[-1]


def _valid(col_name: str) -> Column:
    return make_valid_utf8(F.col(col_name).cast("string"))
