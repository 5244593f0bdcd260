"""Distributed prefix doubling over a sparse suffix array, with unique suffixes discarded as they are found.

Texts are split into phrases at minimizers: the positions whose byte n-gram has the lowest hash in a sliding window.
Boundaries depend only on nearby bytes, so equal strings are split the same way, and every string of the threshold
length begins with a short prefix followed by a run of whole phrases, called its core. Only suffixes that start at a
phrase boundary are ranked (about one in fifty for a 400-byte threshold), and this misses no duplicates.

Each iteration pairs a suffix's rank with the rank 1, 2, 4, ... phrases ahead, sorts the pairs in Spark, and assigns
equal pairs the same new rank. A suffix stops being processed once its rank is unique or covers its whole core.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr
from xxhash import xxh3_64_intdigest

from tallyweave.llm.scratch import Materializer, release_shuffles
from tallyweave.llm.texts import chunks
from tallyweave.plans.batches import create_small_dataframe

# Maximum phrases per core, even if they are short, as in periodic text. This bounds the number of iterations; the
# rest of such a string is compared byte by byte as usual.
CORE_PHRASES = 8

_RUN_BITS = 36


class Phrases(NamedTuple):
    """Phrase boundaries. Strings that start from `leads[i]` up to `leads[i + 1]` have their core at `starts[i]`."""

    starts: np.ndarray
    leads: np.ndarray
    core_phrases: np.ndarray


def split_phrases(content: bytes, min_bytes: int) -> Phrases:
    """Split a text into phrases at its minimizers. The text must be at least `min_bytes` bytes long."""
    window = min_bytes // 4
    ngram_size = min(8, window)
    ngrams = np.ndarray(
        len(content) - ngram_size + 1, "<u8", content + bytes(8), strides=1
    )
    # Pack the hash into the high 32 bits and the position into the low 32, so each minimum includes its position.
    minima = ngrams * np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - ngram_size)) % 2**64)
    minima.view("<u4")[::2] = np.arange(len(minima), dtype=np.uint32)
    covered = 1
    while covered < window:
        shift = min(covered, window - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered += shift
    leads = np.concatenate([[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1])
    starts = minima[leads].astype(np.uint32).astype(np.int64)
    # The minimizers of a string's first and last windows are at least this far apart.
    min_distance = min_bytes - 2 * window - ngram_size + 2
    ends = np.minimum(starts.searchsorted(starts + min_distance), len(starts) - 1)
    return Phrases(
        starts, leads, np.minimum(ends - np.arange(len(starts)), CORE_PHRASES)
    )


def find_repeated_cores(
    texts: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the suffixes (`text_id`, `phrase`) of `content` whose core may be duplicated.

    Equal cores have the same `rank` and `core_phrases`. Cores that match on both and have the same length are equal.
    """
    schema = "rank long, next long, text_id long, phrase int, core_phrases byte"
    pairs = texts.select("text_id", "content").mapInArrow(
        lambda batches: _build_initial_rank_pairs(batches, min_bytes), schema
    )
    result, prefix_len = None, 2
    while True:
        ranked = rerank(pairs, materialize)
        done = ranked.where(col("core_phrases") <= prefix_len)
        active = ranked.where(col("core_phrases") > prefix_len)
        result = done if result is None else result.unionByName(done)
        if active.isEmpty():
            return result
        # The last step overlaps so that it ends at the core's end. A suffix with no join match is also unique.
        with_partner = active.withColumn(
            "partner",
            expr(f"phrase + least({prefix_len}, core_phrases - {prefix_len})"),
        )
        partner_ranks = ranked.selectExpr(
            "text_id", "phrase AS partner", "rank AS next"
        )
        pairs = with_partner.join(partner_ranks, ["text_id", "partner"]).select(
            *pairs.columns
        )
        prefix_len *= 2


def rerank(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Sort rows by (`rank`, `next`), drop those whose pair is unique, and replace the pair with a new `rank`.

    The partition key includes additional columns so that a very common pair does not cause skew. Runs that cross
    partition boundaries are merged using each partition's first and last row, the only rows collected to the driver.
    """
    spark = pairs.sparkSession
    payload = pairs.drop("rank", "next")
    sorted_pairs = pairs.repartitionByRange(
        "rank", "next", *payload.columns[:2]
    ).sortWithinPartitions("rank", "next")
    schema = f"{payload.schema.toDDL()}, rank long, repeated boolean, edge_rank long, edge_next long"
    ranked = materialize(sorted_pairs.mapInArrow(_rank_runs, schema), "ranks")
    release_shuffles(spark)
    ranks_by_pair = defaultdict(set)
    for *pair, rank in (
        ranked.where("edge_rank IS NOT NULL")
        .select("edge_rank", "edge_next", "rank")
        .collect()
    ):
        ranks_by_pair[tuple(pair)].add(rank)
    rank_mapping = [
        (rank, min(ranks))
        for ranks in ranks_by_pair.values()
        if len(ranks) > 1
        for rank in ranks
    ]
    return (
        ranked.join(
            broadcast(
                create_small_dataframe(spark, rank_mapping, "rank long, joined long")
            ),
            "rank",
            "left",
        )
        .where("repeated OR joined IS NOT NULL")
        .select(coalesce("joined", "rank").alias("rank"), *payload.columns)
    )


def _build_initial_rank_pairs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pair each phrase with the next. A phrase's initial rank is a 64-bit hash of its bytes."""
    for chunk in chunks(batches, "content"):
        parts = []
        for text_id, content in zip(
            chunk["text_id"].to_pylist(), chunk["content"].to_pylist(), strict=True
        ):
            starts, _, core_phrases = split_phrases(content, min_bytes)
            hashes = [
                xxh3_64_intdigest(content[start:end])
                for start, end in pairwise(starts.tolist())
            ]
            ranks = np.array(hashes, np.uint64).view(np.int64)
            count = len(hashes) - 1
            parts.append(
                (
                    ranks[:-1],
                    ranks[1:],
                    np.full(count, text_id),
                    np.arange(count),
                    core_phrases[:count],
                )
            )
        rank, next_rank, text_ids, phrases, core_phrases = map(
            np.concatenate, zip(*parts, strict=True)
        )
        columns = [
            rank,
            next_rank,
            text_ids,
            phrases.astype(np.int32),
            core_phrases.astype(np.int8),
        ]
        yield pa.record_batch(
            columns, names=["rank", "next", "text_id", "phrase", "core_phrases"]
        )


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an ID to each run of equal pairs in a sorted partition. Keep duplicates and the first and last rows."""
    batches = (batch for batch in batches if batch.num_rows)
    last_run_id = TaskContext.get().partitionId() << _RUN_BITS
    last_pair = None
    current_batch = next(batches, None)
    while current_batch is not None:
        next_batch = next(batches, None)
        ranks = current_batch["rank"].to_numpy()
        next_ranks = current_batch["next"].to_numpy()
        continues_run = np.r_[
            last_pair == (ranks[0], next_ranks[0]),
            (ranks[1:] == ranks[:-1]) & (next_ranks[1:] == next_ranks[:-1]),
            next_batch is not None
            and (next_batch["rank"][0].as_py(), next_batch["next"][0].as_py())
            == (ranks[-1], next_ranks[-1]),
        ]
        run_ids = last_run_id + np.cumsum(~continues_run[:-1])
        is_repeated = continues_run[:-1] | continues_run[1:]
        is_interior = np.ones(current_batch.num_rows, bool)
        is_interior[0] &= last_pair is not None
        is_interior[-1] &= next_batch is not None
        new_columns = {
            "rank": run_ids,
            "repeated": is_repeated,
            "edge_rank": pa.array(ranks, mask=is_interior),
            "edge_next": pa.array(next_ranks, mask=is_interior),
        }
        payload = {
            name: current_batch[name]
            for name in current_batch.column_names
            if name not in ("rank", "next")
        }
        yield pa.record_batch(payload | new_columns).filter(is_repeated | ~is_interior)
        last_run_id, last_pair, current_batch = (
            run_ids[-1],
            (ranks[-1], next_ranks[-1]),
            next_batch,
        )
