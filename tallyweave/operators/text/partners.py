"""Find a near-duplicate of each document without comparing all pairs.

Uses prefix filtering with an L2-norm bound (Anastasiu and Karypis, 2014), which has no false negatives. Words are
ordered from rare to common, and a word's suffix norm (the `reach` column) is the norm of the document's unit vector
from that word on. The cosine similarity of two documents is at most the product of their suffix norms at the first
shared word. Each document is therefore indexed only by its first few words, and within each bucket it is compared only
with documents whose suffix norm is large enough for that product to exceed the threshold.

Candidates are first pruned using sketches, which store three bytes for each of a document's rarer words. Two sketches
give an upper bound on the similarity, and a full vector is shuffled to a bucket only if that bound allows a match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyweave.functions.text import smooth_idf
from tallyweave.operators.text.tfidf import compute_document_frequencies, term_counts
from tallyweave.plans.batches import (
    arrow_schema,
    from_records,
    to_record_batch,
    to_records,
)
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.tiles import TileFunction, map_tiles_between
from tallyweave.plans.workspace import checkpoint

# An odd 64-bit constant (2^64 over the golden ratio) for combining hashes.
_MIXER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
# Safety margin added to suffix norms, larger than any floating-point rounding error.
_MARGIN = 1e-9
_BLOCK_ROWS = 512
_SKETCH_BLOCK_ROWS = 2048
# An entry can have a match in every row of the other block, so expand only this many at a time to bound memory.
_CHUNK_ENTRIES = 1024
# Sketches omit common words whose suffix norm is at most this fraction of `min_similarity`.
_UNSKETCHED = 0.35
# Target number of vectors or sketches per task, small enough to sort in memory.
_TASK_VECTORS = 100_000
_TASK_SKETCHES = 500_000

_ENTRY = np.dtype([("term", "i8"), ("weight", "f8"), ("df", "i8")])
# The low bits of a word's hash, and its normalized weight quantized in steps of 1/_LEVELS, rounding up.
_SKETCH_ENTRY = np.dtype([("term", "u2"), ("level", "u1")])
_LEVELS = 254

# Returns the row index, term and value of every entry in a block.
_EntryExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_similar_documents(
    documents: DataFrame, key: str, min_similarity: float = 0.8
) -> DataFrame:
    """Return a `similar_id` with cosine `similarity` above `min_similarity` for every document that has a match.

    `documents` must have a unique `key` and a `words` column.

    Each bucket's members are first compared only with its leader, which matches any group of duplicates in linear
    time. Documents that are still unmatched are then compared with the other members of their buckets.
    """
    member_words = documents.select(col(key).alias("member"), "words")
    vectors = checkpoint(
        _build_term_vectors(member_words, documents.count(), min_similarity)
    )
    followers = checkpoint(_get_bucket_followers(vectors, min_similarity))

    sides_expr = "stack(2, member, true, leader, false) AS (member, is_left)"
    leader_candidates = followers.selectExpr(
        "xxhash64(leader) AS bucket", sides_expr
    ).distinct()
    matched = checkpoint(_best_matches(leader_candidates, vectors, min_similarity))
    remaining = _best_matches(
        _get_unmatched_candidates(followers, matched, min_similarity),
        vectors,
        min_similarity,
    )

    best_match = F.max(struct("similarity", "similar_id")).alias("best")
    best_matches = (
        matched.union(remaining).groupBy(col("member").alias(key)).agg(best_match)
    )
    return best_matches.select(key, "best.similar_id", "best.similarity")


def _build_term_vectors(
    documents: DataFrame, total: int, min_similarity: float
) -> DataFrame:
    """Build `terms` (word hashes), `weights`, `sketch` and `buckets` for each document that could have a match.

    Entries are packed before the shuffle, so each document is shuffled as one or two rows instead of one per word.
    """
    packed_schema = _schema_with_member(documents, "entries binary")
    fields = "terms array<long>, weights array<double>, sketch binary, buckets array<struct<bucket long, reach double>>"
    schema = _schema_with_member(documents, fields)
    output_schema = arrow_schema(schema)

    def build_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(_build_vector_columns(batch, min_similarity), output_schema)
            for batch in batches
        )

    doc_freqs = LookupTable(
        compute_document_frequencies(documents), ["word"], weight="df"
    )
    tf_idf = col("tf") * smooth_idf(lit(total), "df")
    return (
        doc_freqs.join(term_counts(documents, "member"))
        .where(col("df") < total)
        .select("member", xxhash64("word").alias("term"), tf_idf.alias("weight"), "df")
        .mapInArrow(_pack_member_entries, packed_schema)
        .repartition(_choose_num_partitions(documents, total, _TASK_VECTORS), "member")
        .groupBy("member")
        .agg(collect_list("entries").alias("entries"))
        .mapInArrow(build_vectors, schema)
        .where("size(buckets) > 0")
    )


def _pack_member_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive entries with the same `member` into a single row."""
    for batch in batches:
        member_codes = (
            batch["member"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        offsets = np.flatnonzero(np.diff(member_codes, prepend=-1, append=-1))
        entries = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _ENTRY.names], _ENTRY
        )
        yield pa.record_batch(
            {
                "member": batch["member"].take(offsets[:-1]),
                "entries": from_records(entries, offsets),
            }
        )


def _build_vector_columns(
    batch: pa.RecordBatch, min_similarity: float
) -> dict[str, pa.Array]:
    entries, run_offsets = to_records(batch["entries"].flatten(), _ENTRY)
    offsets = run_offsets[np.r_[0, np.cumsum(batch["entries"].value_lengths())]]
    order = np.lexsort(
        (
            entries["term"],
            -entries["df"],
            np.arange(len(batch)).repeat(np.diff(offsets)),
        )
    )
    terms, weights, doc_freqs = (entries[name][order] for name in _ENTRY.names)
    cumulative_sums = (
        squares.cumsum() for squares in np.split(weights * weights, offsets[1:-1])
    )
    suffix_norms = (
        np.sqrt(np.concatenate([cumsum / cumsum[-1] for cumsum in cumulative_sums]))
        + _MARGIN
    )
    norms = np.sqrt(np.add.reduceat(weights * weights, offsets[:-1])).repeat(
        np.diff(offsets)
    )

    prefix_idx = np.flatnonzero((doc_freqs > 1) & (suffix_norms > min_similarity))
    sketch_idx = np.flatnonzero(
        (doc_freqs > 1) & (suffix_norms > _UNSKETCHED * min_similarity)
    )
    sketch = np.rec.fromarrays(
        [terms[sketch_idx], np.floor(weights / norms * _LEVELS)[sketch_idx] + 1],
        _SKETCH_ENTRY,
    )
    buckets = pa.StructArray.from_arrays(
        [terms[prefix_idx], suffix_norms[prefix_idx]], ["bucket", "reach"]
    )
    return {
        "member": batch["member"],
        "terms": pa.ListArray.from_arrays(offsets, terms),
        "weights": pa.ListArray.from_arrays(offsets, weights),
        "sketch": from_records(sketch, sketch_idx.searchsorted(offsets)),
        "buckets": pa.ListArray.from_arrays(prefix_idx.searchsorted(offsets), buckets),
    }


def _get_bucket_followers(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Return each `member` that could match in a `bucket`, except the `leader`, which has the largest suffix norm."""
    members = vectors.select("member", inline("buckets"))
    leader = F.max(struct("reach", "member")).alias("best")
    bucket_stats = members.groupBy("bucket").agg(leader, count("*").alias("members"))
    return (
        LookupTable(bucket_stats.where("members > 1"), ["bucket"], weight="members")
        .join(members)
        .where(f"member != best.member AND reach * best.reach > {min_similarity}")
        .selectExpr("bucket", "member", "reach", "best.member AS leader")
    )


def _get_unmatched_candidates(
    followers: DataFrame, matched: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign unmatched followers to the right side of their buckets and their potential matches to the left."""
    flagged = checkpoint(
        followers.join(
            matched.selectExpr("member", "true AS settled").distinct(), "member", "left"
        )
    )
    bucket_stats = flagged.groupBy("bucket").agg(
        F.max("reach").alias("any_reach"),
        expr("max(reach) FILTER (WHERE settled IS NULL) AS open_reach"),
        count("*").alias("members"),
    )
    lookup = LookupTable(
        bucket_stats.where("members > 1"), ["bucket"], weight="members"
    )
    sides_expr = "stack(2, true, open_reach, false, if(settled, NULL, any_reach)) AS (is_left, other_reach)"
    candidates = (
        lookup.join(flagged)
        .where("open_reach IS NOT NULL")
        .selectExpr("bucket", "member", "reach", sides_expr)
    )
    return candidates.where(col("reach") * col("other_reach") > min_similarity).select(
        "bucket", "member", "is_left"
    )


def _best_matches(
    seats: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Compare each bucket's left and right candidates, given in `seats` as rows of `bucket`, `member` and `is_left`.

    Each tile emits only the best match per member, breaking ties by the larger key.
    """
    seats = checkpoint(_prune_by_sketch(checkpoint(seats), vectors, min_similarity))
    schema = seats.selectExpr(
        "member", "member AS similar_id", "1D AS similarity"
    ).schema
    output_schema = arrow_schema(schema)

    def match_tile(
        _: int, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        left, right = (
            side.sort_by([("member", "descending")]) for side in (left, right)
        )
        cosines = _cosines_within_buckets(left, right, _vector_entries)
        for queries, candidates, scores in (
            (left, right, cosines),
            (right, left, cosines.T),
        ):
            match_ids = candidates["member"].take(scores.argmax(axis=1))
            similarity = scores.max(axis=1).clip(max=1)
            best = to_record_batch(
                {
                    "member": queries["member"],
                    "similar_id": match_ids,
                    "similarity": similarity,
                },
                output_schema,
            )
            yield best.filter(similarity > min_similarity)

    candidate_ids = LookupTable(seats.select("member").distinct(), ["member"])
    payloads = candidate_ids.join(vectors.select("member", "terms", "weights"), "semi")
    return _map_buckets(seats, payloads, _BLOCK_ROWS, _TASK_VECTORS, match_tile, schema)


def _prune_by_sketch(
    seats: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop candidates whose sketch rules out every match on the other side of their bucket.

    Up to the word where the first of two sketches ends, their dot product is at least that of the full vectors, since
    rounding and hash collisions only increase it. The remaining words add at most the suffix norm that sketch omitted.
    """
    columns = seats.columns

    def prune_tile(
        _: int, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        may_match = (
            _cosines_within_buckets(left, right, _sketch_entries)
            > (1 - _UNSKETCHED) * min_similarity - _MARGIN
        )
        yield left.select(columns).filter(may_match.any(axis=1))
        yield right.select(columns).filter(may_match.any(axis=0))

    sketches = vectors.select("member", "sketch")
    return _map_buckets(
        seats, sketches, _SKETCH_BLOCK_ROWS, _TASK_SKETCHES, prune_tile, seats.schema
    ).distinct()


def _map_buckets(
    seats: DataFrame,
    payloads: DataFrame,
    block_rows: int,
    rows_per_task: int,
    func: TileFunction,
    schema: StructType,
) -> DataFrame:
    """Join the checkpointed candidates in `seats` to their payloads and apply `func` to each tile."""
    num_rows = seats.count()
    # Most buckets are tiny, so group several into each cell.
    cell = pmod("bucket", lit(num_rows // _BLOCK_ROWS + 1))
    members = seats.join(payloads, "member").withColumns(
        {"cell": cell, "spread": xxhash64("member")}
    )
    return map_tiles_between(
        members,
        block_rows,
        func,
        schema,
        _choose_num_partitions(seats, num_rows, rows_per_task),
    )


def _choose_num_partitions(table: DataFrame, rows: int, rows_per_task: int) -> int:
    return max(
        rows // rows_per_task, table.sparkSession.sparkContext.defaultParallelism
    )


def _schema_with_member(table: DataFrame, fields: str) -> StructType:
    return StructType(
        [table.schema["member"], *StructType.fromDDL(fields)]
    ).toNullable()


def _cosines_within_buckets(
    left: pa.RecordBatch, right: pa.RecordBatch, entries: _EntryExtractor
) -> np.ndarray:
    """Compute pairwise dot products of left and right rows, with 0 for self-pairs and rows in different buckets."""
    left_rows, left_keys, left_values = _sorted_entries(left, entries)
    right_rows, right_keys, right_values = _sorted_entries(right, entries)
    match_starts = np.searchsorted(right_keys, left_keys)
    match_counts = np.searchsorted(right_keys, left_keys, side="right") - match_starts

    cosines = np.zeros(left.num_rows * right.num_rows)
    for chunk in np.array_split(
        np.flatnonzero(match_counts), len(match_counts) // _CHUNK_ENTRIES + 1
    ):
        counts = match_counts[chunk]
        left_idx = chunk.repeat(counts)
        right_idx = np.arange(len(left_idx)) + (
            match_starts[chunk] - (counts.cumsum() - counts)
        ).repeat(counts)
        pair_idx = left_rows[left_idx] * right.num_rows + right_rows[right_idx]
        np.add.at(cosines, pair_idx, left_values[left_idx] * right_values[right_idx])
    non_self_mask = np.asarray(left["member"])[:, None] != np.asarray(right["member"])
    return cosines.reshape(non_self_mask.shape) * non_self_mask


def _sorted_entries(
    block: pa.RecordBatch, entries: _EntryExtractor
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's row index, (bucket, term) join key and normalized weight, sorted by key."""
    rows, terms, values = entries(block)
    keys = terms + block["bucket"].to_numpy()[rows] * _MIXER
    order = keys.argsort()
    return rows[order], keys[order], values[order]


def _vector_entries(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.arange(block.num_rows).repeat(block["terms"].value_lengths())
    weights = block["weights"].flatten().to_numpy()
    return (
        rows,
        block["terms"].flatten().to_numpy(),
        weights / np.sqrt(np.bincount(rows, weights * weights))[rows],
    )


def _sketch_entries(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries, offsets = to_records(block["sketch"], _SKETCH_ENTRY)
    return (
        np.arange(block.num_rows).repeat(np.diff(offsets)),
        entries["term"],
        entries["level"] / _LEVELS,
    )
