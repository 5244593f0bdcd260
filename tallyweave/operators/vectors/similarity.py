"""Similarity joins and nearest-neighbor search by cosine distance.

Inputs must have a `features` column of valid vectors (see `filter_valid_vectors`). When two DataFrames are joined,
their other columns must have distinct names and are all included in the result.
"""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyweave.functions.draws import DEFAULT_SEED
from tallyweave.functions.vectors import is_finite_nonzero_vector
from tallyweave.operators.ranking import quantize_score, top_k_per_group
from tallyweave.operators.vectors.blocks import BlockComparison, Pairs, collision_mask
from tallyweave.operators.vectors.buckets import CandidateComparison
from tallyweave.operators.vectors.comparison import (
    compare_vectors,
    compare_vectors_within,
    build_planes_for_table,
    build_output_schema,
)
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.plans.batches import create_small_dataframe, vector_values
from tallyweave.plans.generators import with_column_once
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint


def is_valid_vector(df: DataFrame, dimension: int, column: str = "features") -> Column:
    """Check that an array or `pyspark.ml` vector has `dimension` finite entries that are not all zero."""
    vector = vector_values(df, column)
    if not isinstance(df.schema[column].dataType, VectorUDT):
        return is_finite_nonzero_vector(vector, dimension)
    num_values = array_size(vector["values"])
    return is_finite_nonzero_vector(vector["values"], num_values) & (
        coalesce(vector["size"], num_values) == dimension
    )


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep the rows whose `features` can be hashed and compared. Upstream stages compute the vectors only once."""
    if isinstance(df.schema["features"].dataType, VectorUDT):
        df = with_column_once(df, "features", col("features"))
    return df.where(is_valid_vector(df, dimension))


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    planes: Hyperplanes,
    max_distance: float,
    scaled: bool = False,
) -> DataFrame:
    """Return each colliding pair with a `distance` strictly below `max_distance` exactly once.

    If `scaled` is true, use `functions.vectors.scaled_distance` instead of 1 - cosine.
    """

    def select_by_cosine_distance(comparison: BlockComparison) -> dict[str, Any]:
        pairs = comparison.closer_than(max_distance)
        return comparison.columns(pairs) | {"distance": pairs.distance}

    def select_by_scaled_distance(comparison: BlockComparison) -> dict[str, Any]:
        pairs = comparison.measure(
            comparison.maybe_above(
                (1 - max_distance) / np.square(comparison.right.norms)[:, None]
            )
        )
        distance = (
            1
            - pairs.dot
            / comparison.left.norms[pairs.left]
            * comparison.right.norms[pairs.right]
        )
        is_close = distance < max_distance
        return comparison.columns(pairs.where(is_close)) | {
            "distance": distance[is_close]
        }

    schema = build_output_schema("distance double", left, right)
    if scaled:
        return compare_vectors(left, right, planes, select_by_scaled_distance, schema)
    return compare_vectors(
        left, right, planes, select_by_cosine_distance, schema, max_distance
    )


def close_pairs(
    df: DataFrame, key: str, planes: Hyperplanes, max_distance: float
) -> DataFrame:
    """Return the distinct colliding pairs below `max_distance` as `id_a`, `id_b` and `distance`, with `id_a < id_b`."""

    def select_close_pairs(comparison: BlockComparison) -> dict[str, Any]:
        return _build_id_pairs(comparison, comparison.closer_than(max_distance), key)

    schema = _id_pair_schema(df, key)
    return _deduplicate_pairs(
        compare_vectors_within(
            df.select(key, "features"),
            planes,
            select_close_pairs,
            schema,
            max_distance=max_distance,
        )
    )


def self_join(
    df: DataFrame, key: str, planes: Hyperplanes, max_distance: float
) -> DataFrame:
    """Compute the `similarity_join` of `df` with itself at half the cost, including both orderings and self-pairs."""
    symmetric_pairs = _symmetrize_pairs(close_pairs(df, key, planes, max_distance))
    return symmetric_pairs.union(
        df.select(key, key, lit(0.0)).where(lit(max_distance > 0))
    )


def find_close_pairs(
    df: DataFrame,
    key: str,
    dimension: int,
    max_distance: float,
    recall: float = 0.99,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run `close_pairs` with LSH tuned to the size of `df`, finding a pair at `max_distance` with probability `recall`."""
    planes = build_planes_for_table(df, dimension, max_distance, recall, seed)
    return close_pairs(df, key, planes, max_distance)


def nearest_neighbors(
    corpus: DataFrame,
    corpus_key: str,
    probes: DataFrame,
    probe_key: str,
    planes: Hyperplanes,
    k: int = 10,
) -> DataFrame:
    """Return each probe's `k` nearest colliding corpus rows, with their rank (`place`) and `distance`.

    Ties are broken by the smaller corpus key. Use `Hyperplanes.exhaustive` for an exact search.
    """

    def select_candidates(comparison: BlockComparison) -> dict[str, Any]:
        pairs = comparison.measure(
            _top_k_candidate_mask(
                comparison.colliding(), comparison.rough_cosines, k, comparison.slack
            )
        )
        return comparison.columns(pairs) | {"distance": pairs.distance}

    candidates_df = compare_vectors(
        corpus,
        probes,
        planes,
        select_candidates,
        build_output_schema("distance double", probes, corpus),
    )
    return top_k_per_group(
        candidates_df, [probe_key], [quantize_score("distance"), corpus_key], k
    )


def neighbor_lists(
    df: DataFrame,
    key: str,
    dimension: int,
    max_distance: float,
    k: int = 5,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's approximate `k` nearest neighbors below `max_distance` as `key`, `neighbor_id` and `distance`.

    Only the first `k` + 1 rows in each group of duplicate vectors are searched. This does not affect recall: no
    neighbor list needs more of them, and the first `k` form a complete list for the remaining duplicates. Each tile
    emits at most `k` pairs per row, regardless of the number of near-duplicates.
    """
    vectors_df = df.select(key, "features", xxhash64("features").alias("_digest"))
    dedup_cols = ["_digest", "features"]
    search_df = checkpoint(top_k_per_group(vectors_df, dedup_cols, [key], k + 1))
    planes = build_planes_for_table(search_df, dimension, max_distance, recall, seed)

    def select_candidates(comparison: BlockComparison) -> dict[str, Any]:
        if isinstance(comparison, CandidateComparison):
            return _build_id_pairs(
                comparison, comparison.closer_than(max_distance), key
            )
        candidate_mask = (
            comparison.maybe_above(1 - max_distance) & comparison.colliding()
        )
        cosines = comparison.rough_cosines
        # Keep k + 1 candidates because a row may match itself.
        top_k_mask = (
            _top_k_candidate_mask(candidate_mask, cosines, k + 1, comparison.slack)
            | _top_k_candidate_mask(
                candidate_mask.T, cosines.T, k + 1, comparison.slack
            ).T
        )
        pairs = comparison.measure(top_k_mask)
        return _build_id_pairs(
            comparison, pairs.where(pairs.distance < max_distance), key
        )

    def combine_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, rows_added = [], 0
        for batch in batches:
            buffered.append(batch)
            rows_added += len(batch)
            if rows_added > len(buffered[0]):
                buffered = [_filter_top_k_pairs(pa.concat_batches(buffered), k)]
                rows_added = 0
        if buffered:
            yield _filter_top_k_pairs(pa.concat_batches(buffered), k)

    schema = _id_pair_schema(df, key)
    candidates_df = compare_vectors_within(
        search_df.select(key, "features"),
        planes,
        select_candidates,
        schema,
        combine_top_k,
        max_distance,
    )
    top_k_df = top_k_per_group(
        _symmetrize_pairs(_deduplicate_pairs(candidates_df)),
        ["id_a"],
        [quantize_score("distance"), "id_b"],
        k,
    )
    neighbors_df = top_k_df.drop("place").toDF(key, "neighbor_id", "distance")

    capped_digests_df = search_df.where(col("place") == k + 1).select("_digest")
    if capped_digests_df.isEmpty():
        return neighbors_df
    first_keys = sort_array(collect_list(key)).alias("_first")
    duplicate_groups_df = (
        search_df.join(capped_digests_df, "_digest", "semi")
        .groupBy(*dedup_cols)
        .agg(first_keys)
    )
    excess_duplicates_df = (
        LookupTable(duplicate_groups_df, dedup_cols)
        .join(vectors_df)
        .where(col(key) > array_max("_first"))
    )
    return neighbors_df.union(
        excess_duplicates_df.select(key, explode(F.slice("_first", 1, k)), lit(0.0))
    )


def pair_distances(
    corpus: DataFrame, probes: DataFrame, planes: Hyperplanes
) -> DataFrame:
    """Compute `dot`, `cosine_distance` and `hash_distance` for every pair of probe and corpus rows.

    Zero vectors are allowed; their cosine distance is 1 and their hash distance is null.
    """

    def compute_distances(comparison: BlockComparison) -> dict[str, Any]:
        pairs = comparison.measure(comparison.colliding())
        differing_bits = (
            planes.above(comparison.left.vectors)[pairs.left]
            != planes.above(comparison.right.vectors)[pairs.right]
        )
        has_zero_vector = (comparison.left.norms[pairs.left] == 0) | (
            comparison.right.norms[pairs.right] == 0
        )
        hash_distance = np.ma.masked_array(differing_bits.mean(axis=1), has_zero_vector)
        metrics = {
            "dot": pairs.dot,
            "cosine_distance": pairs.distance,
            "hash_distance": hash_distance,
        }
        return comparison.columns(pairs) | metrics

    schema = build_output_schema(
        "dot double, cosine_distance double, hash_distance double", probes, corpus
    )
    return compare_vectors(
        corpus,
        probes,
        Hyperplanes.exhaustive(planes.dimension),
        compute_distances,
        schema,
    )


def recall_report(
    corpus: DataFrame,
    probes: DataFrame,
    lsh_configs: Sequence[Hyperplanes],
    max_distance: float,
) -> DataFrame:
    """Evaluate the cost and recall of each LSH configuration against an exact comparison of probes and corpus.

    Returns one row per configuration with `n_pairs`, `n_candidates` (colliding pairs), `n_close` (pairs below
    `max_distance`), `n_found` (pairs that are both) and `recall`.
    """
    count_cols = ["n_pairs", "n_candidates", "n_close", "n_found"]
    schema = "num_tables int, bits int, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )

    def count_pairs(comparison: BlockComparison) -> dict[str, Any]:
        true_matches = comparison.closer_than(max_distance)
        partial_counts = []
        for planes in lsh_configs:
            candidate_mask = collision_mask(
                planes.buckets(comparison.left.vectors),
                planes.buckets(comparison.right.vectors),
            )
            is_found = candidate_mask[true_matches.right, true_matches.left]
            partial_counts.append(
                (
                    planes.tables,
                    planes.bits,
                    candidate_mask.size,
                    candidate_mask.sum(),
                    is_found.size,
                    is_found.sum(),
                )
            )
        return dict(
            zip(
                ["num_tables", "bits", *count_cols],
                np.array(partial_counts).T,
                strict=True,
            )
        )

    partial_counts = compare_vectors(
        corpus,
        probes,
        Hyperplanes.exhaustive(lsh_configs[0].dimension),
        count_pairs,
        StructType.fromDDL(schema),
    )
    zero_counts = create_small_dataframe(
        corpus.sparkSession,
        [(config.tables, config.bits, 0, 0, 0, 0) for config in lsh_configs],
        schema,
    )
    totals = (
        partial_counts.union(zero_counts)
        .groupBy("num_tables", "bits")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.withColumn("recall", try_divide("n_found", "n_close"))


def _top_k_candidate_mask(
    candidate_mask: np.ndarray, cosines: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return a mask of candidates that could be in their row's top `k`, given a cosine error of up to `tolerance`."""
    rows_to_prune = np.flatnonzero(candidate_mask.sum(axis=1, dtype=np.int32) > k)
    if not rows_to_prune.size:
        return candidate_mask
    candidate_cosines = np.where(
        candidate_mask[rows_to_prune], cosines[rows_to_prune], -np.inf
    )
    top_k_mask = candidate_mask.copy(order="K")
    top_k_mask[rows_to_prune] = (
        candidate_cosines
        >= np.partition(candidate_cosines, -k, axis=1)[:, [-k]] - 2 * tolerance
    )
    return top_k_mask


def _filter_top_k_pairs(pairs: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the pairs that rank among the `k` nearest for either row, breaking ties by the smaller ID."""
    source_ids = np.unique(
        np.concatenate([pairs["id_a"], pairs["id_b"]]), return_inverse=True
    )[1]
    neighbor_ids = np.roll(source_ids, len(pairs))
    distances = np.tile(np.rint(pairs["distance"].to_numpy() * 1e9), 2)
    order = np.lexsort((neighbor_ids, distances, source_ids))
    ranks = np.arange(len(order)) - np.searchsorted(
        source_ids[order], source_ids[order]
    )
    return pairs.take(np.unique(order[ranks < k] % len(pairs)))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    grouped = pairs.groupBy(
        least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
    )
    return grouped.agg(F.min("distance").alias("distance"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id_a, id_b)", "distance"
    )


def _build_id_pairs(
    comparison: BlockComparison, pairs: Pairs, key: str
) -> dict[str, Any]:
    left = comparison.left.take(pairs.left)
    right = comparison.right.take(pairs.right)
    return {"id_a": left[key], "id_b": right[key], "distance": pairs.distance}


def _id_pair_schema(df: DataFrame, key: str) -> StructType:
    return build_output_schema(
        "distance double", df.select(col(key).alias("id_a"), col(key).alias("id_b"))
    )
