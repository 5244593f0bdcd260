"""LSH, similarity join and nearest neighbor queries on 128-dimensional vectors, using cosine distance.

Unless noted otherwise, queries skip vectors that are all zero, contain non-finite values or have the wrong dimension.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from tallyweave.functions.vectors import (
    cosine_distance,
    normalized_hamming_distance,
    is_finite_vector,
    count_nonzero,
    norm,
    scaled_distance,
    vector_status,
)
from tallyweave.jobs.vectors import index_vectors, search_index, sign_vectors
from tallyweave.operators.sampling import random_split
from tallyweave.operators.vectors import similarity
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.operators.vectors.lsh import METRICS, CosineLSH
from tallyweave.operators.vectors.neighbors import (
    grid_search,
    predict_from_neighbors,
    search_bits,
)
from tallyweave.plans.workspace import generate_folder_path
from tallyweave.sources.tables import read_table, table_path

DIMENSION = 128
MAX_DISTANCE = 0.7


def vector_norm_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report every vector's dimension and validation status, plus the non-zero count and norm of finite vectors."""
    validated_df = read_table(spark, folder, "review_vectors").withColumn(
        "status", vector_status("features", DIMENSION)
    )
    is_finite = col("status").isin("zero", "ok")
    return validated_df.select(
        "vec_id",
        array_size("features").alias("dim"),
        "status",
        when(is_finite, count_nonzero("features")).alias("nonzeros"),
        when(is_finite, norm("features")).alias("norm"),
    )


def vector_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dot product, cosine distance and signature distance for all probe-vector pairs, zero vectors included."""
    is_finite = is_finite_vector("features", DIMENSION)
    vectors_df = (
        read_table(spark, folder, "review_vectors")
        .select("vec_id", "features")
        .where(is_finite)
    )
    return similarity.pair_distances(
        vectors_df,
        read_table(spark, folder, "probe_vectors").where(is_finite),
        _draw_planes(5),
    )


def lsh_model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload an LSH model, then compute each vector's signature over five hyperplanes."""
    vectors_path = table_path(folder, "review_vectors")
    return sign_vectors(
        spark,
        vectors_path,
        generate_folder_path(spark, "lsh_model"),
        strict=False,
        dimension=DIMENSION,
    )


def lsh_bucket_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save an LSH index with 16 hash tables of 12 bits each, and return its bucket sizes."""
    vectors_path = table_path(folder, "review_vectors")
    return index_vectors(
        spark,
        vectors_path,
        generate_folder_path(spark, "lsh_index"),
        dimension=DIMENSION,
    )


def lsh_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Build the same index as `lsh_bucket_index` and query it for each probe's ten nearest neighbors."""
    vectors_path = table_path(folder, "review_vectors")
    index_path = generate_folder_path(spark, "lsh_index")
    index_vectors(spark, vectors_path, index_path, dimension=DIMENSION)
    return search_index(
        spark, index_path, vectors_path, table_path(folder, "probe_vectors")
    )


def lsh_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report cosine, scaled and normalized Hamming distances for LSH probe matches within 0.7 on five hyperplanes."""
    vectors_df = read_table(spark, folder, "review_vectors")
    probes_df = read_table(spark, folder, "probe_vectors")
    model = CosineLSH(numHashTables=5, dimension=DIMENSION, handleInvalid="skip").fit(
        vectors_df
    )
    return model.approxSimilarityJoin(vectors_df, probes_df, MAX_DISTANCE).select(
        "datasetB.probe_id",
        "datasetA.vec_id",
        cosine_distance("datasetA.features", "datasetB.features").alias(
            "cosine_distance"
        ),
        scaled_distance("datasetA.features", "datasetB.features").alias(
            "scaled_distance"
        ),
        normalized_hamming_distance("datasetA.signature", "datasetB.signature").alias(
            "hash_distance"
        ),
    )


def lsh_model_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join vectors and probes that collide in any of five hash tables and are within 0.8, once per distance metric."""
    vectors_df = read_table(spark, folder, "review_vectors")
    probes_df = read_table(spark, folder, "probe_vectors")
    model = CosineLSH(numHashTables=5, dimension=DIMENSION, handleInvalid="skip").fit(
        vectors_df
    )
    cosine_matches_df, scaled_matches_df = (
        model.approxSimilarityJoin(
            vectors_df, probes_df, 0.8, metric=metric
        ).selectExpr(
            f"'{metric}' AS metric",
            "datasetA.vec_id",
            "datasetB.probe_id",
            "datasetA.rating",
            "datasetA.signature AS vec_signature",
            "datasetB.signature AS probe_signature",
            "distCol AS distance",
        )
        for metric in METRICS
    )
    return cosine_matches_df.union(scaled_matches_df)


def lsh_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join train and test vectors that collide in any of three hash tables and are within cosine distance 0.7."""
    return similarity.similarity_join(
        *_read_train_test_vectors(spark, folder), _draw_planes(3), MAX_DISTANCE
    )


def lsh_join_scaled_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Run `lsh_similarity_join` with a distance that multiplies by the test vector's norm instead of dividing by it."""
    return similarity.similarity_join(
        *_read_train_test_vectors(spark, folder),
        _draw_planes(3),
        MAX_DISTANCE,
        scaled=True,
    )


def lsh_banded_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered vector pairs that collide in any of 16 hash tables of 12 bits and are within distance 0.7."""
    return similarity.self_join(
        _read_vectors(spark, folder), "vec_id", _draw_planes(16, 12), MAX_DISTANCE
    )


def close_vector_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find vector pairs within distance 0.1. The search is approximate and may miss a few pairs."""
    return similarity.find_close_pairs(
        _read_vectors(spark, folder), "vec_id", DIMENSION, max_distance=0.1
    )


def approx_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's five approximate nearest neighbors within distance 0.3, excluding itself."""
    return similarity.neighbor_lists(
        _read_vectors(spark, folder), "vec_id", DIMENSION, max_distance=0.3
    )


def lsh_nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each probe's ten nearest neighbors among vectors that collide with it in any of three hash tables."""
    return _find_nearest_neighbors(spark, folder, _draw_planes(3))


def exact_nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each probe's ten exact nearest neighbors, as ground truth for LSH search."""
    return _find_nearest_neighbors(spark, folder, Hyperplanes.exhaustive(DIMENSION))


def lsh_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of candidate probe-vector pairs and the recall for four LSH settings."""
    plane_sets = [
        _draw_planes(3),
        _draw_planes(5),
        _draw_planes(16, 6),
        _draw_planes(32, 8),
    ]
    vectors_df = _read_vectors(spark, folder).drop("rating")
    return similarity.recall_report(
        vectors_df, _read_probes(spark, folder), plane_sets, MAX_DISTANCE
    )


def neighbor_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test vector's rating as the cosine-weighted mean over all its LSH neighbors in the training set."""
    train_df, test_df = random_split(
        _read_vectors(spark, folder).where("rating IS NOT NULL"), "vec_id"
    )
    return predict_from_neighbors(
        train_df, test_df, "vec_id", "rating", _draw_planes(5), MAX_DISTANCE
    )


def lsh_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coverage and RMSE of neighbor-based prediction for four LSH settings and flag the best."""
    train_df, test_df = random_split(
        _read_vectors(spark, folder).where("rating IS NOT NULL"), "vec_id"
    )
    return grid_search(train_df, test_df, "vec_id", "rating", _draw_planes(5)).drop(
        "n_test", "n_predicted"
    )


def lsh_banded_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run `lsh_grid_search` over 8 and 16 hash tables of 12 and 20 bits, adding each setting's candidate count."""
    train_df, test_df = random_split(
        _read_vectors(spark, folder).where("rating IS NOT NULL"), "vec_id"
    )
    plane_sets = [_draw_planes(16, bits) for bits in (12, 20)]
    return search_bits(
        train_df, test_df, "vec_id", "rating", plane_sets, tables=(8, 16)
    ).drop("n_test", "n_predicted")


def _read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.filter_valid_vectors(
        read_table(spark, folder, "review_vectors"), DIMENSION
    )


def _read_probes(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.filter_valid_vectors(
        read_table(spark, folder, "probe_vectors"), DIMENSION
    )


def _draw_planes(tables: int, bits: int = 1) -> Hyperplanes:
    return Hyperplanes.draw(DIMENSION, tables, bits)


def _read_train_test_vectors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    train_df, test_df = random_split(_read_vectors(spark, folder), "vec_id")
    return train_df.selectExpr("vec_id AS train_id", "features"), test_df.selectExpr(
        "vec_id AS test_id", "features"
    )


def _find_nearest_neighbors(
    spark: SparkSession, folder: str, planes: Hyperplanes
) -> DataFrame:
    vectors_df = _read_vectors(spark, folder).drop("rating")
    neighbors_df = similarity.nearest_neighbors(
        vectors_df, "vec_id", _read_probes(spark, folder), "probe_id", planes
    )
    return neighbors_df.select("probe_id", "place", "vec_id", "distance")
