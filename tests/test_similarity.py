import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from tallyweave.operators.vectors import comparison, similarity
from tallyweave.operators.vectors.blocks import Block, BlockComparison
from tallyweave.operators.vectors.comparison import BLOCK_SETTING
from tallyweave.operators.vectors.hyperplanes import Hyperplanes, build_planes_for_tasks
from tallyweave.operators.vectors.lsh import CosineLSH, CosineLSHModel
from tallyweave.plans import joins
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.joins import BROADCAST_SETTING
from tallyweave.queries import vectors, vectors_sql
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    data_folder,
    get_physical_plan,
    run_sql,
    to_tuples,
)
from tests.plans import recorded_plans, watching_actions

PLANES = Hyperplanes(np.array([[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0]]), tables=3, bits=1)
POINTS = {
    "a": [1.0, 0.0],
    "b": [3.0, 4.0],
    "c": [-1.0, 0.0],
    "d": [1.0, 1.0],
    "e": [0.0, 1.0],
}
PAIRING_QUERIES = [
    "vector_pair_distances",
    "lsh_similarity_join",
    "lsh_join_scaled_distance",
    "lsh_banded_self_join",
    "lsh_nearest_neighbors",
    "exact_nearest_neighbors",
    "lsh_index_search",
    "lsh_match_audit",
    "lsh_recall_report",
    "neighbor_rating_predictions",
    "lsh_grid_search",
    "lsh_banded_grid_search",
]


@pytest.fixture(params=["arrays", "ml vectors"])
def points(request, spark):
    if request.param == "arrays":
        return create_small_dataframe(
            spark, POINTS.items(), "name string, features array<double>"
        )
    ml_vectors = {name: Vectors.dense(values) for name, values in POINTS.items()} | {
        "e": Vectors.sparse(2, {1: 1.0})
    }
    return spark.createDataFrame(list(ml_vectors.items()), ["name", "features"])


@pytest.mark.parametrize("name", PAIRING_QUERIES)
def test_small_block_size_does_not_change_results(spark, tables, configure, name):
    num_rows = spark.read.parquet(f"{tables}/review_vectors.parquet").count()
    configure(BLOCK_SETTING, 8 * vectors.DIMENSION * max(num_rows // 50, 2))
    configure(BROADCAST_SETTING, 8 * vectors.DIMENSION * 2)
    query = getattr(vectors, name)
    sql = getattr(vectors_sql, name.upper())
    assert_same_table(query(spark, tables).toArrow(), run_sql(sql, tables))


def test_signatures_treat_zero_dot_product_as_positive(points):
    signatures = [[1, 1, -1], [1, -1, 1], [-1, -1, 1], [1, 1, 1], [1, -1, 1]]
    assert_same_rows(
        CosineLSHModel(PLANES).transform(points).drop("features"),
        zip(POINTS, signatures, strict=True),
    )


def test_similarity_join_requires_collision_and_distance_strictly_below_threshold(
    points, configure
):
    model = CosineLSHModel(PLANES)
    query_df = points.where("name IN ('a', 'c')")
    for block_bytes, broadcast_bytes in [(1 << 20, 1 << 20), (16, 1 << 20), (16, -1)]:
        configure(BROADCAST_SETTING, broadcast_bytes)
        configure(BLOCK_SETTING, block_bytes)
        pairs_df = model.approxSimilarityJoin(points, query_df, 1.0).select(
            "datasetA.name", "datasetB.name", "distCol"
        )
        assert_same_rows(
            pairs_df,
            [
                ("a", "a", 0.0),
                ("b", "a", 0.4),
                ("d", "a", 1 - 0.5**0.5),
                ("c", "c", 0.0),
            ],
        )


def test_nearest_neighbors_keep_all_columns_and_are_sorted_by_distance(points):
    neighbors_df = CosineLSHModel(PLANES).approxNearestNeighbors(
        points, Vectors.dense(2, 0), 9
    )
    assert [row.name for row in neighbors_df.collect()] == ["a", "d", "b", "e"]
    assert neighbors_df.dtypes == [*points.dtypes, ("distCol", "double")]


def test_loaded_pipeline_produces_same_signatures(points, tmp_path):
    stage = (
        CosineLSH()
        .setOutputCol("signs")
        .setNumHashTables(4)
        .setBitsPerTable(2)
        .setSeed(7)
    )
    fitted = Pipeline(stages=[stage]).fit(points)
    fitted.save(f"{tmp_path}/pipeline")
    loaded = PipelineModel.load(f"{tmp_path}/pipeline")
    assert_same_rows(
        loaded.transform(points).drop("features"),
        to_tuples(fitted.transform(points).drop("features")),
    )
    model = loaded.stages[0]
    assert (model.uid, model.getSeed(), model.getNumHashTables()) == (
        fitted.stages[0].uid,
        7,
        4,
    )
    assert np.array_equal(
        model.planes.normals, Hyperplanes.draw(2, 4, 2, seed=7).normals
    )


def test_stage_copies_are_independent(points):
    stage = CosineLSH(numHashTables=3)
    larger_model = stage.copy({stage.numHashTables: 5}).fit(points)
    assert np.array_equal(
        larger_model.planes.normals[:3], stage.fit(points).planes.normals
    )
    assert (
        larger_model.copy().setOutputCol("other").getOutputCol(),
        larger_model.getOutputCol(),
    ) == ("other", "signature")


def test_rejects_invalid_inputs_and_wrong_saved_type(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [("a", [1.0, 0.0]), ("z", [0.0, 0.0])],
        "name string, features array<double>",
    )
    with pytest.raises(TypeError, match="must hold vectors"):
        CosineLSH().setInputCol("name").fit(df)
    with pytest.raises(PySparkException, match="not all zero"):
        CosineLSH().fit(df).transform(df).collect()
    assert CosineLSH().fit(df).setHandleInvalid("skip").transform(df).count() == 1
    CosineLSH().save(f"{tmp_path}/unfitted")
    with pytest.raises(TypeError, match="not a CosineLSHModel"):
        CosineLSHModel.load(f"{tmp_path}/unfitted")


@pytest.fixture
def near(tables):
    return {
        (a, b): distance
        for a, b, distance in to_tuples(run_sql(vectors_sql.NEAR_VECTOR_PAIRS, tables))
    }


def test_close_pairs_have_no_false_positives_and_high_recall(spark, tables, near):
    expected = {
        pair: distance
        for pair, distance in near.items()
        if pair[0] < pair[1] and distance < 0.1
    }
    rows = to_tuples(vectors.close_vector_pairs(spark, tables))
    actual = {(a, b): distance for a, b, distance in rows}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(rows) == len(actual) >= 0.97 * len(expected)
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)


def test_neighbor_lists_have_correct_distances_and_high_recall(spark, tables, near):
    expected = defaultdict(list)
    actual = defaultdict(dict)
    for (key, _), distance in sorted(near.items(), key=lambda item: item[1]):
        expected[key] = [*expected[key], distance][:5]
    rows = to_tuples(vectors.approx_neighbor_lists(spark, tables))
    for key, neighbor, distance in rows:
        assert distance == pytest.approx(near[key, neighbor])
        actual[key][neighbor] = distance
    assert sum(map(len, actual.values())) == len(rows)
    assert max(map(len, actual.values())) <= 5
    assert sum(
        distance <= expected[key][-1] + 1e-9 for key, _, distance in rows
    ) >= 0.93 * sum(map(len, expected.values()))


def test_each_vector_in_large_duplicate_group_gets_k_neighbors(spark):
    df = spark.range(50_000).selectExpr("id", "array(1D, 2D) AS features")
    neighbors_df = similarity.neighbor_lists(df, "id", 2, max_distance=0.3, k=3)
    stats_df = neighbors_df.selectExpr(
        "count(*)",
        "count(DISTINCT id, neighbor_id)",
        "count_if(id = neighbor_id)",
        "max(distance)",
    )
    assert_same_rows(stats_df, [(150_000, 150_000, 0, 0.0)])


def test_hash_bits_and_tables_scale_with_row_count():
    small, large = (
        Hyperplanes.for_recall(8, num_rows, 0.1, 0.99) for num_rows in (10**4, 10**9)
    )
    assert (small.bits, large.bits) == (4, 20)
    assert small.tables < large.tables < 150


def test_close_pairs_emits_each_pair_once_for_duplicates_and_their_neighbors(
    spark, configure
):
    configure(BLOCK_SETTING, 8 * 8 * 1500)
    values = np.random.default_rng(4).integers(-9, 10, size=(2400, 8)).astype(float)
    values[:2100] = values[0]
    values[2100:2200] += 2 * values[0]
    planes = Hyperplanes.draw(8, tables=4, bits=3)
    buckets = planes.buckets(values)
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    expected = np.argwhere(
        np.triu(
            (1 - unit_vectors @ unit_vectors.T < 0.11)
            & (buckets[:, None] == buckets).any(axis=2),
            1,
        )
    )

    df = create_small_dataframe(
        spark, enumerate(values), "id int, features array<double>"
    )
    actual = (
        similarity.close_pairs(df, "id", planes, 0.11).orderBy("id_a", "id_b").toArrow()
    )
    assert np.array_equal(np.column_stack([actual["id_a"], actual["id_b"]]), expected)


def test_recall_stays_high_when_few_dimensions_dominate(spark):
    noise = np.random.default_rng(0).choice([-1 / 64, 1 / 64], size=(2500, 1, 128))
    values = np.repeat(noise, 2, axis=1)
    rng = np.random.default_rng(1)
    for pair in values:
        pair[:, rng.choice(128, 2, replace=False)] = [[2, 1.5], [1.5, 2]]
    values = values.reshape(-1, 128)
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    distances = 1 - unit_vectors @ unit_vectors.T + np.eye(len(unit_vectors))
    df = create_small_dataframe(
        spark, enumerate(values), "id int, features array<double>"
    )
    assert (
        similarity.find_close_pairs(df, "id", 128, 0.1).count()
        >= 0.99 * (distances < 0.1).sum() / 2
    )
    assert (
        similarity.neighbor_lists(df, "id", 128, 0.3).count()
        >= 0.99 * (distances < 0.3).sum(1).clip(max=5).sum()
    )


def test_near_duplicates_shuffle_few_pairs_and_small_bucket_arrays(spark, monkeypatch):
    original_map_tiles = comparison.map_tiles_within
    shuffle_stats = {}

    def spy_map_tiles(members_df, *args):
        pairs_df = original_map_tiles(members_df, *args)
        shuffle_stats.update(
            buckets=members_df.selectExpr("max(size(buckets))").first()[0],
            pairs=pairs_df.count(),
        )
        return pairs_df

    monkeypatch.setattr(comparison, "map_tiles_within", spy_map_tiles)
    values = 1 + np.random.default_rng(0).normal(scale=1e-4, size=(2000, 128))
    df = create_small_dataframe(
        spark, enumerate(values), "id int, features array<double>"
    )
    assert similarity.neighbor_lists(df, "id", 128, 0.3).count() == 10_000
    assert shuffle_stats["buckets"] == 2 and shuffle_stats["pairs"] <= 10_000


def test_train_side_is_not_shuffled_when_test_side_can_be_broadcast(spark):
    plan = get_physical_plan(vectors.lsh_similarity_join(spark, data_folder("sf0.1")))
    assert "review_vectors" in plan and "Exchange" not in plan


@pytest.mark.parametrize("pushed", [True, False])
def test_index_search_pushes_down_bucket_filters_only_within_key_limit(
    spark, monkeypatch, pushed
):
    data_dir = data_folder("sf0.001")
    monkeypatch.setattr(joins, "MOST_PUSHED_KEYS", 10_000 if pushed else 3)
    with watching_actions(), recorded_plans() as plans:
        actual = vectors.lsh_index_search(spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(vectors_sql.LSH_INDEX_SEARCH, data_dir))
    for filter_pattern in (
        r"PartitionFilters: \[\(+table_no#\d+ = .*PushedFilters: \[[^\]]*In\(bucket",
        r"In\(vec_id",
    ):
        assert any(re.search(filter_pattern, plan) for plan in plans) == pushed


def test_similarity_join_adds_missing_signatures_and_supports_scaled_metric(points):
    model = CosineLSHModel(PLANES)
    query_df = points.where("name = 'b'").selectExpr("*", "'own' AS signature")
    pairs_df = model.approxSimilarityJoin(
        points.where("name = 'a'"), query_df, 0.5, metric="scaled"
    )
    actual_df = pairs_df.selectExpr(
        "datasetA.signature AS added", "datasetB.signature", "distCol"
    )
    assert_same_rows(actual_df, [([1, 1, -1], "own", 1 - 3.0 * 5)])
    with pytest.raises(ValueError, match="metric"):
        model.approxSimilarityJoin(points, query_df, 0.5, metric="euclidean")


def test_block_comparison_computes_exact_distances_without_copying_vector_per_pair():
    class IndexTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            gather_sizes.append(np.size(indices))
            return np.asarray(self)[indices]

    def make_block(values, array_type):
        norms = np.linalg.norm(values.astype(float), axis=1)
        unit_vectors = (values / norms[:, None]).astype(np.float32)
        return Block(
            None,
            values.view(array_type),
            norms,
            unit_vectors,
            np.zeros((len(values), 1), int),
        )

    values = np.random.default_rng(0).normal(size=(8100, 128)).astype(np.float32)
    gather_sizes = []
    left = make_block(values[100:], np.ndarray)
    right = make_block(values[:100], IndexTrackingArray)
    pairs = BlockComparison(left, right).closer_than(0.8)
    distances = (
        1
        - (values[:100] / right.norms[:, None]) @ (values[100:] / left.norms[:, None]).T
    )
    assert pairs.distance == pytest.approx(distances[distances < 0.8], abs=1e-14)
    assert sum(gather_sizes) <= 100


def test_neighbor_lists_limit_shuffle_replication_and_maintain_recall(
    spark, monkeypatch
):
    original_map_tiles = comparison.map_tiles_within
    shuffle_row_counts = []

    def spy_map_tiles(members_df, *args):
        shuffle_row_counts.append(members_df.count())
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(comparison, "map_tiles_within", spy_map_tiles)
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(20_000, 96, 2))).Q
    values = (
        (bases @ [[1, 0.71], [0, (1 - 0.71**2) ** 0.5]])
        .transpose(0, 2, 1)
        .reshape(-1, 96)
        .astype(np.float32)
    )
    df = create_small_dataframe(
        spark, enumerate(values), "id int, features array<float>"
    )
    actual = to_tuples(similarity.neighbor_lists(df, "id", 96, 0.3))
    assert all(
        neighbor == key ^ 1 and abs(distance - 0.29) < 1e-6
        for key, neighbor, distance in actual
    )
    assert len(actual) >= 0.95 * len(values) and shuffle_row_counts == [6 * len(values)]


def test_nested_planes_emit_each_pair_once_when_duplicates_span_tiles(spark, configure):
    configure(BLOCK_SETTING, 8 * 32 * 20)
    values = np.random.default_rng(2).normal(size=(1000, 32))
    values[:700] = values[0]
    df = create_small_dataframe(
        spark, enumerate(values), "id int, features array<double>"
    )
    planes = build_planes_for_tasks(32, 40_000, 40_000, 0.3, 0.95)
    actual = (
        similarity.close_pairs(df, "id", planes, 0.05).orderBy("id_a", "id_b").toArrow()
    )
    assert planes.inner and np.array_equal(
        [actual["id_a"], actual["id_b"]], np.triu_indices(700, 1)
    )
