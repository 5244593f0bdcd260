from collections import Counter
from itertools import combinations_with_replacement, product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyweave.plans import joins
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.joins import (
    BROADCAST_SETTING,
    LookupTable,
    fits_broadcast,
    join_many_to_many,
)
from tallyweave.plans.tiles import (
    compute_grid_shape,
    map_grid,
    map_tiles_between,
    map_tiles_within,
)
from tallyweave.plans.workspace import generate_folder_path, get_shared_folder
from tallyweave.sources.numeric import parse_numbers
from tests.compare import assert_same_rows, get_physical_plan, to_tuples

KEYS = ["hot"] * 20 + [None] * 3 + ["a", "b", "unknown"]
VALUES = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}
TILE_SCHEMA = "a bigint, b bigint, tile_rows bigint"


def test_generated_paths_are_under_checkpoint_dir(spark):
    assert generate_folder_path(spark, "example").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_filter_does_not_duplicate_parse_expression(spark):
    lines_df = spark.range(5).selectExpr("string(id) AS line")
    assert (
        get_physical_plan(
            parse_numbers(lines_df, "price").where("price > 1 AND price < 4")
        ).count("RLIKE")
        == 1
    )


def test_broadcasts_are_limited_by_bytes_not_rows(spark, configure):
    configure(BROADCAST_SETTING, 1000)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 1000) AS text"))
    assert not fits_broadcast(spark.range(1).selectExpr("sequence(1, 200) AS numbers"))


@pytest.mark.parametrize("weight", [None, "value"])
def test_lookup_join_is_null_safe(spark, any_size, weight):
    df = create_small_dataframe(spark, [(key,) for key in KEYS], "key string")
    lookup = LookupTable(
        create_small_dataframe(spark, VALUES.items(), "key string, value int"),
        ["key"],
        weight,
    )
    assert_same_rows(
        lookup.join(df), [(key, VALUES[key]) for key in KEYS if key in VALUES]
    )
    assert_same_rows(lookup.join(df, "left"), [(key, VALUES.get(key)) for key in KEYS])
    assert_same_rows(lookup.join(df, "anti"), [("unknown",)])
    assert ("SortMergeJoin" in get_physical_plan(lookup.join(df))) == (
        any_size == "large"
    )


@pytest.mark.parametrize(("first_key", "how"), [(0, "inner"), (1, "left"), (1, "anti")])
def test_large_lookup_join_avoids_skew_for_matched_and_unmatched_hot_keys(
    spark, configure, first_key, how
):
    configure(BROADCAST_SETTING, 1000)
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = LookupTable(spark.range(first_key, 300_000).toDF("key"), ["key"]).join(
        df, how
    )
    partition_counts_df = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .groupBy("task")
        .agg(expr("count_if(key = 0)"))
    )
    hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert (sum(hot_key_counts), max(hot_key_counts)) == (100_000, 12_500)


def test_hot_entries_over_byte_limit_fall_back_to_shuffle_join(
    spark, configure, monkeypatch
):
    configure(BROADCAST_SETTING, -1)
    monkeypatch.setattr(joins, "HOT_BYTES", 2500)
    lookup = LookupTable(
        spark.range(5).selectExpr("id AS key", "repeat('x', 1000) AS value"), ["key"]
    )
    df = spark.range(100).selectExpr("least(id % 10, 3) AS key")
    hot_keys = [row.key for row in lookup._hot_entries(df).collect()]
    assert (len(hot_keys), hot_keys[0], lookup.join(df).count()) == (2, 3, 100)


def test_many_to_many_join_returns_each_match_once(spark, any_size):
    right_rows = [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)]
    left_df = create_small_dataframe(spark, enumerate(KEYS), "id int, key string")
    joined_df = join_many_to_many(
        left_df,
        create_small_dataframe(spark, right_rows, "key string, value int"),
        ["key"],
        "id",
    )
    assert_same_rows(
        joined_df,
        [
            (i, key, value)
            for i, key in enumerate(KEYS)
            for right_key, value in right_rows
            if key == right_key
        ],
    )


def members(spark):
    return spark.range(300).selectExpr(
        "id", "if(id < 200, 0, id % 40) AS cell", "xxhash64(id) AS spread"
    )


def get_cell_id(member_id):
    return 0 if member_id < 200 else member_id % 40


def make_pair_lister():
    def list_pairs(cell, left, right):
        left_ids = left["id"].to_pylist()
        pairs = (
            combinations_with_replacement(left_ids, 2)
            if right is None
            else product(left_ids, right["id"].to_pylist())
        )
        tile_rows = left.num_rows + (0 if right is None else right.num_rows)
        yield pa.RecordBatch.from_pylist(
            [{"a": a, "b": b, "tile_rows": tile_rows} for a, b in pairs]
        )

    return list_pairs


def test_map_tiles_between_splits_skewed_cell_and_emits_each_pair_once(spark):
    df = members(spark).selectExpr("*", "id % 3 > 0 AS is_left")
    actual = to_tuples(
        map_tiles_between(df, 20, make_pair_lister(), StructType.fromDDL(TILE_SCHEMA))
    )
    expected = [
        (a, b)
        for a, b in product(range(300), repeat=2)
        if a % 3 and not b % 3 and get_cell_id(a) == get_cell_id(b)
    ]
    assert Counter((a, b) for a, b, _ in actual) == Counter(expected)
    assert max(size for _, _, size in actual) < 70


def test_map_tiles_within_emits_each_pair_in_a_cell_once(spark):
    actual = to_tuples(
        map_tiles_within(
            members(spark), 20, make_pair_lister(), StructType.fromDDL(TILE_SCHEMA)
        )
    )
    expected = [
        (a, b)
        for a, b in combinations_with_replacement(range(300), 2)
        if get_cell_id(a) == get_cell_id(b)
    ]
    assert Counter((min(a, b), max(a, b)) for a, b, _ in actual) == Counter(expected)
    assert max(size for _, _, size in actual) < 70


def test_map_grid_emits_each_pair_once_and_buffers_only_right_block(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    list_pairs = make_pair_lister()

    def stream_pairs(streamed_batches, buffered_batches):
        for batch in streamed_batches:
            yield from list_pairs(0, batch, pa.concat_batches(buffered_batches))

    df = spark.range(300).selectExpr("id", "id AS spread", "id % 3 > 0 AS is_left")
    actual = to_tuples(
        map_grid(df, (2, 5), stream_pairs, StructType.fromDDL(TILE_SCHEMA))
    )
    expected = [(a, b) for a, b in product(range(300), repeat=2) if a % 3 and not b % 3]
    assert Counter((a, b) for a, b, _ in actual) == Counter(expected)
    assert max(size for _, _, size in actual) == 20 + 7


@pytest.mark.parametrize("right_rows", [20_000, 200_000, 1_200_000, 50_000_000])
def test_grid_shape_uses_all_cores_with_bounded_block_size(right_rows):
    left_blocks, right_blocks = compute_grid_shape(
        4 * right_rows, right_rows, held_rows=200_000, cores=12
    )
    tile_count = left_blocks * right_blocks
    assert (
        right_rows / right_blocks <= 200_000 and -tile_count % 12 <= 0.01 * tile_count
    )
