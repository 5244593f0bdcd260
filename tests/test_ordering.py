import math
import random

import pytest
from tallyweave.operators.ordering import (
    number_rows,
    ordered_folds,
    ordered_split,
    train_size,
)
from tallyweave.operators.ranking import top_k_per_group
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows, get_physical_plan, to_tuples

KEYS = sorted(
    {
        -(2**63),
        2**63 - 1,
        *range(-3, 3),
        *range(65_530, 65_540),
        *(7**power for power in range(22)),
    }
)


def make_shuffled_dataframe(spark, rows, schema):
    return create_small_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), schema
    ).repartition(3)


def test_rows_are_numbered_per_group_regardless_of_key_distribution(spark):
    groups = {"all": KEYS, "some": KEYS[::4], "one": KEYS[:1]}
    df = make_shuffled_dataframe(
        spark,
        [(name, key) for name, keys in groups.items() for key in keys],
        "name string, key bigint",
    )
    expected = [
        (name, key, row_number)
        for name, keys in groups.items()
        for row_number, key in enumerate(keys, 1)
    ]
    assert_same_rows(number_rows(df, ["key"], by=["name"], start=1), expected)


def test_large_table_is_numbered_across_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(spark.range(0, 900_000, 3), ["id"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    correct_count, partition_count = numbered_df.selectExpr(
        "count_if(id = 3 * row_no)", "count(DISTINCT task)"
    ).first()
    assert correct_count == 300_000
    assert partition_count > 3


@pytest.mark.parametrize("size", [0, 1, 3, len(KEYS)])
def test_splits_and_folds_follow_the_key_order(spark, size):
    keys = KEYS[len(KEYS) - size :]
    df = make_shuffled_dataframe(spark, [(key,) for key in keys], "key bigint")
    split_index = size * 4 // 5
    assert_same_rows(
        ordered_split(df, "key"),
        [(key, "train" if i < split_index else "test") for i, key in enumerate(keys)],
    )
    assert_same_rows(
        ordered_folds(df, "key", 5),
        [(key, 5 * i // size) for i, key in enumerate(keys)],
    )


def test_ordered_split_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(ordered_split(spark.range(100), "id"))


def test_train_size_is_exact():
    assert (
        train_size(442, 0.8),
        train_size(100, 0.29),
        train_size(10**18 + 5, 0.8),
    ) == (353, 29, 8 * 10**17 + 4)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "2, Partial" in get_physical_plan(
        top_k_per_group(
            spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 2
        )
    )
