"""Popularity rankings and statistics for tags and tagged items.

Input rows have an array column `tags`, as produced by `functions.text.split_tags`. Items are ranked as distinct
(name, amount) pairs, so duplicate rows or tags never cause an item to be ranked twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from tallyweave.operators.ranking import amount_desc_name_asc, top_k, top_k_per_group
from tallyweave.plans.generators import unnest
from tallyweave.plans.joins import join_null_safe


def explode_tags(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `tags` into one row per occurrence, with `keep_cols`, `tag_no` (1-based array position) and `tag`."""
    return unnest(df, "tags", "position", "tag").select(
        *keep_cols, expr("position + 1 AS tag_no"), "tag"
    )


def count_tags(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each tag per group as `tag_count`."""
    return explode_tags(df, *by).groupBy(*by, "tag").agg(count("*").alias("tag_count"))


def top_tags(counts: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent tags in the output of `count_tags`, with their rank in `place`."""
    return top_k(counts, amount_desc_name_asc("tag_count", "tag"), k).select(
        "place", "tag", "tag_count"
    )


def top_tags_per_group(df: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return each group's `k` most frequent tags, with their `share` of all tag occurrences in the group."""
    counts = count_tags(df, by)
    totals = counts.groupBy(*by).agg(F.sum("tag_count").alias("total"))
    top_counts = top_k_per_group(
        counts, by, amount_desc_name_asc("tag_count", "tag"), k
    )
    share = (col("tag_count") / col("total")).alias("share")
    return join_null_safe(top_counts, totals, by).select(
        *by, "place", "tag", "tag_count", share
    )


def top_with_tag(
    df: DataFrame, tag: str, name: str, amount: str, k: int = 10
) -> DataFrame:
    """Return the top `k` (name, amount) pairs by amount among rows with an exact match for `tag`."""
    return _top_pairs(df.where(array_contains("tags", tag)), name, amount, k)


def top_in_top_tags(
    df: DataFrame, name: str, amount: str, n_tags: int = 10, k: int = 10
) -> DataFrame:
    """Return the overall top `k` (name, amount) pairs among rows with any of the `n_tags` most frequent tags."""
    frequent_tags = top_tags(count_tags(df), n_tags).agg(collect_list("tag")).scalar()
    return _top_pairs(df.where(arrays_overlap("tags", frequent_tags)), name, amount, k)


def top_per_top_tag(
    df: DataFrame, name: str, amount: str, n_tags: int = 10, k: int = 10
) -> DataFrame:
    """Return the top `k` (name, amount) pairs by amount for each of the `n_tags` most frequent tags."""
    frequent_tags = broadcast(top_tags(count_tags(df), n_tags).drop("place"))
    entries = explode_tags(df, name, amount).join(frequent_tags, "tag")
    return _rank_pairs_per_group(entries, ["tag", "tag_count"], name, amount, k).select(
        "tag", "place", "tag_count", name, amount
    )


def top_per_group_and_tag(
    df: DataFrame, by: Sequence[str], name: str, amount: str, k: int = 10
) -> DataFrame:
    """Return the top `k` (name, amount) pairs by amount for each combination of group and tag."""
    return _rank_pairs_per_group(
        explode_tags(df, *by, name, amount), [*by, "tag"], name, amount, k
    )


def tag_statistics(df: DataFrame, owner_col: str, amount: str) -> DataFrame:
    """Compute `occurrences`, distinct `owners`, `max_amount` and `mean_amount` per tag.

    A row's amount is counted once per tag, even if the tag is repeated in that row.
    """
    with_sorted_tags = df.select(owner_col, amount, sort_array("tags").alias("tags"))
    occurrences = explode_tags(with_sorted_tags, owner_col, amount, "tags")
    is_first_in_row = expr("tag IS DISTINCT FROM get(tags, tag_no - 2)")
    return (
        occurrences.select(
            "tag", owner_col, when(is_first_in_row, col(amount)).alias(amount)
        )
        .groupBy("tag")
        .agg(
            count("*").alias("occurrences"),
            count_distinct(owner_col).alias("owners"),
            F.max(amount).alias("max_amount"),
            avg(amount).alias("mean_amount"),
        )
    )


def estimate_distinct_owners(
    df: DataFrame, owner_col: str, precision: int = 13
) -> DataFrame:
    """Compute an `estimate` of each tag's distinct non-null owners using a theta sketch of 2^`precision` hashes.

    Counts below that size are exact. Above it the standard error is 2^(-precision / 2), about 1% by default.
    """
    occurrences = explode_tags(
        df.where(isnotnull(owner_col)).withColumn(owner_col, xxhash64(owner_col)),
        owner_col,
    )
    estimate = theta_sketch_estimate(theta_sketch_agg(owner_col, precision))
    return occurrences.groupBy("tag").agg(estimate.alias("estimate"))


def _top_pairs(df: DataFrame, name: str, amount: str, k: int) -> DataFrame:
    return (
        df.select(name, amount)
        .distinct()
        .orderBy(*amount_desc_name_asc(amount, name))
        .limit(k)
    )


def _rank_pairs_per_group(
    entries: DataFrame, by: Sequence[str], name: str, amount: str, k: int
) -> DataFrame:
    distinct_pairs = entries.select(*by, name, amount).distinct()
    return top_k_per_group(
        distinct_pairs, by, amount_desc_name_asc(amount, name), k
    ).select(*by, "place", name, amount)
