"""Upsert records into a table that may contain duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit, max_by, struct, when

from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row by `order_by` for each non-null key. Uses aggregation so hot keys are reduced map-side."""
    latest = max_by(struct(*df.columns), struct(*order_by))
    return (
        df.where(isnotnull(key))
        .groupBy(key)
        .agg(latest.alias("_latest"))
        .select("_latest.*")
    )


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge `changes` into `target`. Each change replaces all rows with its key, or is inserted if none match.

    `changes` must have one row per non-null key. Every output row has an `outcome`: `kept`, `updated` or `inserted`.
    """
    changes = checkpoint(changes)
    match_counts = (
        target.groupBy(key)
        .agg(count("*").alias("_replaced"))
        .join(changes, key, "semi")
    )
    matched_keys = LookupTable(match_counts, [key])
    unchanged = matched_keys.join(target, "anti").withColumn("outcome", lit("kept"))
    outcome = when(isnull("_replaced"), "inserted").otherwise("updated")
    return unchanged.unionByName(
        changes.join(matched_keys.table, key, "left").select(
            *target.columns, outcome.alias("outcome")
        )
    )
