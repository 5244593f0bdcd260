"""Incremental statistics over a stream of price lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, to_date, unix_date, xxhash64

from tallyweave.functions.aggregates import moments
from tallyweave.operators.moments import merge_summaries, summarize
from tallyweave.sources.batched import SnapshotTable
from tallyweave.sources.numeric import parse_numbers
from tallyweave.streaming.job import StreamJob, stream_to_table

_FEED_PARTITIONS = 16


def track_feeds(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain running `n`, `mean`, `variance` and `rejected` statistics per `feed_id`.

    The table is hash-partitioned by feed, and each batch's summaries are merged into the affected partitions.
    """

    def merge_feed_stats(summaries: DataFrame) -> DataFrame:
        return merge_summaries(summaries, ["feed_id"], totals=["rejected"])

    def write_batch(table: SnapshotTable, batch: DataFrame, label: str) -> None:
        feed_stats = summarize(batch, "price", ["feed_id"], missing="rejected")
        table.merge(
            feed_stats,
            pmod(xxhash64("feed_id"), lit(_FEED_PARTITIONS)),
            merge_feed_stats,
            label,
        )

    return stream_to_table(
        parse_numbers(lines, "price").select("feed_id", "price"),
        folder,
        SnapshotTable,
        write_batch,
    )


def track_feed_days(
    lines: DataFrame, folder: str, allowed_delay: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Maintain the moments of on-time prices per feed and `price_date`, counting late prices in `n_late`.

    A price is late if it arrives more than `allowed_delay` after its event time. Daily windows are never finalized, so
    a watermark cannot bound Spark's state; each batch's summaries are merged into the affected date partitions instead.
    """
    keys = ["feed_id", "price_date"]
    is_late = col("arrived_at") - col("priced_at") > lit(allowed_delay)
    prices = parse_numbers(lines.where("priced_at IS NOT NULL"), "price").select(
        "feed_id",
        to_date("priced_at").alias("price_date"),
        "price",
        is_late.alias("late"),
    )

    def merge_daily_stats(summaries: DataFrame) -> DataFrame:
        return merge_summaries(summaries, keys, totals=["n_late"]).select(
            *keys, "n", "n_late", "mean", "variance"
        )

    def write_batch(table: SnapshotTable, batch: DataFrame, label: str) -> None:
        daily_stats = batch.groupBy(*keys).agg(
            *moments(expr("if(late, NULL, price)")),
            expr("count(price) FILTER (WHERE late) AS n_late")
        )
        table.merge(
            daily_stats.where("n + n_late > 0"),
            unix_date("price_date"),
            merge_daily_stats,
            label,
        )

    return stream_to_table(prices, folder, SnapshotTable, write_batch)
