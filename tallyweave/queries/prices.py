"""Queries that compute counts, means and variances of prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date, trunc

from tallyweave.jobs import prices
from tallyweave.operators import moments
from tallyweave.plans.workspace import generate_folder_path
from tallyweave.sources.lines import head_lines, tail_lines
from tallyweave.sources.numeric import parse_numbers
from tallyweave.sources.tables import read_table, table_path

PREVIEW_LINES = 3


def price_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mean price as text and read it back, with counts of valid prices and rejected lines."""
    return prices.mean_price(
        spark,
        table_path(folder, "price_lines"),
        generate_folder_path(spark, "mean"),
        strict=False,
    )


def price_variance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the population variance as text and read it back, with counts of valid prices and rejected lines."""
    return prices.price_variance(
        spark,
        table_path(folder, "price_lines"),
        generate_folder_path(spark, "variance"),
        strict=False,
    )


def price_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import price lines into a typed table and a quarantine, returning each line's file position, price and status."""
    return prices.import_prices(
        spark, table_path(folder, "price_lines"), generate_folder_path(spark, "prices")
    )


def file_head_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three lines of each price file."""
    return head_lines(read_table(spark, folder, "price_lines"), PREVIEW_LINES)


def file_tail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last three lines of each price file with their original line numbers."""
    return tail_lines(read_table(spark, folder, "price_lines"), PREVIEW_LINES)


def price_chunk_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each price file into a summary that can be merged later without rereading the file."""
    return prices.summarize_price_files(
        spark,
        table_path(folder, "price_lines"),
        generate_folder_path(spark, "summaries"),
    )


def price_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-feed and overall moments using only the chunk summaries."""
    summaries_df = prices.parse_unique_summaries(
        read_table(spark, folder, "summary_lines")
    ).withColumn("chunks", lit(1))
    return moments.merge_by_level(
        summaries_df, {"feed": ["feed_id"], "all": []}, "scope", totals=["chunks"]
    )


def price_moments_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, monthly and all-time moments per feed, reading prices once and rolling up the daily summaries."""
    daily_df = _compute_daily_summaries(spark, folder).withColumn(
        "month", trunc("price_date", "month")
    )
    levels = {
        "day": ["feed_id", "price_date"],
        "month": ["feed_id", "month"],
        "feed": ["feed_id"],
    }
    return moments.merge_by_level(daily_df, levels).selectExpr(
        "level",
        "feed_id",
        "coalesce(price_date, month) AS period_start",
        "n",
        "mean",
        "variance",
    )


def price_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the price lines into the historical per-feed statistics in two batches and return the stored result."""
    summaries_path = table_path(folder, "summary_lines")
    lines_path = table_path(folder, "price_lines")
    return prices.update_feed_statistics(
        spark,
        summaries_path,
        lines_path,
        generate_folder_path(spark, "feed_statistics"),
    )


def price_running_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feed's cumulative moments at the end of every day on which it has prices."""
    return moments.compute_cumulative_summaries(
        _compute_daily_summaries(spark, folder),
        ["feed_id"],
        "price_date",
        own_count="day_n",
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices more than three standard deviations from their feed's mean."""
    return moments.find_outliers(
        _read_prices(spark, folder).select("line_id", "feed_id", "price"),
        "price",
        ["feed_id"],
    )


def sampled_price_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean price and its standard error, parsing only a 5% sample of the lines."""
    return moments.estimate_mean(_read_prices(spark, folder), "price", key="line_id")


def _read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return parse_numbers(read_table(spark, folder, "price_lines"), "price")


def _compute_daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    prices_df = (
        _read_prices(spark, folder)
        .where("priced_at IS NOT NULL")
        .withColumn("price_date", to_date("priced_at"))
    )
    return moments.summarize(prices_df, "price", ["feed_id", "price_date"]).where(
        "n > 0"
    )
