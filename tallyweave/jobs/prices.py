"""Jobs that process headerless price files with one number per line."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tallyweave.functions.aggregates import moments
from tallyweave.functions.numbers import is_blank
from tallyweave.operators.moments import merge_summaries, summarize
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint, generate_unique_name
from tallyweave.sources.batched import SnapshotTable
from tallyweave.sources.lines import add_line_numbers, read_lines
from tallyweave.sources.numeric import parse_numbers, parse_summaries
from tallyweave.sources.tables import write_table, write_text

_HISTORY_DIR = "history"
_DELIVERY_COLUMNS = ["file_name", "arrived_at"]
_FEED_PARTITIONS = 16


def mean_price(
    spark: SparkSession, input_path: str, output_folder: str, strict: bool = True
) -> DataFrame:
    """Write the mean price as one line of text. Returns `n`, the `mean` read back from the output, and `rejected`.

    Invalid lines fail the job if `strict` is set; otherwise they are skipped and counted as rejected.
    """
    return _write_statistic(spark, "mean", input_path, output_folder, strict)


def price_variance(
    spark: SparkSession, input_path: str, output_folder: str, strict: bool = True
) -> DataFrame:
    """Write the population variance of all prices as one line of text. Otherwise behaves like `mean_price`."""
    return _write_statistic(spark, "variance", input_path, output_folder, strict)


def import_prices(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Parse price files into a typed table and a quarantine, and return each line's position, `price` and `status`.

    Both are written in one pass, as the partitions `outcome=accepted` and `outcome=quarantined`. The status is `ok`,
    `blank` or `malformed`, and quarantined lines retain their raw text.
    """
    lines = add_line_numbers(
        read_lines(spark, input_path).select("line_id", "file_name", "line")
    )
    is_valid = isnotnull("price")
    validated_lines = parse_numbers(lines, "price").select(
        "line_id",
        "file_name",
        "line_no",
        "price",
        when(is_valid, "ok")
        .when(is_blank("line"), "blank")
        .otherwise("malformed")
        .alias("status"),
        when(~is_valid, col("line")).alias("line"),
        when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )
    return write_table(validated_lines, output_folder, "outcome").drop(
        "line", "outcome"
    )


def summarize_price_files(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Write a `count mean variance` line for each file with valid prices, and return the summaries by `file_name`."""
    prices = parse_numbers(read_lines(spark, input_path), "price")
    summaries = checkpoint(summarize(prices, "price", ["file_name"]).where("n > 0"))
    write_text(summaries.drop("file_name"), output_folder)
    return summaries


def update_feed_statistics(
    spark: SparkSession,
    summaries_path: str,
    prices_path: str,
    table_folder: str,
    batches: int = 2,
) -> DataFrame:
    """Incrementally update per-feed statistics from Parquet archives of historical summaries and new price lines.

    Lines are merged in `batches` equal arrival-time windows. Data processed by an earlier run is skipped.
    """
    statistics = FeedStatistics(spark, table_folder)
    statistics.store_history(spark.read.parquet(summaries_path))
    lines = spark.read.parquet(prices_path)
    start_time, end_time = lines.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).collect()[0]
    if start_time is not None:
        for batch in range(1, batches):
            statistics.merge_arrivals(
                lines, until=start_time + (end_time - start_time) * batch / batches
            )
    statistics.merge_arrivals(lines)
    return statistics.read()


def parse_unique_summaries(
    summary_lines: DataFrame, require_variance: bool = False
) -> DataFrame:
    """Parse the valid chunk summaries in `summary_lines` and deduplicate redelivered chunks."""
    return parse_summaries(summary_lines, require_variance).distinct()


class FeedStatistics:
    """A table of `n`, `new_n`, `mean` and `variance` per `feed_id`, updated incrementally without rereading old prices.

    Each commit also records a high-water mark (the last merged line) per delivered file. As a result, late-arriving
    files are always included, updates are idempotent, and an interrupted run can be resumed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path)

    def read(self) -> DataFrame:
        """Return the current statistics; `new_n` counts the prices merged since the historical backfill."""
        return (
            self._table.read()
            .where("last_line IS NULL")
            .select("feed_id", "n", "new_n", "mean", "variance")
        )

    def store_history(self, summary_lines: DataFrame) -> None:
        """Backfill the summaries of historical chunks whose raw prices are no longer available."""
        history = parse_unique_summaries(summary_lines, require_variance=True)
        empty_offsets = create_small_dataframe(
            history.sparkSession,
            [],
            "file_name string, arrived_at timestamp_ntz, last_line bigint",
        )
        self._merge(
            history.selectExpr("feed_id", "n", "0L AS new_n", "mean", "variance"),
            empty_offsets,
            _HISTORY_DIR,
        )

    def merge_arrivals(
        self, price_lines: DataFrame, until: datetime | None = None
    ) -> None:
        """Merge unprocessed lines, optionally limited to those that arrived at or before `until`."""
        lines = price_lines.withColumn(
            "arrived_at", col("arrived_at").cast("timestamp_ntz")
        )
        if until is not None:
            lines = lines.where(
                col("arrived_at") <= lit(until.isoformat()).cast("timestamp_ntz")
            )
        if self._table.exists():
            offsets = (
                self._table.read()
                .where("last_line IS NOT NULL")
                .select(*_DELIVERY_COLUMNS, "last_line")
            )
            lines = (
                LookupTable(offsets, _DELIVERY_COLUMNS)
                .join(lines, "left")
                .where("last_line IS NULL OR line_id > last_line")
            )
        grouped_prices = parse_numbers(lines, "price").groupBy(
            "feed_id", *_DELIVERY_COLUMNS
        )
        file_stats = checkpoint(
            grouped_prices.agg(*moments("price"), F.max("line_id").alias("last_line"))
        )
        if not file_stats.isEmpty():
            summaries = file_stats.where("n > 0").selectExpr(
                "feed_id", "n", "n AS new_n", "mean", "variance"
            )
            self._merge(
                summaries,
                file_stats.select(*_DELIVERY_COLUMNS, "last_line"),
                generate_unique_name("arrivals"),
            )

    def _merge(self, summaries: DataFrame, file_offsets: DataFrame, label: str) -> None:
        def merge_rows(df: DataFrame) -> DataFrame:
            feed_stats = merge_summaries(
                df.where("last_line IS NULL"), ["feed_id"], totals=["new_n"]
            )
            offsets = (
                df.where("last_line IS NOT NULL")
                .groupBy(*_DELIVERY_COLUMNS)
                .agg(F.max("last_line").alias("last_line"))
            )
            return feed_stats.unionByName(offsets, allowMissingColumns=True)

        # Partition feeds by hash and file offsets by arrival month, so a batch rewrites only the affected partitions.
        month_sql = "coalesce(year(arrived_at) * 100 + month(arrived_at), -1)"
        partition = expr(
            f"if(last_line IS NULL, pmod(xxhash64(feed_id), {_FEED_PARTITIONS}), {month_sql})"
        )
        self._table.merge(
            summaries.unionByName(file_offsets, allowMissingColumns=True),
            partition,
            merge_rows,
            label,
        )


def _write_statistic(
    spark: SparkSession, name: str, input_path: str, output_folder: str, strict: bool
) -> DataFrame:
    prices = parse_numbers(read_lines(spark, input_path), "price", strict)
    n, value, n_rejected = (
        summarize(prices, "price", missing="rejected")
        .select("n", name, "rejected")
        .collect()[0]
    )
    output_df = write_text(
        create_small_dataframe(spark, [(value,)], f"{name} double"), output_folder
    )
    return output_df.selectExpr(f"{n}L AS n", name, f"{n_rejected}L AS rejected")
