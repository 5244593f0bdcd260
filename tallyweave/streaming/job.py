"""Helpers for starting streaming jobs and writing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyweave.sources.batched import BatchedTable, SnapshotTable

Table = TypeVar("Table", bound=BatchedTable)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a `result` callable that reads its current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every `interval`."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def read_parquet_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory. At least one file must already exist for schema inference."""
    schema = spark.read.parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stream_to_files(stream: DataFrame, folder: str) -> StreamJob:
    """Append the stream to Parquet files. The file sink's metadata log provides exactly-once semantics."""
    output_path = f"{folder}/result"
    writer = stream.writeStream.format("parquet").options(
        path=output_path, checkpointLocation=f"{folder}/progress"
    )
    return StreamJob(
        writer,
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(output_path),
    )


def stream_to_table(
    stream: DataFrame,
    folder: str,
    table_cls: type[Table],
    write_batch: Callable[[Table, DataFrame, str], None],
    mode: str = "append",
) -> StreamJob:
    """Call `write_batch(table, batch, label)` for each uncommitted micro-batch. The callback must commit `label`."""
    table = table_cls(stream.sparkSession, f"{folder}/result")

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if label in table.labels():
            # Spark replays batches missing from its commit log, and only rebuilds its state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(table, batch, label)

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_if_uncommitted)
    return StreamJob(
        writer.option("checkpointLocation", f"{folder}/progress"), table.read
    )


def stream_to_top_k(
    counts: DataFrame,
    folder: str,
    key_col: str,
    count_col: str,
    select_top_k: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Maintain the top-k rows of a streaming count per `key_col`, as chosen by `select_top_k`.

    Counts never decrease, so only the previous top-k and the keys updated in the current batch need to be read.
    """

    def write_batch(table: SnapshotTable, updates: DataFrame, label: str) -> None:
        candidates = (
            updates.unionByName(table.read().select(key_col, count_col))
            if table.exists()
            else updates
        )
        table.replace(
            select_top_k(
                candidates.groupBy(key_col).agg(F.max(count_col).alias(count_col))
            ),
            label,
        )

    return stream_to_table(counts, folder, SnapshotTable, write_batch, mode="update")
