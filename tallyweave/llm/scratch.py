"""Intermediate tables stored in the shared folder so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans.workspace import generate_folder_path, generate_unique_name
from tallyweave.sources.notes import resolve_hadoop_path

# Takes a DataFrame and a label for its purpose, and returns the materialized DataFrame.
Materializer = Callable[[DataFrame, str], DataFrame]


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in a new folder, so that later steps read only the columns they need."""
    return _materialize_parquet(rows, generate_folder_path(rows.sparkSession, purpose))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for temporary tables. Their folder is deleted on exit, so no result may depend on them."""
    temp_dir = generate_folder_path(spark, "scratch")
    try:
        yield lambda rows, purpose: _materialize_parquet(
            rows, f"{temp_dir}/{generate_unique_name(purpose)}"
        )
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark deletes unused shuffle files without waiting for its 30-minute periodic GC."""
    spark.sparkContext._jvm.System.gc()


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
