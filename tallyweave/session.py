"""SparkSession setup for jobs run from the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job runs in its own application, and isolated sessions would each recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied only when not already set by the cluster or spark-submit.
_QUERY_DEFAULTS = {
    # Tokenization and vector comparison cost far more per byte than Spark's default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds every review ID and tag, so it can outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallyweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving master, memory and shuffle partitions to `settings` or spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, default in _QUERY_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark
