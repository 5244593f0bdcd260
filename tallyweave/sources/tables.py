"""I/O helpers for Parquet directories, catalog tables and text output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from tallyweave.functions.csv import NULL_MARKER
from tallyweave.plans.workspace import generate_folder_path
from tallyweave.sources.notes import resolve_hadoop_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data directory."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    """Return the path of the table `name` in a data directory."""
    return f"{folder}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the path has a `.parquet` extension, ignoring trailing slashes."""
    return path.rstrip("/").endswith(".parquet")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions to parallelize expensive per-row work. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the rows to a new Parquet directory and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new directory as CSV with a header, at full precision, and read them back."""
    options = {"header": "true", "escape": '"'}
    rows.write.options(**options).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(**options).csv(path)


def write_text(numbers: DataFrame, path: str) -> DataFrame:
    r"""Write the rows to a new directory as lines of space-separated numbers and read them back.

    Doubles keep their full precision, and null is written as `\N`.
    """
    fields = [
        coalesce(col(name).cast("string"), lit(NULL_MARKER)) for name in numbers.columns
    ]
    numbers.select(concat_ws(" ", *fields)).write.text(path)
    return numbers.sparkSession.read.csv(
        path, numbers.schema, sep=" ", nullValue=NULL_MARKER, mode="FAILFAST"
    )


def create_table_if_not_exists(
    spark: SparkSession, name: str, schema: StructType, location: str | None = None
) -> None:
    """Create an empty Parquet table in the catalog if it does not exist.

    `location` must not exist yet, so that overwriting the table cannot affect unrelated files. It defaults to the
    warehouse or, with an in-memory catalog, to a new subdirectory of the shared workspace.
    """
    if spark.catalog.tableExists(name):
        return
    if location is not None:
        fs, hadoop_path = resolve_hadoop_path(spark, location)
        if fs.exists(hadoop_path):
            raise FileExistsError(location)
    elif spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        location = generate_folder_path(spark, "table")
    spark.catalog.createTable(name, location, "parquet", schema)


def overwrite_table(
    rows: DataFrame, name: str, location: str | None = None
) -> DataFrame:
    """Overwrite a catalog table with `rows`, creating it if needed, and return the table."""
    spark = rows.sparkSession
    create_table_if_not_exists(spark, name, rows.schema, location)
    table_dtypes = spark.table(name).dtypes
    if table_dtypes != rows.dtypes:
        raise ValueError(
            f"table {name} has the columns {table_dtypes}, not {rows.dtypes}"
        )
    rows.write.insertInto(name, overwrite=True)
    return spark.table(name)
