"""Jobs that apply locality-sensitive hashing (LSH) to a Parquet table of `vec_id` and `features` and save the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweave.functions.draws import DEFAULT_SEED
from tallyweave.operators.vectors.lsh import CosineLSH, CosineLSHModel
from tallyweave.operators.vectors.similarity import (
    nearest_neighbors,
    filter_valid_vectors,
)
from tallyweave.plans.joins import fetch_rows_by_key
from tallyweave.sources.tables import write_table


def sign_vectors(
    spark: SparkSession,
    vectors_path: str,
    model_folder: str,
    tables: int = 5,
    seed: int = DEFAULT_SEED,
    strict: bool = True,
    dimension: int | None = None,
) -> DataFrame:
    """Fit and save an LSH model, then reload it and compute each vector's `signature`.

    Invalid vectors (all-zero, non-finite or of the wrong dimension) fail the job if `strict` and are otherwise skipped.
    """
    vectors_df = spark.read.parquet(vectors_path)
    lsh = CosineLSH(
        numHashTables=tables,
        seed=seed,
        dimension=dimension,
        handleInvalid="error" if strict else "skip",
    )
    lsh.fit(vectors_df).save(model_folder)
    return (
        CosineLSHModel.load(model_folder)
        .transform(vectors_df)
        .select("vec_id", "signature")
    )


def index_vectors(
    spark: SparkSession,
    vectors_path: str,
    output_folder: str,
    tables: int = 16,
    bits: int = 12,
    seed: int = DEFAULT_SEED,
    dimension: int | None = None,
) -> DataFrame:
    """Write an LSH index of the valid vectors to `index` and its model to `model`, and return the bucket sizes.

    The index is partitioned by hash table and sorted by bucket, so a search reads only the pages for its buckets.
    """
    vectors_df = spark.read.parquet(vectors_path)
    lsh = CosineLSH(
        numHashTables=tables,
        bitsPerTable=bits,
        seed=seed,
        dimension=dimension,
        handleInvalid="skip",
    )
    model = lsh.fit(vectors_df)
    entries_df = model.bucketIndex(vectors_df, "vec_id").orderBy(
        "table_no", "bucket", "vec_id"
    )
    index_df = write_table(entries_df, f"{output_folder}/index", "table_no")
    model.save(f"{output_folder}/model")
    by_bucket = index_df.groupBy("table_no", "bucket")
    return by_bucket.agg(
        count("*").alias("n_vectors"), F.min("vec_id").alias("first_vec_id")
    )


def search_index(
    spark: SparkSession,
    index_folder: str,
    vectors_path: str,
    probes_path: str,
    k: int = 10,
) -> DataFrame:
    """Return each probe's `k` approximate nearest neighbors as `probe_id`, `place`, `vec_id` and `distance`.

    Only vectors that share a bucket with a probe in the saved index are hashed and compared.
    """
    model = CosineLSHModel.load(f"{index_folder}/model")
    probes_df = filter_valid_vectors(
        spark.read.parquet(probes_path), model.planes.dimension
    ).select("probe_id", "features")
    vectors_df = spark.read.parquet(vectors_path).select("vec_id", "features")
    index_df = spark.read.schema(
        model.bucketIndex(vectors_df, "vec_id").schema
    ).parquet(f"{index_folder}/index")
    entries_df = fetch_rows_by_key(
        index_df, model.bucketIndex(probes_df), "bucket", within="table_no"
    )
    candidates_df = fetch_rows_by_key(vectors_df, entries_df, "vec_id")
    neighbors_df = nearest_neighbors(
        candidates_df, "vec_id", probes_df, "probe_id", model.planes, k
    )
    return neighbors_df.select("probe_id", "place", "vec_id", "distance")
