"""Streaming jobs that process all Parquet files available in a landing folder, then stop.

Each run resumes from the checkpoint in its output folder, so these jobs can be run on a schedule. To run a job
continuously instead, call `start` on the `StreamJob` returned by `tallyweave.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweave.functions.text import split_tags
from tallyweave.operators.regression.fitting import GradientDescent
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.streaming import prices, regression, reviews, tags, vectors
from tallyweave.streaming.job import read_parquet_stream


def follow_feeds(
    spark: SparkSession, landing_folder: str, output_folder: str
) -> DataFrame:
    """Update each feed's price count, mean and variance from new price records."""
    return prices.track_feeds(
        read_parquet_stream(spark, landing_folder), output_folder
    ).catch_up()


def follow_feed_days(
    spark: SparkSession, landing_folder: str, output_folder: str
) -> DataFrame:
    """Update each feed's daily price moments. Prices arriving more than a day late are counted separately."""
    return prices.track_feed_days(
        read_parquet_stream(spark, landing_folder), output_folder
    ).catch_up()


def follow_tags(
    spark: SparkSession, landing_folder: str, output_folder: str, k: int = 10
) -> DataFrame:
    """Update the `k` most frequent tags from new catalog rows."""
    artists_df = read_parquet_stream(spark, landing_folder).select(
        split_tags("tags_lastfm").alias("tags")
    )
    return tags.track_top_tags(artists_df, output_folder, k).catch_up()


def follow_vocabulary(
    spark: SparkSession, landing_folder: str, output_folder: str, words: int = 100
) -> DataFrame:
    """Update the top `words` terms by document frequency, and their weights, from new reviews."""
    return reviews.track_vocabulary(
        read_parquet_stream(spark, landing_folder), output_folder, words
    ).catch_up()


def follow_review_scores(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    history_path: str,
    posted_before: str,
) -> DataFrame:
    """Append TF-IDF scores for new reviews, using a vocabulary fitted on historical reviews before `posted_before`."""
    history_df = spark.read.parquet(history_path).where(
        col("posted_at") < posted_before
    )
    return reviews.score_reviews(
        read_parquet_stream(spark, landing_folder), history_df, output_folder
    ).catch_up()


def follow_predictions(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    models_path: str,
    width: int,
) -> DataFrame:
    """Score new feature rows with the latest saved model and append the predictions."""
    features_df = read_parquet_stream(spark, landing_folder)
    return regression.score_rows(
        features_df, spark.read.parquet(models_path), output_folder, width
    ).catch_up()


def follow_model(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    width: int,
    steps: int = 1001,
    rate: float = 0.01,
) -> DataFrame:
    """Update a linear model to match a full refit on all labelled rows ingested so far."""
    training_df = read_parquet_stream(spark, landing_folder)
    return regression.refit_model(
        training_df, output_folder, width, GradientDescent(steps, rate)
    ).catch_up()


def follow_drift(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    width: int,
    steps: int = 100,
    rate: float = 0.01,
) -> DataFrame:
    """Train a linear model online on new rows only, logging its error before and after the update."""
    training_df = read_parquet_stream(spark, landing_folder)
    return regression.train_online(
        training_df, output_folder, width, GradientDescent(steps, rate)
    ).catch_up()


def follow_matches(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    probes_path: str,
    dimension: int,
    tables: int = 5,
    max_distance: float = 0.7,
) -> DataFrame:
    """Append the LSH matches between new vectors and a static table of probe vectors."""
    vectors_df = read_parquet_stream(spark, landing_folder).select("vec_id", "features")
    probes_df = spark.read.parquet(probes_path).select("probe_id", "features")
    job = vectors.match_probes(
        vectors_df,
        probes_df,
        output_folder,
        Hyperplanes.draw(dimension, tables),
        max_distance,
    )
    return job.catch_up().select("probe_id", "vec_id", "distance")
