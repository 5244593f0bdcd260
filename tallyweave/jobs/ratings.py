"""Jobs that train and apply models to predict a review's rating from its text.

Each reads a Parquet table of reviews, or CSV files with the header `Review,Rating`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, isnotnull, lit

from tallyweave.functions.aggregates import rmse
from tallyweave.functions.draws import DEFAULT_SEED, is_sampled, split_label
from tallyweave.jobs.reviews import (
    deduplicate_reviews,
    read_reviews,
    build_review_corpus,
    read_review_records,
)
from tallyweave.operators.regression.fitting import GradientDescent
from tallyweave.operators.sampling import random_split
from tallyweave.operators.text.hashing import (
    DEFAULT_BUCKETS,
    count_tokens,
    fit_idf_weighting,
)
from tallyweave.operators.text.neighbors import estimate_labels
from tallyweave.operators.text.rating_model import RatingModel
from tallyweave.operators.text.tfidf import Vocabulary
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.operators.vectors.neighbors import grid_search
from tallyweave.operators.vectors.similarity import filter_valid_vectors
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import checkpoint
from tallyweave.sources.notes import JsonStore, write_report
from tallyweave.sources.tables import write_table

BIAS_TERM = "(bias)"

_MODEL_DIR = "model"


def search_neighbor_settings(
    spark: SparkSession,
    reviews_path: str,
    output_folder: str,
    fraction: float = 0.05,
    tables: tuple[int, ...] = (3, 5),
    thresholds: tuple[float, ...] = (0.7, 0.8),
    bits: int = 1,
    buckets: int = DEFAULT_BUCKETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search the LSH table count and distance threshold for nearest-neighbor rating prediction.

    A sampled `fraction` of the reviews is split 80/20, and hashed TF-IDF weights are fitted on the training set only.
    Returns and reports the results for every parameter combination, flagging the best one.
    """
    sample = read_reviews(spark, reviews_path).where(
        is_sampled("review_id", fraction, seed)
    )
    train, test = random_split(
        checkpoint(count_tokens(_get_rated_reviews(sample), "review", buckets)),
        "review_id",
        seed=seed,
    )
    idf_model = fit_idf_weighting(train, buckets)
    vectors = (
        filter_valid_vectors(idf_model.transform(df), buckets) for df in (train, test)
    )
    hyperplanes = Hyperplanes.draw(buckets, max(tables), bits, seed)

    results = checkpoint(
        grid_search(*vectors, "review_id", "rating", hyperplanes, tables, thresholds)
    )
    trials = [row.asDict() for row in results.collect()]
    best_trial = next((trial for trial in trials if trial["is_best"]), None)
    write_report(spark, output_folder, {"settings": trials, "best": best_trial})
    return results


def train_rating_model(
    spark: SparkSession,
    reviews_path: str,
    output_folder: str,
    buckets: int = DEFAULT_BUCKETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a ridge regression of the rating on hashed TF-IDF features and write its `predictions` for a 20% holdout.

    The report compares the holdout RMSE with a baseline that predicts the mean. `rate_reviews` can load the model.
    """
    train, test = random_split(
        checkpoint(_get_rated_reviews(read_reviews(spark, reviews_path))),
        "review_id",
        seed=seed,
    )
    n_train, mean_rating = train.agg(count("*"), avg("rating")).collect()[0]
    model = _fit_and_save(train, output_folder, buckets)
    scored_df = (
        model.rate(test, "review")
        if model
        else test.limit(0).withColumn("prediction", lit(0.0))
    )

    predictions = write_table(
        scored_df.select("review_id", "rating", "prediction"),
        f"{output_folder}/predictions",
    )
    metrics = predictions.agg(
        count("*").alias("n_test"),
        rmse("rating", "prediction").alias("rmse"),
        rmse("rating", lit(mean_rating)).alias("rmse_of_mean"),
    )
    write_report(
        spark, output_folder, {"n_train": n_train, **metrics.collect()[0].asDict()}
    )
    return predictions


def publish_rating_model(
    spark: SparkSession,
    reviews_path: str,
    model_folder: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Fit the rating model on all rated reviews and save it with its feature weights, for `rate_reviews` to load.

    Returns each `bucket` with its `idf` and `weight`. Without rated reviews, no model is saved and the result is empty.
    """
    model = _fit_and_save(
        checkpoint(_get_rated_reviews(read_reviews(spark, reviews_path))),
        model_folder,
        buckets,
    )
    rows = zip(range(buckets), model.idf, model.weights, strict=True) if model else []
    return create_small_dataframe(spark, rows, "bucket int, idf double, weight double")


def rate_reviews(
    spark: SparkSession, model_folder: str, source_path: str, output_folder: str
) -> DataFrame:
    """Rate the reviews in `Review,Rating` CSV files with a saved model, skipping broken lines and empty texts.

    Stores and returns `file_name`, `line_id`, the `norm` of the review's vector and its `prediction`.
    """
    model = RatingModel.from_document(JsonStore(spark, model_folder).read(_MODEL_DIR))
    scored_df = model.rate(
        read_review_records(spark, source_path).where("review IS NOT NULL"), "review"
    )
    return write_table(
        scored_df.select("file_name", "line_id", "norm", "prediction"), output_folder
    )


def weigh_rating_words(
    spark: SparkSession,
    reviews_path: str,
    words: int = 100,
    steps: int = 1001,
    rate: float = 0.1,
) -> DataFrame:
    """Regress ratings on the top `words` terms by document frequency and return each `term` and its `coefficient`."""
    reviews = build_review_corpus(read_reviews(spark, reviews_path), "rating")
    vocabulary = Vocabulary.learn(reviews, words)
    train = reviews.where("rating IS NOT NULL").selectExpr("words", "rating AS label")
    empty_features = array().cast("array<double>")
    examples = (
        vocabulary.unit_vectors(train)
        if vocabulary.words
        else train.withColumn("features", empty_features)
    )
    model = GradientDescent(steps, rate).fit_rows(examples, len(vocabulary.words))
    term_coefficients = (
        zip([BIAS_TERM, *vocabulary.words], model.coefficients, strict=True)
        if model
        else []
    )
    return create_small_dataframe(
        spark, term_coefficients, "term string, coefficient double"
    )


def estimate_missing_ratings(
    spark: SparkSession, reviews_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing ratings from rated reviews with similar text.

    A 20% holdout of the rated reviews is excluded from training and also scored, to evaluate the estimates.
    """
    corpus = build_review_corpus(
        read_reviews(spark, reviews_path).where("review IS NOT NULL"), "rating"
    )
    is_train = isnotnull("rating") & (split_label("review_id", seed=seed) == "train")
    return estimate_labels(
        corpus.where(is_train), corpus.where(~is_train), "review_id", "rating"
    )


def _get_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Return the deduplicated reviews with non-null text and rating."""
    return deduplicate_reviews(
        reviews.select("review_id", "review", "rating").dropna(
            subset=["review", "rating"]
        )
    )


def _fit_and_save(train: DataFrame, folder: str, buckets: int) -> RatingModel | None:
    model = RatingModel.fit(train, "review", "rating", buckets)
    if model:
        JsonStore(train.sparkSession, folder).write(_MODEL_DIR, model.to_document())
    return model
