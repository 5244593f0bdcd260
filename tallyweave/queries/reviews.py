"""Hotel review queries: import, sampling, search, TF-IDF features and rating prediction.

All queries deduplicate reviews that were delivered more than once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tallyweave.functions.draws import is_sampled, split_label
from tallyweave.functions.text import tokenize_ascii, tokenize_unicode
from tallyweave.functions.vectors import explode_sparse_vector
from tallyweave.jobs import ratings
from tallyweave.jobs.reviews import (
    build_matrix_from_files,
    build_tfidf_matrix,
    deduplicate_reviews,
    import_reviews,
    index_reviews,
    build_review_corpus,
    tokenize_reviews,
)
from tallyweave.operators.moments import summarize
from tallyweave.operators.text import tfidf
from tallyweave.operators.text.hashing import count_tokens, fit_idf_weighting
from tallyweave.operators.text.partners import find_similar_documents
from tallyweave.operators.text.tfidf import Vocabulary
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import checkpoint, generate_folder_path
from tallyweave.sources.tables import read_table, repartition_small_scan, table_path

SEARCH_TEXT = "quiet clean room"


def review_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the review CSV files into a typed table, assigning each review a new unique ID."""
    imported_df = import_reviews(
        spark,
        table_path(folder, "review_lines"),
        generate_folder_path(spark, "reviews"),
    )
    return imported_df.select("line_id", "review_id", "review", "rating")


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5% sample of the reviews."""
    return (
        _read_reviews(spark, folder)
        .where(is_sampled("review_id"))
        .select("review_id", "hotel_id", "review", "rating")
    )


def review_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the reviews."""
    return _read_reviews(spark, folder).select(
        "review_id", split_label("review_id").alias("split")
    )


def hotel_rating_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hotel's review count and the count, mean and variance of its ratings."""
    hotel_stats_df = summarize(
        _read_reviews(spark, folder), "rating", ["hotel_id"], missing="unrated"
    )
    return hotel_stats_df.selectExpr(
        "hotel_id", "n + unrated AS n_reviews", "n AS n_rated", "mean", "variance"
    )


def review_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save an inverted index of term frequencies per review."""
    return index_reviews(
        spark, table_path(folder, "reviews"), generate_folder_path(spark, "index")
    )


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the document frequency and IDF of each word in the reviews."""
    return tfidf.compute_idf(_read_tokenized_reviews(spark, folder))


def top_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words by document frequency, with their frequencies and IDF weights."""
    return tfidf.top_words_by_doc_freq(word_document_frequency(spark, folder))


def approx_top_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the top 100 words by document frequency, with frequencies accurate to within 5%."""
    return tfidf.estimate_top_words_by_doc_freq(_read_tokenized_reviews(spark, folder))


def tfidf_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF for the top 100 words by document frequency, with one row per review and word."""
    corpus_df = _read_corpus(spark, folder)
    return Vocabulary.learn(corpus_df).scores(corpus_df, "review_id")


def tfidf_binary_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute `tfidf_scores` with binary term frequency, so each word present in a review scores its IDF."""
    corpus_df = _read_corpus(spark, folder)
    return Vocabulary.learn(corpus_df).scores(corpus_df, "review_id", binary=True)


def tfidf_matrix_named_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return `tfidf_scores` in wide format, with one row per review and a column named after each word."""
    return build_tfidf_matrix(
        spark,
        table_path(folder, "reviews"),
        generate_folder_path(spark, "tfidf_matrix"),
    )


def review_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the TF-IDF matrix of the review CSV files and return each row as a `scores` array ordered by word."""
    matrix_df = build_matrix_from_files(
        spark,
        table_path(folder, "review_lines"),
        generate_folder_path(spark, "review_matrix"),
    )
    word_cols = matrix_df.drop("file_name", "line_id").columns
    return matrix_df.select(
        "line_id", array(*word_cols).cast("array<double>").alias("scores")
    )


def hotel_word_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a hotel-by-word matrix of each vocabulary word's maximum TF-IDF across the hotel's reviews."""
    corpus_df = build_review_corpus(read_table(spark, folder, "reviews"), "hotel_id")
    return Vocabulary.learn(corpus_df).group_matrix(corpus_df, "hotel_id")


def tfidf_unicode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF for the top 100 words by document frequency in long documents, using Unicode tokenization."""
    documents_df = repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )
    corpus_df = checkpoint(
        documents_df.select("doc_id", tokenize_unicode("text").alias("words"))
    )
    return Vocabulary.learn(corpus_df).scores(corpus_df, "doc_id")


def review_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each review's top five keywords by TF-IDF, using the full vocabulary."""
    return tfidf.extract_keywords(_read_corpus(spark, folder), "review_id").drop("tf")


def hotel_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each hotel's top ten keywords by TF-IDF, treating its reviews as a single document."""
    return tfidf.extract_group_keywords(
        _read_tokenized_reviews(spark, folder), "hotel_id"
    )


def review_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten reviews most similar to `SEARCH_TEXT`."""
    return tfidf.search(
        _read_corpus(spark, folder), "review_id", tokenize_ascii(lit(SEARCH_TEXT))
    )


def similar_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Match each review to another with a TF-IDF cosine similarity above 0.8, omitting unmatched reviews."""
    return find_similar_documents(_read_corpus(spark, folder), "review_id")


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each review's term frequencies over 1,000 hash buckets."""
    exploded_df = _read_hashed_token_counts(spark, folder).select(
        "review_id", explode_sparse_vector("counts").alias("bucket", "tf")
    )
    return exploded_df.withColumn("tf", col("tf").cast("bigint"))


def hashed_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hashed TF-IDF for train and test reviews, fitting IDF weights on the training set only."""
    counts_df = checkpoint(
        _read_hashed_token_counts(spark, folder).withColumn(
            "split", split_label("review_id")
        )
    )
    tfidf_df = fit_idf_weighting(counts_df.where("split = 'train'")).transform(
        counts_df
    )
    exploded_df = tfidf_df.select(
        "review_id",
        "split",
        explode_sparse_vector("features").alias("bucket", "tf_idf"),
    )
    return exploded_df.select("review_id", "bucket", "split", "tf_idf")


def rating_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much each of the top 100 words by document frequency raises or lowers a rating."""
    return ratings.weigh_rating_words(spark, table_path(folder, "reviews"))


def rating_linreg_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Train a linear model on hashed TF-IDF features and predict ratings for the holdout reviews."""
    return ratings.train_rating_model(
        spark,
        table_path(folder, "reviews"),
        generate_folder_path(spark, "rating_model"),
    )


def new_review_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on the reviews table, then reload it to predict ratings for the CSV reviews."""
    model_path = generate_folder_path(spark, "rating_model")
    if ratings.publish_rating_model(
        spark, table_path(folder, "reviews"), model_path
    ).isEmpty():
        return create_small_dataframe(
            spark, [], "line_id bigint, norm double, prediction double"
        )
    predictions_df = ratings.rate_reviews(
        spark,
        model_path,
        table_path(folder, "review_lines"),
        generate_folder_path(spark, "ratings"),
    )
    return predictions_df.drop("file_name")


def rating_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate four cosine LSH settings for neighbor-based rating prediction on a 5% sample and flag the best."""
    results_df = ratings.search_neighbor_settings(
        spark,
        table_path(folder, "reviews"),
        generate_folder_path(spark, "rating_search"),
    )
    return results_df.drop("coverage")


def missing_rating_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Impute ratings for unrated and holdout reviews from rated reviews with similar text."""
    return ratings.estimate_missing_ratings(spark, table_path(folder, "reviews"))


def _read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_reviews(read_table(spark, folder, "reviews"))


def _read_hashed_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    reviews_df = (
        read_table(spark, folder, "reviews")
        .select("review_id", "review")
        .where("review IS NOT NULL")
    )
    return count_tokens(deduplicate_reviews(reviews_df), "review")


def _read_tokenized_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize_reviews(read_table(spark, folder, "reviews"))


def _read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return build_review_corpus(read_table(spark, folder, "reviews"))
