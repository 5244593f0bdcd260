"""Jobs that import and index hotel reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import DoubleType, StringType, StructType

from tallyweave.functions.numbers import finite_or_null
from tallyweave.functions.text import tokenize_ascii
from tallyweave.operators.copies import deduplicate_by_key
from tallyweave.operators.text.tfidf import Vocabulary, term_counts
from tallyweave.plans.workspace import checkpoint
from tallyweave.sources.delimited import parse_quoted_records, read_csv
from tallyweave.sources.lines import read_lines, skip_headers
from tallyweave.sources.tables import is_parquet, write_table

REVIEW_CSV_SCHEMA = StructType().add("review", StringType()).add("rating", DoubleType())


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of reviews, or CSV files with the header `Review,Rating`, whose rows then get a `review_id`."""
    if is_parquet(path):
        return spark.read.parquet(path)
    reviews_with_ids = read_csv(spark, path).select(
        monotonically_increasing_id().alias("review_id"),
        col("Review").cast("string").alias("review"),
        finite_or_null(col("Rating").try_cast("double")).alias("rating"),
    )
    return checkpoint(reviews_with_ids)


def read_review_records(spark: SparkSession, path: str) -> DataFrame:
    """`file_name`, `line_id`, `review` and `rating` of each well-formed line of `Review,Rating` CSV files."""
    return parse_quoted_records(
        skip_headers(read_lines(spark, path)), REVIEW_CSV_SCHEMA, nulls=[""]
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by `review_id`; rows with the same ID are redeliveries."""
    return deduplicate_by_key(reviews, "review_id")


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and add a `words` column of normalized tokens."""
    return deduplicate_reviews(reviews).withColumn("words", tokenize_ascii("review"))


def build_review_corpus(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Checkpoint `review_id`, `words` and `extra_cols` so later passes do not repeat deduplication and tokenization."""
    return checkpoint(
        tokenize_reviews(reviews).select("review_id", "words", *extra_cols)
    )


def import_reviews(
    spark: SparkSession, source_path: str, output_folder: str
) -> DataFrame:
    """Store the well-formed records of `Review,Rating` CSV files as a table, each with a new unique `review_id`.

    The rows are returned as read from the table, because the ids are stable only once they are written.
    """
    records = read_review_records(spark, source_path)
    return write_table(
        records.withColumn("review_id", monotonically_increasing_id()), output_folder
    )


def index_reviews(
    spark: SparkSession, reviews_path: str, output_folder: str
) -> DataFrame:
    """Write an inverted index of the reviews with columns `review_id`, `word` and `tf`."""
    return write_table(
        term_counts(tokenize_reviews(read_reviews(spark, reviews_path)), "review_id"),
        output_folder,
    )


def build_tfidf_matrix(
    spark: SparkSession,
    reviews_path: str,
    output_folder: str,
    words: int = 100,
    binary: bool = False,
) -> DataFrame:
    """Write a TF-IDF matrix with a row per review and a column for each of the top `words` terms by document frequency.

    If `binary` is set, each term is counted at most once per review.
    """
    corpus = build_review_corpus(read_reviews(spark, reviews_path))
    return write_table(
        Vocabulary.learn(corpus, words).matrix(corpus, "review_id", binary),
        output_folder,
    )


def build_matrix_from_files(
    spark: SparkSession, source_path: str, output_folder: str, words: int = 100
) -> DataFrame:
    """Store the TF-IDF matrix of raw `Review,Rating` CSV files, with a row per `file_name` and `line_id`.

    Broken lines are skipped, equal lines all count, and a review without any of the `words` gets no row.
    """
    line_key = struct("file_name", "line_id").alias("line_place")
    corpus = checkpoint(
        read_review_records(spark, source_path).select(
            line_key, tokenize_ascii("review").alias("words")
        )
    )
    matrix = Vocabulary.learn(corpus, words).matrix(corpus, "line_place")
    return write_table(
        matrix.select("line_place.*", *matrix.columns[1:]), output_folder
    )
