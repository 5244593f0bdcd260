"""TF-IDF on a stream of reviews.

A review can be redelivered at any time, so both jobs keep every `review_id` in the state store for deduplication.
For long-running streams, use the RocksDB state store, which keeps that state on disk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col

from tallyweave.functions.text import tokenize_ascii, smooth_idf
from tallyweave.operators.copies import deduplicate_by_key
from tallyweave.operators.text.tfidf import (
    Vocabulary,
    compute_document_frequencies,
    top_words_by_doc_freq,
    compute_idf,
)
from tallyweave.sources.batched import SnapshotTable
from tallyweave.streaming.job import StreamJob, stream_to_files, stream_to_top_k

# Sentinel token that is never a real word. It is added to every review, so its document frequency is the review count.
_ALL_REVIEWS_KEY = ""


def track_vocabulary(reviews: DataFrame, folder: str, size: int = 100) -> StreamJob:
    """Maintain the top `size` words by document frequency, with `df` and `idf`.

    The state store holds the counts for all words.
    """

    def build_vocabulary(doc_freqs: DataFrame) -> DataFrame:
        num_docs = F.max("df").over(Window.partitionBy())
        return top_words_by_doc_freq(doc_freqs, size + 1).withColumn(
            "idf", smooth_idf(num_docs, "df")
        )

    documents = _prepare_documents(reviews).select(
        array_append("words", _ALL_REVIEWS_KEY).alias("words")
    )
    job = stream_to_top_k(
        compute_document_frequencies(documents), folder, "word", "df", build_vocabulary
    )
    return StreamJob(
        job.writer, lambda: job.result().where(col("word") != _ALL_REVIEWS_KEY)
    )


def score_reviews(
    reviews: DataFrame, history: DataFrame, folder: str, size: int = 100
) -> StreamJob:
    """Append each review's `tf_idf` per `word` exactly once, using a vocabulary fitted on the static `history` table.

    The vocabulary is saved on the first run and reloaded on later runs, so all scores in the output are comparable.
    """
    vocab_table = SnapshotTable(reviews.sparkSession, f"{folder}/vocabulary")
    if not vocab_table.exists():
        vocab_table.replace(
            top_words_by_doc_freq(compute_idf(_prepare_documents(history)), size),
            "history",
        )
    vocabulary = Vocabulary.from_weights(vocab_table.read(), size)
    return stream_to_files(
        vocabulary.scores(_prepare_documents(reviews), "review_id"), folder
    )


def _prepare_documents(reviews: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        reviews.select("review_id", "review"), "review_id"
    ).withColumn("words", tokenize_ascii("review"))
