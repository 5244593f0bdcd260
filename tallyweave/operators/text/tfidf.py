"""TF-IDF over exact words, without feature hashing.

Every function expects one row per document, with a non-null array column `words` as produced by `functions.text`.
Empty documents still count towards the inverse document frequency. Weighting scans the documents twice, so
checkpoint them first if they are expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tallyweave.functions.text import smooth_idf
from tallyweave.functions.vectors import explode_sparse_vector
from tallyweave.operators.ranking import (
    score_desc,
    amount_desc_name_asc,
    top_k,
    top_k_per_group,
)
from tallyweave.plans.generators import unnest, with_column_once
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint

# The error of a frequent-items sketch with m counters is at most this factor times the total item count divided by m.
_SKETCH_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def term_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per document and distinct `word`, with its term frequency `tf` and the columns in `keep`.

    Counts are computed within each row as run lengths of the sorted words, which avoids a shuffle.
    """
    sorted_words = documents.select(*keep, sort_array("words").alias("words"))
    run_ends = expr(
        "filter(sequence(0, size(words)), i -> get(words, i) IS DISTINCT FROM get(words, i + 1))"
    )
    runs = unnest(sorted_words.withColumn("ends", run_ends), "ends", "run", "last")
    return runs.selectExpr(
        *keep,
        "words[last] AS word",
        "bigint(last - coalesce(get(ends, run - 1), -1)) AS tf",
    )


def compute_document_frequencies(documents: DataFrame) -> DataFrame:
    """Compute `df`, the number of documents that contain each `word`."""
    return (
        _explode_distinct_words(documents).groupBy("word").agg(count("*").alias("df"))
    )


def compute_idf(documents: DataFrame) -> DataFrame:
    """Compute the document frequency `df` and smoothed `idf` of each `word`."""
    num_docs = documents.agg(count("*")).scalar()
    return compute_document_frequencies(documents).withColumn(
        "idf", smooth_idf(num_docs, "df")
    )


def top_words_by_doc_freq(doc_freqs: DataFrame, size: int = 100) -> DataFrame:
    """Return the `size` words with the highest `df`, breaking ties by word in ascending order."""
    return doc_freqs.orderBy(*amount_desc_name_asc("df", "word")).limit(size)


@dataclass(frozen=True)
class Vocabulary:
    """A fixed list of words and their IDF weights. Scoring needs no shuffle and supports streaming DataFrames."""

    words: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def learn(cls, documents: DataFrame, size: int = 100) -> "Vocabulary":
        """Fit a vocabulary of the top `size` words by document frequency."""
        return cls.from_weights(compute_idf(documents), size)

    @classmethod
    def from_weights(cls, weights: DataFrame, size: int = 100) -> "Vocabulary":
        """Build a vocabulary of the top `size` words by document frequency from the output of `compute_idf`."""
        top_words = top_words_by_doc_freq(weights, size).collect()
        return cls([row.word for row in top_words], [row.idf for row in top_words])

    def scores(self, documents: DataFrame, key: str, binary: bool = False) -> DataFrame:
        """Compute `tf_idf` for each vocabulary `word` in each document. With `binary`, repeated words count once."""
        entries = self._counted(documents, binary).select(
            key, explode_sparse_vector("_counts").alias("slot", "tf")
        )
        word = get(lit(list(self.words)).cast("array<string>"), "slot")
        idf = get(lit(list(self.idf)).cast("array<double>"), "slot")
        return entries.select(
            key, word.alias("word"), (col("tf") * idf).alias("tf_idf")
        )

    def matrix(self, documents: DataFrame, key: str, binary: bool = False) -> DataFrame:
        """Return `scores` in wide format: one column per word in alphabetical order, null where the word is absent."""
        self._check_not_a_word(key)
        counts = with_column_once(
            self._counted(documents, binary), "_counts", vector_to_array(col("_counts"))
        )
        sorted_indices = sorted(range(len(self.words)), key=self.words.__getitem__)
        score_exprs = (
            f"nullif(_counts[{idx}], 0) * {self.idf[idx]}D" for idx in sorted_indices
        )
        return (
            counts.where("array_max(_counts) > 0")
            .selectExpr(key, *score_exprs)
            .toDF(key, *sorted(self.words))
        )

    def group_matrix(self, documents: DataFrame, group_col: str) -> DataFrame:
        """Return `matrix` with one row per `group_col` value, containing each word's maximum score in that group."""
        self._check_not_a_word(group_col)
        return (
            self.scores(documents, group_col)
            .groupBy(group_col)
            .pivot("word", sorted(self.words))
            .max("tf_idf")
        )

    def unit_vectors(self, documents: DataFrame) -> DataFrame:
        """Replace `words` with `features`, the L2-normalized sparse TF-IDF vector. Zero vectors stay zero."""
        idf_stage = ElementwiseProduct(
            scalingVec=list(self.idf), inputCol="_counts", outputCol="_weighted"
        )
        normalizer = Normalizer(inputCol="_weighted", outputCol="features")
        return normalizer.transform(idf_stage.transform(self._counted(documents))).drop(
            "words", "_counts", "_weighted"
        )

    def _check_not_a_word(self, column: str) -> None:
        if column.lower() in self.words:
            raise ValueError(f"the column {column} would share its name with a word")

    def _counted(self, documents: DataFrame, binary: bool = False) -> DataFrame:
        # CountVectorizerModel rejects an empty vocabulary. The empty string is never a word, so it is a safe placeholder.
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.words) or [""], "words", "_counts", binary=binary
        )
        return vectorizer.transform(documents)


def extract_keywords(documents: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Return each document's top `k` words by `tf_idf` over the full vocabulary, with their rank (`place`) and `tf`."""
    idf_lookup = LookupTable(compute_idf(documents), ["word"], weight="df")
    return _top_words_by_tfidf(idf_lookup.join(term_counts(documents, key)), key, k)


def extract_group_keywords(
    documents: DataFrame, group_col: str, k: int = 10
) -> DataFrame:
    """Extract keywords per non-null `group_col`, counting each group as one document without concatenating texts."""
    valid_docs = documents.where(isnotnull(group_col))
    occurrences = unnest(valid_docs, "words", "position", "word")
    counts = checkpoint(
        occurrences.groupBy(group_col, "word").agg(count("*").alias("tf"))
    )
    idf = smooth_idf(valid_docs.agg(count_distinct(group_col)).scalar(), "df")
    weights = counts.groupBy("word").agg(count("*").alias("df")).withColumn("idf", idf)
    return _top_words_by_tfidf(
        LookupTable(weights, ["word"], weight="df").join(counts), group_col, k
    )


def search(documents: DataFrame, key: str, query: Column, k: int = 10) -> DataFrame:
    """Return the `k` documents whose TF-IDF vectors have the highest positive cosine `similarity` to the query.

    `query` is a constant array of words. Only documents that contain at least one of them are scored.
    """
    num_docs = lit(documents.count())
    doc_freqs = LookupTable(
        compute_document_frequencies(documents), ["word"], weight="df"
    )
    tf_idf = col("tf") * smooth_idf(num_docs, coalesce("df", lit(0)))

    query_counts = term_counts(
        documents.sparkSession.range(1).select(query.alias("words"))
    )
    query_freqs = doc_freqs.table.where(array_contains(query, col("word")))
    query_weights = dict(
        query_counts.join(broadcast(query_freqs), "word", "left")
        .select("word", tf_idf)
        .collect()
    )
    query_norm = sum(value**2 for value in query_weights.values()) ** 0.5
    query_weight = coalesce(
        *(when(col("word") == word, value) for word, value in query_weights.items()),
        lit(0.0),
    )

    candidates = doc_freqs.join(
        term_counts(documents.where(arrays_overlap("words", query)), key)
    )
    cosine = try_divide(
        F.sum(tf_idf * query_weight), sqrt(F.sum(tf_idf * tf_idf)) * query_norm
    )
    matches = (
        candidates.groupBy(key).agg(cosine.alias("similarity")).where("similarity > 0")
    )
    return top_k(matches, [score_desc("similarity"), key], k).select(
        "place", key, "similarity"
    )


def estimate_top_words_by_doc_freq(
    documents: DataFrame,
    size: int = 100,
    tolerance: float = 0.05,
    counters: int = 4096,
    shards: int = 32,
) -> DataFrame:
    """Estimate the top `size` words by document frequency, with `df_estimate` within a relative error of `tolerance`.

    Each task shuffles a few fixed-size frequent-items sketches instead of its whole vocabulary. Falls back to exact
    counts if the word distribution is too uniform for the sketches to guarantee the tolerance.
    """
    # Merge the sketches in two stages so that no single task has to merge one from every other task.
    shard = pmod(xxhash64("word"), lit(shards))
    merge_group = spark_partition_id() % _MERGE_GROUPS
    sketches = (
        _explode_distinct_words(documents)
        .withColumns({"shard": shard, "lane": merge_group})
        .groupBy("shard", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(word, {counters}) AS sketch"),
            count("*").alias("counted"),
        )
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_combine(sketch, {counters}) AS sketch"),
            F.sum("counted").alias("counted"),
        )
        .withColumn("words", expr(f"approx_top_k_estimate(sketch, {size})"))
    )
    estimates = checkpoint(
        sketches.select(inline("words").alias("word", "df"), "counted")
    )
    top_words = top_words_by_doc_freq(estimates, size)
    num_words, min_doc_freq = top_words.agg(count("*"), F.min("df")).first()
    max_error = int(
        _SKETCH_ERROR_FACTOR
        * (estimates.agg(F.max("counted")).first()[0] or 0)
        / counters
    )
    if not num_words or (
        max_error
        and (num_words < size or max_error > tolerance * (min_doc_freq - max_error))
    ):
        top_words = top_words_by_doc_freq(compute_document_frequencies(documents), size)
    return top_words.selectExpr("word", "df AS df_estimate")


def _explode_distinct_words(documents: DataFrame) -> DataFrame:
    return documents.select(explode(array_distinct("words")).alias("word"))


def _top_words_by_tfidf(weighted_counts: DataFrame, key: str, k: int) -> DataFrame:
    scores = weighted_counts.selectExpr(key, "word", "tf", "tf * idf AS tf_idf")
    return top_k_per_group(scores, [key], [score_desc("tf_idf"), "word"], k).select(
        key, "place", "word", "tf", "tf_idf"
    )
