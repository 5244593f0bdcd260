"""Predict a document's label from similar labelled documents, in time linear in the corpus size.

Documents are compared by TF-IDF over all their words. Each document is grouped by its highest-scoring word (its
anchor), and its neighbours are all labelled documents in that group, so every cosine similarity within a group is
positive. Cosine similarity is linear in each unit vector, so the similarity-weighted mean over a group can be computed
from two sums per group and word, without generating document pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tallyweave.functions.text import smooth_idf
from tallyweave.operators.text.tfidf import term_counts
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint

# Pseudo-count that shrinks each word's mean label towards the global mean, so rare words do not score high by chance.
_PRIOR_TEXTS = 10


def estimate_labels(
    train: DataFrame, test: DataFrame, key: str, label: str
) -> DataFrame:
    """Return one row per test document with `key`, its original `label`, `num_neighbors` and `prediction`.

    Both inputs must have a unique `key`, plus `words` and `label`. A word's anchor score is its TF-IDF times the
    smoothed absolute deviation of its documents' mean label from the global mean. Words found in several training
    documents take priority, and identical documents always share a group. A document without neighbours gets the mean
    training label. Test labels are only passed through. The result is empty if `train` is empty.
    """
    num_docs, mean_label, min_label, max_label = train.agg(
        count("*"), avg(label), F.min(label), F.max(label)
    ).first()
    mean_label = lit(mean_label).cast("double")
    label_deviation = F.abs(F.sum(label) - mean_label * count("*")) / (
        count("*") + _PRIOR_TEXTS
    )
    word_stats = (
        train.select(explode(array_distinct("words")).alias("word"), label)
        .groupBy("word")
        .agg(count("*").alias("df"), label_deviation.alias("lean"))
        .withColumn("idf", when(col("df") < num_docs, smooth_idf(lit(num_docs), "df")))
    )
    vocabulary = LookupTable(word_stats, ["word"], weight="df")
    group_stats = (
        _build_anchored_entries(train, vocabulary, key, label)
        .groupBy("anchor", "word")
        .agg(
            count("*").alias("holders"),
            F.sum("value").alias("mass"),
            F.sum(col("value") * col(label)).alias("labelled_mass"),
        )
    )
    # Every document in a group contains the anchor word, so the maximum of `holders` is the group size.
    estimates = (
        LookupTable(group_stats, ["anchor", "word"])
        .join(checkpoint(_build_anchored_entries(test, vocabulary, key)))
        .groupBy(key)
        .agg(
            F.max("holders").alias("pool"),
            expr("sum(value * labelled_mass) / sum(value * mass) AS estimate"),
        )
    )
    prediction = least(
        greatest(coalesce("estimate", mean_label), lit(min_label)), lit(max_label)
    )
    test_labels = test.select(key, label).where(lit(num_docs > 0))
    return test_labels.join(estimates, key, "left").select(
        key,
        label,
        expr("coalesce(pool, 0) AS num_neighbors"),
        prediction.alias("prediction"),
    )


def _build_anchored_entries(
    documents: DataFrame, vocabulary: LookupTable, key: str, *extra_cols: str
) -> DataFrame:
    """Return one row per document and in-vocabulary `word`, with the `anchor` and the normalized TF-IDF `value`."""
    doc_window = Window.partitionBy(key)
    tf_idf = col("tf") * col("idf")
    anchor = F.max(struct(col("df") > 1, tf_idf * col("lean"), "word")).over(
        doc_window
    )["word"]
    normalized = tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(doc_window))
    entries = vocabulary.join(term_counts(documents, key, *extra_cols)).where(
        "idf IS NOT NULL"
    )
    return entries.select(
        key, *extra_cols, "word", anchor.alias("anchor"), normalized.alias("value")
    )
