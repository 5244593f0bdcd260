"""TF-IDF with feature hashing, which needs no vocabulary.

Text is lowercased and split on ASCII whitespace, keeping punctuation. Token counting is stateless, so train and test
data can be counted together in one pass before the IDF weights are fitted on the training split.
"""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode, unwrap_udt

DEFAULT_BUCKETS = 1000


def count_tokens(
    df: DataFrame,
    text_col: str,
    num_buckets: int = DEFAULT_BUCKETS,
    output_col: str = "counts",
) -> DataFrame:
    """Replace the non-null `text_col` with `output_col`, a sparse vector of token counts per hash bucket."""
    tokenized = Tokenizer(inputCol=text_col, outputCol="_tokens").transform(df)
    token_counts = HashingTF(
        inputCol="_tokens", outputCol=output_col, numFeatures=num_buckets
    ).transform(tokenized)
    return token_counts.drop(text_col, "_tokens")


def fit_idf_weighting(
    train: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> ElementwiseProduct:
    """Return a transformer that adds `features`: `counts` scaled by each bucket's smoothed IDF in `train`.

    Unlike Spark's own `IDF`, this accepts an empty `train`, which gives every bucket a weight of 0.
    """
    # Append a sentinel bucket to every document to get the total document count in the same pass.
    bucket_col = explode(
        array_append(unwrap_udt("counts")["indices"], num_buckets)
    ).alias("bucket")
    doc_freqs = np.zeros(num_buckets + 1)
    for bucket, doc_freq in (
        train.select(bucket_col).groupBy("bucket").count().collect()
    ):
        doc_freqs[bucket] = doc_freq
    idf = np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))
    return ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="features")
