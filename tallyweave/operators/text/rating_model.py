"""A linear model that predicts ratings from hashed TF-IDF features."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.feature import Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    from_json,
    lit,
    stddev_pop,
    transform,
    try_divide,
    unwrap_udt,
)

from tallyweave.functions.vectors import dot, norm
from tallyweave.operators.text.hashed_tfidf import HashedTfIdf, HashedTfIdfModel
from tallyweave.operators.text.hashing import DEFAULT_BUCKETS
from tallyweave.plans.generators import with_column_once

MODEL_KIND = "hashed TF-IDF rating model"


@dataclass(frozen=True)
class RatingModel:
    """Per-bucket IDFs and weights, plus a bias. Vectors are L2-normalized, so text length alone has no effect."""

    idf: list[float]
    weights: list[float]
    bias: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        text_col: str,
        label_col: str,
        num_buckets: int = DEFAULT_BUCKETS,
    ) -> "RatingModel | None":
        """Fit a ridge regression on labelled texts, or return None if `train` is empty. Scans `train` three times."""
        num_rows, mean, stddev = train.agg(
            count("*"), avg(label_col), stddev_pop(label_col)
        ).collect()[0]
        if not num_rows:
            return None
        tfidf_model = HashedTfIdf(inputCol=text_col, numFeatures=num_buckets).fit(train)
        if not stddev:
            return cls(tfidf_model.getIdf(), [0.0] * num_buckets, mean)
        vectors = tfidf_model.transform(train.select(text_col, label_col))
        normalized = Normalizer(inputCol="features", outputCol="unit").transform(
            vectors
        )
        # The penalty has the weight of one example per bucket, so regularization weakens as the training set grows.
        ridge = LinearRegression(
            featuresCol="unit",
            labelCol=label_col,
            regParam=stddev * num_buckets / num_rows,
        )
        ridge_model = ridge.fit(normalized)
        return cls(
            tfidf_model.getIdf(),
            ridge_model.coefficients.toArray().tolist(),
            ridge_model.intercept,
        )

    @classmethod
    def from_document(cls, document: Any) -> "RatingModel":
        """Deserialize a model from the output of `to_document`, raising an error for any other input."""
        if not isinstance(document, dict) or document.get("kind") != MODEL_KIND:
            raise TypeError(f"the saved model is not a {MODEL_KIND}")
        if not document["buckets"] == len(document["idf"]) == len(document["weights"]):
            raise ValueError(
                "the saved model does not have one IDF and one weight per bucket"
            )
        return cls(document["idf"], document["weights"], document["bias"])

    def to_document(self) -> dict[str, Any]:
        """Serialize the model to a JSON-compatible dict."""
        return {"kind": MODEL_KIND, "buckets": len(self.idf), **asdict(self)}

    def rate(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `norm`, the L2 norm of each TF-IDF vector, and `prediction`, which equals the bias if the norm is 0."""
        tfidf_model = (
            HashedTfIdfModel(self.idf).setInputCol(text_col).setOutputCol("_vector")
        )
        vectors = with_column_once(
            tfidf_model.transform(df), "_vector", unwrap_udt("_vector")
        )
        weights = from_json(lit(str(self.weights)), "array<double>")
        score = dot(
            "_vector.values",
            transform("_vector.indices", lambda bucket: weights[bucket]),
        )
        prediction = coalesce(try_divide(score, "norm"), lit(0.0)) + self.bias
        return (
            vectors.withColumn("norm", norm("_vector.values"))
            .withColumn("prediction", prediction)
            .drop("_vector")
        )
