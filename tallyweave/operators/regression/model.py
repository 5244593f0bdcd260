"""Linear models and model scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    expr,
    grouping,
    isnotnull,
    lit,
    when,
)

from tallyweave.functions import ColumnOrName
from tallyweave.functions.numbers import is_finite
from tallyweave.functions.vectors import dot, is_finite_vector
from tallyweave.plans.joins import join_many_to_many


class DivergenceError(ArithmeticError):
    """Training produced non-finite values, usually because the learning rate is too high for the feature scale."""


@dataclass(frozen=True)
class LinearModel:
    """A linear model: prediction = dot(features, weights) + bias."""

    weights: tuple[float, ...]
    bias: float

    @classmethod
    def from_coefficients(cls, coefficients: Sequence[float]) -> "LinearModel":
        """Create a model from coefficients ordered as [bias, *weights]."""
        bias, *weights = map(float, coefficients)
        return cls(tuple(weights), bias)

    @classmethod
    def zero(cls, width: int) -> "LinearModel":
        """Create the all-zero model used to initialize training."""
        return cls((0.0,) * width, 0.0)

    @property
    def coefficients(self) -> list[float]:
        """The bias followed by the weights."""
        return [self.bias, *self.weights]

    def require_finite(self) -> "LinearModel":
        """Return this model, or raise `DivergenceError` if any coefficient is not finite."""
        if not all(map(math.isfinite, self.coefficients)):
            raise DivergenceError(
                "the coefficients are no longer finite; lower the rate or scale the features"
            )
        return self

    def predict(self, features: ColumnOrName = "features") -> Column:
        """Return the prediction, or null if the feature vector has the wrong length or is not all finite."""
        width = len(self.weights)
        return when(
            is_finite_vector(features, width),
            dot(features, lit(list(self.weights)), width) + self.bias,
        )


def filter_valid_rows(df: DataFrame, width: int) -> DataFrame:
    """Keep rows with exactly `width` finite features and a finite label."""
    return df.where(is_finite_vector("features", width) & is_finite("label"))


def filter_valid_models(models: DataFrame, width: int) -> DataFrame:
    """Keep saved models (`model_id`, `weights`, `bias`) with exactly `width` finite weights and a finite bias."""
    return models.where(is_finite_vector("weights", width) & is_finite("bias"))


def get_latest_model(models: DataFrame, width: int) -> tuple[int, LinearModel] | None:
    """Return (id, model) for the valid saved model with the highest id, or None if there is none."""
    latest = filter_valid_models(models, width).orderBy(desc("model_id")).first()
    return (
        None
        if latest is None
        else (latest.model_id, LinearModel(tuple(latest.weights), latest.bias))
    )


def score_with_latest_model(df: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Add `model_id` and `prediction` to a batch or streaming DataFrame. The result is empty if no model is valid."""
    model_id, model = get_latest_model(models, width) or (None, LinearModel.zero(width))
    scored = df.withColumns(
        {"model_id": lit(model_id).cast("bigint"), "prediction": model.predict()}
    )
    return scored.where(isnotnull("model_id"))


def compare_models(
    df: DataFrame, models: DataFrame, width: int, group: str
) -> DataFrame:
    """Compute `n` and `rmse` for each valid model on the valid rows, per `group` and in total (`overall` is true)."""
    feature_count = array_size("features").alias("width")
    examples = filter_valid_rows(df, width).select(
        group, "features", "label", feature_count
    )
    candidates = filter_valid_models(models, width).withColumn(
        "width", array_size("weights")
    )
    error = dot("features", "weights", width) + col("bias") - col("label")
    per_group = (
        join_many_to_many(examples, candidates, ["width"], "features")
        .select("model_id", group, error.alias("error"))
        .groupBy("model_id", group)
        .agg(count("*").alias("n"), expr("sum(error * error) AS squares"))
    )
    return per_group.groupingSets(
        [["model_id", group], ["model_id"]], "model_id", group
    ).agg(
        (grouping(group) == 1).alias("overall"),
        F.sum("n").alias("n"),
        expr("sqrt(sum(squares) / sum(n)) AS rmse"),
    )
