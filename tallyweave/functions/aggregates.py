"""Aggregate expressions for `agg`. All use partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when

from tallyweave.functions import ColumnOrName, as_column


def moments(value: ColumnOrName) -> list[Column]:
    """Return the count `n`, `mean` and population `variance` of the non-null values."""
    return [
        count(value).alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    ]


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean over rows where both inputs are non-null, or null if the weights sum to 0."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Compute the root mean squared error over rows that have both a label and a prediction."""
    error = as_column(prediction).cast("double") - as_column(label)
    return sqrt(avg(error * error))
