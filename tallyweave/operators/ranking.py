"""Top-k rankings, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, rint, row_number

from tallyweave.functions import ColumnOrName, as_column


def quantize_score(score: ColumnOrName) -> Column:
    """Scale a score by 1e9 and round it for comparison, so that floating-point noise does not break ties."""
    return rint(as_column(score) * 1e9)


def score_desc(score: ColumnOrName) -> Column:
    """Return a descending sort expression on the quantized score."""
    return quantize_score(score).desc()


def amount_desc_name_asc(amount: str, name: str) -> list[Column]:
    """Return sort expressions for `amount` descending, then `name` ascending, both with nulls last."""
    return [desc_nulls_last(amount), asc_nulls_last(name)]


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, name: str = "place"
) -> DataFrame:
    """Return the first `k` rows in the given order, ranked from 1. The window only processes those `k` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark limits each group to `k` rows per partition before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a skewed group is never sent to one task in full.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, rank).where(col(name) <= k)


def rows_at_max(df: DataFrame, amount: str) -> DataFrame:
    """Return all rows with the maximum `amount`, including ties and duplicates."""
    return df.where(col(amount) == df.agg(F.max(amount)).scalar())
