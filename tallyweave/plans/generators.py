"""Helpers that prevent repeated evaluation of expensive expressions.

Predicate pushdown inlines projected expressions into the filter, so a parsed or tokenised column is recomputed for
every reference in the filter. Spark never pushes a filter below the generator that produced the column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, posexplode_outer

from tallyweave.functions import ColumnOrName


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters and joins do not re-evaluate the expression."""
    return df.withColumn(col_name, explode(array(expr)))


def unnest(
    df: DataFrame, array_col: ColumnOrName, pos_col: str, element_col: str
) -> DataFrame:
    """Apply `posexplode`, keeping all columns and avoiding the empty-array filter that Spark would infer."""
    return df.select(
        "*", posexplode_outer(array_col).alias(pos_col, element_col)
    ).where(isnotnull(pos_col))
