"""Validation and arithmetic for vectors stored as arrays of floats or doubles."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    get,
    inline,
    isnull,
    lit,
    sqrt,
    try_divide,
    unwrap_udt,
    when,
    zip_with,
)

from tallyweave.functions import ColumnOrName

# Cosine distances below this tolerance are floating-point error between parallel vectors and are reported as 0.
ZERO_DISTANCE = 1e-12

_MAX_UNROLLED_DIMENSION = 64


def is_finite_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Check whether the vector has exactly `dimension` elements, none null, NaN or infinite. Never returns null."""
    # Spark orders NaN above all other values, and `array_contains` returns null if it finds a null but no match.
    all_finite = (array_max(vector) < math.inf) & ~array_contains(
        vector, lit(-math.inf).cast("float")
    )
    return coalesce((array_size(vector) == dimension) & all_finite, lit(False))


def is_finite_nonzero_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Check whether the vector is finite and nonzero, as required for hashing and cosine similarity."""
    return is_finite_vector(vector, dimension) & (
        (array_max(vector) != 0) | (array_min(vector) != 0)
    )


def vector_status(vector: ColumnOrName, dimension: int) -> Column:
    """Return the first matching validation status: `missing`, `wrong_dim`, `not_finite`, `zero` or `ok`."""
    return (
        when(isnull(vector), "missing")
        .when(array_size(vector) != dimension, "wrong_dim")
        .when(~is_finite_vector(vector, dimension), "not_finite")
        .when(count_nonzero(vector) == 0, "zero")
        .otherwise("ok")
    )


def count_nonzero(vector: ColumnOrName) -> Column:
    """Count the elements other than 0 and -0."""
    return array_size(array_remove(vector, 0))


def dot(
    left: ColumnOrName, right: ColumnOrName, dimension: int | None = None
) -> Column:
    """Compute the dot product in double precision.

    For a small known `dimension`, the sum is unrolled to use Spark's codegen; higher-order functions are interpreted.
    """
    if dimension and dimension <= _MAX_UNROLLED_DIMENSION:
        return reduce(
            operator.add,
            (get(left, i).cast("double") * get(right, i) for i in range(dimension)),
        )
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def norm(vector: ColumnOrName) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 1 - cosine similarity, or 1 if either input is a zero vector."""
    norm_product = norm(left) * norm(right)
    distance = 1 - try_divide(dot(left, right), norm_product)
    return (
        when(norm_product == 0, 1.0)
        .when(distance < ZERO_DISTANCE, 0.0)
        .otherwise(distance)
    )


def scaled_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 1 - cosine similarity * |right|^2, or 1 if either input is a zero vector.

    The result favors `right` vectors with a large norm and can be negative.
    """
    return when(norm(left) == 0, 1.0).otherwise(
        1 - try_divide(dot(left, right), norm(left)) * norm(right)
    )


def normalized_hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of positions at which two signatures differ."""
    mismatches = array_remove(zip_with(left, right, lambda x, y: x != y), False)
    return try_divide(array_size(mismatches), array_size(left))


def explode_sparse_vector(vector: ColumnOrName) -> Column:
    """Explode a sparse `pyspark.ml` vector into one (index, value) row per stored entry."""
    vector_struct = unwrap_udt(vector)
    return inline(arrays_zip(vector_struct["indices"], vector_struct["values"]))
