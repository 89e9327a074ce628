"""Column expressions for numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_repeat,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from driftscope.functions.numbers import INFINITY, snap_to_zero

EMBEDDING_DIM = 64


def is_valid_vector(vector: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Return true if the vector has exactly ``dim`` elements, all finite, otherwise false or null.

    ``array_max`` returns NaN if any element is NaN, and ``array_contains`` returns null if there is no match and any
    element is null. Unlike higher-order functions, both are compiled into the scan by whole-stage codegen.
    """
    has_negative_infinity = array_contains(vector, lit(-INFINITY).cast("float"))
    return (
        (size(vector) == dim) & (array_max(vector) < INFINITY) & ~has_negative_infinity
    )


def total(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def last_values(values: Column, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - length + 1, lit(1)), length)


def mean_and_stddev(values: Column) -> tuple[Column, Column]:
    """Return the mean and population standard deviation of an array. Both are null if it is empty."""
    mean = try_divide(total(values), size(values))
    sum_of_squares = total(
        zip_with(
            values, array_repeat(mean, size(values)), lambda x, mu: F.pow(x - mu, 2)
        )
    )
    return mean, sqrt(try_divide(sum_of_squares, size(values)))


def dot(a: Column, b: Column) -> Column:
    return total(zip_with(a, b, lambda x, y: x.cast("double") * y))


def cosine_distance(a: Column, b: Column) -> Column:
    """Return 1 minus the cosine similarity of two vectors, or null if either is all zeros."""
    distance = 1 - try_divide(dot(a, b), sqrt(dot(a, a)) * sqrt(dot(b, b)))
    return when(distance > 2, 2.0).otherwise(snap_to_zero(distance))
