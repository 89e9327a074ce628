"""Numeric column expressions that handle edge cases without raising errors or producing NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

INFINITY = float("inf")
NOISE_FLOOR = 1e-9


def is_finite(value: Column) -> Column:
    """Check that a value is finite: false for NaN (which Spark orders above infinity) and +/-inf, null for null."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def snap_to_zero(distance: Column) -> Column:
    """Set distances below ``NOISE_FLOOR``, including negative ones, to exactly 0 to remove floating-point error."""
    return when(distance < NOISE_FLOOR, 0.0).otherwise(distance)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudorandom number in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over rows where both values are non-null. Null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & is_finite(correlation)
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), correlation)))
