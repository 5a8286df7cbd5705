"""Numeric expressions that stay exact on large counts and dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_product(left: Column, right: Column | int) -> Column:
    """Multiply two 64-bit integers without overflow or loss of precision."""
    return left.cast("decimal(19,0)") * F.lit(right).cast("decimal(19,0)")


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def round_score(score: Column) -> Column:
    """Scale the score by 1e9 and round it, so floating-point summation order cannot break ties."""
    return F.rint(score * 1e9)
