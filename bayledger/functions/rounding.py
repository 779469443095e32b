"""Rounding modes: 1/16 is 6.3% in warehouse reports (half up) and 6.2% on the dashboard (half even)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without casting to double. Return null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def per_mille_half_up(count: Column, total: Column) -> Column:
    """Compute ``1000 * count / total`` exactly and round half up to an integer."""
    return integer_divide(count * 2000 + total, total * 2)


def pct_half_up(count: Column, total: Column) -> Column:
    """Return the exact percentage rounded half up to one decimal place, or null if the total is 0.

    Integer arithmetic avoids floating-point error: with doubles, 23/80 is just below 28.75% and would round down.
    """
    return per_mille_half_up(count, total) / 10


def round_half_even(value: Column) -> Column:
    """Round a double to one decimal place with ties to even, matching NumPy."""
    return F.rint(value * 10) / 10
