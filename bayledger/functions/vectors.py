"""Vector operations on arrays of doubles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(left: str, right: str, length: int) -> Column:
    """Compute the Euclidean distance, unrolled so that Spark uses codegen instead of interpreting a loop."""
    diffs = (f"({left}[{i}] - {right}[{i}])" for i in range(length))
    return F.sqrt(F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def elementwise(agg_func: str, array_col: str, length: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` or ``avg`` at each index of an array column."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({array_col}[{i}])' for i in range(length))})"
    )


def vector_literal(values: Sequence[float]) -> Column:
    """Build a literal array of doubles."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
