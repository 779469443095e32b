"""Select the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, numbered from 1 in ``output_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends at most
    ``limit`` rows per partition to the task that ranks it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
