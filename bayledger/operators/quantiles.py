"""Exact quantiles per group. Spark's ``percentile`` would hold all of a group's values in one task's memory.

Regular groups are sorted in a window. For hot keys, a log-scale histogram first locates the bucket containing
each target rank, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.rounding import integer_divide
from bayledger.operators.joins import join_null_safe
from bayledger.operators.skew import find_hot_keys, split_by_hot_keys

# Each bucket has a relative width of 0.1%, so fewer than 90,000 buckets cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 1000


def _percentile_rank(percentile: Column | int) -> Column:
    """Compute ``ceil(total * percentile / 100)`` using integer arithmetic."""
    return integer_divide(F.col("total") * percentile + 99, F.lit(100))


def _quantiles_by_sort(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "rank": F.row_number().over(ordered_window),
            "total": F.count("*").over(group_window),
        }
    )
    quantiles = (
        F.min(F.when(F.col("rank") == _percentile_rank(p), F.col(value_col))).alias(
            name
        )
        for name, p in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(*quantiles)


def _quantiles_by_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    value = F.col(value_col).cast("double")
    bucketed = df.withColumn(
        "bucket",
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT),
    )
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(group_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", _percentile_rank(F.col("percent")) - F.col("before"))
        .filter(F.col("rank").between(1, F.col("count")))
        .select(*keys, "bucket", "percent", "rank")
    )
    rank_reached = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    ) >= F.col("rank")
    return (
        # Safe to broadcast: one row per percentile and hot key, and the number of hot keys is bounded.
        join_null_safe(bucketed, F.broadcast(target_buckets), [*keys, "bucket"])
        .groupBy(*keys, "percent", "rank", value_col)
        .count()
        .withColumn("reached", rank_reached)
        .filter("reached")
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(name)
                for name, p in percentiles.items()
            )
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one column per named percentile p, holding each group's value at ascending rank ``ceil(n * p / 100)``.

    ``value_col`` must be an integer column without nulls. The keys may be null.
    """
    df = df.select(*keys, value_col)
    key_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(df, key_hash)
    if not hot_keys:
        return _quantiles_by_sort(df, keys, value_col, percentiles)
    regular_df, hot_df = split_by_hot_keys(df, key_hash, hot_keys)
    return _quantiles_by_sort(regular_df, keys, value_col, percentiles).unionByName(
        _quantiles_by_histogram(hot_df, keys, value_col, percentiles)
    )
