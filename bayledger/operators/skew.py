"""Data skew handling: hot key detection and salted aggregation for keys with too many rows for one task."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.operators.literals import literal_table

# A key is hot if it would fill more than this fraction of an average shuffle partition.
_PARTITION_SHARE = 0.25


class HotKeyStats(NamedTuple):
    """A hot key's row count and the number of salts needed to keep each bucket within the hot key threshold."""

    rows: int
    salts: int


def task_count(spark: SparkSession, row_count: int, task_rows: int) -> int:
    """Return the number of tasks needed to use every core and limit each task to about ``task_rows`` rows."""
    return max(row_count // task_rows + 1, spark.sparkContext.defaultParallelism)


def _filter_hot_key_counts(
    counts_df: DataFrame,
    min_rows: int | None = None,
    tasks: int | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    spark = counts_df.sparkSession
    threshold = counts_df.agg(
        F.sum("rows")
        * (_PARTITION_SHARE / (tasks or settings.shuffle_partitions(spark)))
    ).scalar()
    if task_rows:
        threshold = F.least(threshold, F.lit(task_rows * _PARTITION_SHARE))
    salt_count = F.ceil(
        F.col("rows")
        / F.greatest(threshold, F.lit(min_rows or settings.hot_key_rows(spark)))
    )
    return counts_df.withColumn("salts", salt_count).filter(F.col("salts") > 1)


def find_hot_keys(
    df: DataFrame,
    key: Column | str,
    weight: Column | None = None,
    min_rows: int | None = None,
    tasks: int | None = None,
    task_rows: int | None = None,
) -> dict[int, HotKeyStats]:
    """Return stats for each hot value of a non-null integer key. Each row counts as ``weight`` rows (default 1).

    Runs one narrow scan with map-side aggregation. By definition there are at most four hot keys per shuffle
    partition, regardless of data size. ``min_rows`` overrides the session's minimum hot key threshold, and ``tasks``
    overrides its shuffle partition count. ``task_rows`` assumes enough partitions to hold at most that many rows
    each, so the size of the largest non-hot key does not grow with the data.
    """
    counts_df = (
        df.groupBy(key)
        .agg(F.sum(F.lit(1) if weight is None else weight))
        .toDF("key", "rows")
    )
    hot_keys_df = _filter_hot_key_counts(counts_df, min_rows, tasks, task_rows)
    return {row.key: HotKeyStats(row.rows, row.salts) for row in hot_keys_df.collect()}


def count_with_hot_keys(
    df: DataFrame, key: Column | str, task_rows: int | None = None
) -> tuple[int, dict[int, HotKeyStats]]:
    """Return the total row count and the result of ``find_hot_keys`` in a single scan."""
    counts_df = df.groupBy(key).count().toDF("key", "rows")
    total_df = counts_df.agg(F.zeroifnull(F.sum("rows")).alias("rows"))
    results = (
        _filter_hot_key_counts(counts_df, task_rows=task_rows)
        .unionByName(total_df, allowMissingColumns=True)
        .collect()
    )
    (row_count,) = (row.rows for row in results if row.salts is None)
    return row_count, {
        row.key: HotKeyStats(row.rows, row.salts) for row in results if row.salts
    }


def split_by_hot_keys(
    df: DataFrame, key: Column, hot_keys: Iterable[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot and hot rows, using the keys returned by ``find_hot_keys``."""
    hot_keys_df = literal_table(
        df.sparkSession, ([value] for value in hot_keys), "_hot_key"
    )
    join_condition = key == F.col("_hot_key")
    return df.join(hot_keys_df, join_condition, "left_anti"), df.join(
        hot_keys_df, join_condition, "left_semi"
    )


def with_salt_count(
    df: DataFrame, key: Column, hot_keys: Mapping[int, HotKeyStats], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of salts for each row's key, which is 1 unless the key is hot."""
    if not hot_keys:
        return df.withColumn(output_col, F.lit(1))
    salts_df = literal_table(
        df.sparkSession,
        ((value, stats.salts) for value, stats in hot_keys.items()),
        "_hot_key",
        output_col,
    )
    joined_df = df.join(salts_df, key == F.col("_hot_key"), "left")
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.lit(1))).drop(
        "_hot_key"
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    agg_func: Callable[[Column], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of ``values``, aggregated with ``agg_func`` (sum, min or max) over the non-null key.

    A plain window would send all of a key's rows to one task. Instead, rows are salted by the hash of
    ``salt_by``, and the window combines only one partial aggregate per salt.
    """
    salt_count = settings.shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_share", F.pmod(F.xxhash64(salt_by), F.lit(salt_count)))
    key_window = Window.partitionBy(key)
    agg_exprs = (
        agg_func(agg_func(value)).over(key_window).alias(name)
        for name, value in values.items()
    )
    return salted_df.join(
        salted_df.groupBy(key, "_share").agg(*agg_exprs), [key, "_share"]
    ).drop("_share")
