"""Consecutive row numbers and running aggregates at any scale, without a single-partition sort.

The ordering is split into blocks. A window function processes each block, and one summary row per block
propagates the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.operators.joins import join_null_safe
from bayledger.operators.literals import literal_array
from bayledger.operators.ranges import with_range_number
from bayledger.operators.skew import find_hot_keys, split_by_hot_keys
from bayledger.sources.ordered import (
    MAX_RUNS,
    file_ranges,
    union_in_order,
    target_rows_per_run,
)
from bayledger.sources.scratch import materialize

# Splitting a unique 64-bit sort key at these bit widths caps each window at 2**25 rows, regardless of gaps.
ORDER_BITS = (14, 25)
# For microsecond timestamps: blocks of about 71 minutes, or roughly 7,000 per year.
TIME_BITS = (32,)
# For microsecond timestamps that may be concentrated in one second or spread over days.
_HOT_KEY_BITS = (14, 9, 9)
# Scanning a row this many times takes about as long as shuffling it once, and uses no disk space.
_MAX_SCANS = 12


def _add_null_safe(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def _with_prefix_aggregate(
    df: DataFrame,
    within: Sequence[str],
    order_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``_earlier``, the aggregate of ``_value`` over the preceding rows of the same group."""

    def aggregate_preceding(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate("_value").over(window)

    if not block_bits:
        return df.withColumn("_earlier", aggregate_preceding(*within))
    block_col = f"_block{len(block_bits)}"
    # A non-nullable block column avoids inferred null filters, so both plan branches can reuse the same shuffles.
    df = df.withColumn(block_col, F.shiftright(F.zeroifnull(order_col), block_bits[0]))
    summaries = df.groupBy(*within, block_col).agg(aggregate("_value").alias("_value"))
    block_prefixes = _with_prefix_aggregate(
        summaries, within, block_col, aggregate, combine, block_bits[1:]
    )
    return (
        df.withColumn("_earlier", aggregate_preceding(*within, block_col))
        .join(
            block_prefixes.select(
                *within, block_col, F.col("_earlier").alias("_carried")
            ),
            [*within, block_col],
        )
        .withColumn("_earlier", combine(F.col("_carried"), F.col("_earlier")))
        .drop(block_col, "_carried")
    )


def with_row_number(
    df: DataFrame,
    order_col: str,
    output_col: str,
    within: Sequence[str] = (),
    block_bits: Sequence[int] = ORDER_BITS,
) -> DataFrame:
    """Add row numbers 1..n as ``output_col``, partitioned by ``within`` and ordered by the integer ``order_col``.

    ``order_col`` must be unique within a group, and neither it nor the group columns may be null. The rows are
    shuffled once; the block sizes come from a second scan of only those columns.
    """
    counted = _with_prefix_aggregate(
        df.withColumn("_value", F.lit(1)),
        within,
        order_col,
        F.sum,
        _add_null_safe,
        block_bits,
    )
    return counted.select(
        *df.columns, (_add_null_safe(F.col("_earlier"), F.lit(1))).alias(output_col)
    )


def compute_order_ranges(
    df: DataFrame, order_col: str, num_ranges: int | None = None
) -> list[Row]:
    """Split a unique integer sort key into roughly equal ranges, each with its ``first_block`` and exact ``rows_before``.

    Scans only ``order_col``. Returns at most ``num_ranges`` ranges, which defaults to the shuffle partition count.
    """
    block_sizes = df.groupBy(F.shiftright(order_col, ORDER_BITS[0]).alias("block")).agg(
        F.count("*").alias("_value")
    )
    rows_before = F.zeroifnull("_earlier")
    fraction_before = rows_before / block_sizes.agg(F.sum("_value")).scalar()
    ranges = (
        _with_prefix_aggregate(
            block_sizes, [], "block", F.sum, _add_null_safe, ORDER_BITS[1:]
        )
        .withColumn(
            "range",
            F.floor(
                fraction_before
                * (num_ranges or settings.shuffle_partitions(df.sparkSession))
            ),
        )
        .groupBy("range")
        .agg(
            F.min("block").alias("first_block"), F.min(rows_before).alias("rows_before")
        )
    )
    return sorted(ranges.collect())


def _row_number_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1


def with_row_number_from_ranges(
    df: DataFrame, order_col: str, output_col: str, ranges: Sequence[Row]
) -> DataFrame:
    """Add global row numbers using ranges from ``compute_order_ranges``. The result is globally sorted."""
    boundaries = [[order_range.first_block] for order_range in ranges[1:]]
    bucketed = with_range_number(
        df, [F.shiftright(order_col, ORDER_BITS[0])], boundaries, "_range"
    )
    rows_before = F.get(
        literal_array(([order_range.rows_before] for order_range in ranges), "rows"),
        "_range",
    )["rows"]
    sorted_df = bucketed.repartitionById(
        max(len(ranges), 1), "_range"
    ).sortWithinPartitions(order_col)
    return sorted_df.select(
        *df.columns, (rows_before + _row_number_in_partition()).alias(output_col)
    )


def with_row_number_from_files(
    df: DataFrame, order_col: str, output_col: str
) -> DataFrame | None:
    """Like ``with_row_number_from_ranges``, but without a shuffle: each task reads the files overlapping its range.

    This suits files written in arrival order, including by concurrent writers. Returns None if the rows are not
    read directly from files, or if the files overlap so much that a shuffle is cheaper.
    """
    spark = df.sparkSession
    files = file_ranges(df, order_col)
    cores = spark.sparkContext.defaultParallelism
    total_rows = sum(file.rows for file in files)
    num_tasks = ceil(total_rows / (target_rows_per_run(spark) * cores)) * cores
    if total_rows <= settings.hot_key_rows(spark) or num_tasks > MAX_RUNS:
        return None
    ranges = compute_order_ranges(df, order_col, num_tasks)
    lows = [order_range.first_block << ORDER_BITS[0] for order_range in ranges]
    highs = [*(low - 1 for low in lows[1:]), max(file.last for file in files)]
    file_groups = [
        [file for file in files if file.first <= high and file.last >= low]
        for low, high in zip(lows, highs)
    ]
    if (
        sum(file.rows for file_group in file_groups for file in file_group)
        > min(_MAX_SCANS, len(ranges) / 2) * total_rows
    ):
        return None

    def number_range(
        order_range: Row, low: int, high: int, file_group: Sequence[Row]
    ) -> DataFrame:
        file_filter = df.metadataColumn("_metadata")["file_path"].isin(
            [file.uri for file in file_group]
        )
        sorted_run = (
            df.filter(file_filter & F.col(order_col).between(low, high))
            .coalesce(1)
            .sortWithinPartitions(order_col)
        )
        return sorted_run.withColumn(
            output_col, _row_number_in_partition() + order_range.rows_before
        )

    return union_in_order(list(map(number_range, ranges, lows, highs, file_groups)))


def _with_preceding_extreme(
    df: DataFrame,
    value_col: str,
    order_col: str,
    output_col: str,
    within: Sequence[str],
    least: bool,
    hot_bits: Sequence[int],
) -> DataFrame:
    aggregate, combine = (F.min, F.least) if least else (F.max, F.greatest)

    def with_extreme(subset: DataFrame, block_bits: Sequence[int]) -> DataFrame:
        aggregated = _with_prefix_aggregate(
            subset.withColumn("_value", F.col(value_col)),
            within,
            order_col,
            aggregate,
            combine,
            block_bits,
        )
        return aggregated.select(*df.columns, F.col("_earlier").alias(output_col))

    hot_keys = find_hot_keys(df, F.xxhash64(*within))
    if not hot_keys:
        return with_extreme(df, ())
    regular_df, hot_df = split_by_hot_keys(df, F.xxhash64(*within), hot_keys)
    return with_extreme(regular_df, ()).unionByName(with_extreme(hot_df, hot_bits))


def with_preceding_max(
    df: DataFrame, value_col: str, order_col: str, output_col: str, key: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the key's preceding rows. Only hot keys are split into blocks."""
    return _with_preceding_extreme(
        df, value_col, order_col, output_col, [key], least=False, hot_bits=ORDER_BITS
    )


def with_preceding_min(
    df: DataFrame, value_col: str, time_col: str, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Add the minimum of ``value_col`` over the group's preceding rows, ordered by a unique ``time_col``."""
    return _with_preceding_extreme(
        df, value_col, time_col, output_col, within, least=True, hot_bits=_HOT_KEY_BITS
    )


def materialize_sorted(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by any total order and add an increasing integer ``_place`` that is consecutive within each ``_range``.

    Spark samples its range partition boundaries, so the result is materialized to keep them stable.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )


def with_row_number_by_sort(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Like ``with_row_number`` for any total order, using Spark's range partitions as blocks."""
    sorted_df = materialize_sorted(df, [*within, *order_by])
    running_window = Window.partitionBy(*within).orderBy("_range")
    offsets = (
        sorted_df.groupBy(*within, "_range")
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            *within,
            "_range",
            (F.sum("rows").over(running_window) - F.col("last_place")).alias("_shift"),
        )
    )
    joined = join_null_safe(sorted_df, materialize(offsets), [*within, "_range"])
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
