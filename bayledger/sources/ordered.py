"""Read a table in sorted order without a shuffle when its files are already range-partitioned by the sort key."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bayledger import settings

# Each run adds a separate scan to the plan. Above this limit, planning costs more than skipping the shuffle saves.
MAX_RUNS = 1024
# The target row count per run is the session's split size divided by this value, capped at one million.
_SPLIT_BYTES_PER_ROW = 128
_MAX_RUN_ROWS = 1_000_000


@dataclass
class _FileRun:
    """A group of files whose sort key ranges do not overlap those of any file outside the group."""

    last: int
    rows: int = 0
    paths: list[str] = field(default_factory=list)


def target_rows_per_run(spark: SparkSession) -> int:
    """Return the number of rows one task should sort, using the split size as a proxy for per-task memory."""
    return max(
        min(settings.split_bytes(spark) // _SPLIT_BYTES_PER_ROW, _MAX_RUN_ROWS), 1
    )


def file_ranges(df: DataFrame, sort_key: str) -> list[Row]:
    """Collect each file's ``uri``, row count (``rows``), and min (``first``) and max (``last``) of ``sort_key``.

    Return an empty list unless ``df`` is read directly from multiple Parquet files and has no null sort keys.
    """
    paths = df.inputFiles()
    if len(paths) < 2 or not all(path.endswith(".parquet") for path in paths):
        return []
    # After a shuffle the input file name is empty, and a path filter might not be pushed down to the scan.
    has_file_and_key = (F.input_file_name() != "") & F.col(sort_key).isNotNull()
    aggregates = (
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("rows"),
    )
    try:
        uri = F.when(has_file_and_key, df.metadataColumn("_metadata")["file_path"])
        ranges_df = (
            df.select(uri.alias("uri"), sort_key).groupBy("uri").agg(*aggregates)
        )
    except AnalysisException:
        return []
    file_stats = ranges_df.collect()
    return file_stats if all(file.uri for file in file_stats) else []


def union_in_order(run_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union single-partition DataFrames, preserving their partition boundaries and order."""
    # Spark would merge a union of only single-partition inputs into one partition, so append two empty partitions.
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in run_dfs[0].schema
    )
    dfs = [
        *run_dfs,
        run_dfs[0]
        .sparkSession.range(0, 2, 1, 2)
        .filter("id < 0")
        .select(*null_columns),
    ]
    while len(dfs) > 1:
        dfs = [reduce(DataFrame.union, dfs[i : i + 2]) for i in range(0, len(dfs), 2)]
    return dfs[0]


def _find_file_runs(df: DataFrame, sort_key: str, min_rows: int) -> list[_FileRun]:
    """Group files into runs in ascending order, merging each small run with the next. Collects one row per file."""
    by_file = df.groupBy(F.col("_metadata.file_path").alias("uri"))
    ranges_df = by_file.agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("rows"),
    )
    runs: list[_FileRun] = []
    for file in sorted(ranges_df.collect(), key=lambda file: file.first):
        if not runs or (file.first > runs[-1].last and runs[-1].rows >= min_rows):
            runs.append(_FileRun(file.last))
        run = runs[-1]
        run.last, run.rows = max(run.last, file.last), run.rows + file.rows
        run.paths.append(re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(file.uri)))
    return runs


def read_in_order(df: DataFrame, sort_key: str) -> DataFrame:
    """Globally sort ``df`` by a non-null integer column.

    ``df`` must be an unfiltered Parquet scan without partition columns. Each run of files is read and sorted by
    one task. Falls back to Spark's distributed sort if a run is too large for that.
    """
    spark = df.sparkSession
    skew_threshold = settings.hot_key_rows(spark)
    runs = _find_file_runs(df, sort_key, skew_threshold)
    total_rows = sum(run.rows for run in runs)
    rows_per_core = min(
        total_rows / spark.sparkContext.defaultParallelism, target_rows_per_run(spark)
    )
    rows_per_task = max(
        total_rows / settings.shuffle_partitions(spark), rows_per_core, skew_threshold
    )
    if not 1 < len(runs) <= MAX_RUNS or any(
        run.rows > 2 * rows_per_task for run in runs
    ):
        return df.orderBy(sort_key)
    scans = [spark.read.schema(df.schema).parquet(*run.paths) for run in runs]
    return union_in_order([scan.coalesce(1) for scan in scans]).sortWithinPartitions(
        sort_key
    )
