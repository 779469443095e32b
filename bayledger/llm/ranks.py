"""Gapless ranking within a small number of groups that may be heavily skewed."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.llm.corpus import spare_name
from bayledger.operators.literals import literal_table

_RANGES_PER_PARTITION = 8


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    by: Sequence[Column],
    rank_col: str,
) -> DataFrame:
    """Add ``rank_col``, a zero-based rank within each value of the integer ``group_col``, ordered by the hash of ``by``.

    ``group_sizes`` maps each group to its row count. Groups are split into hash-range buckets in proportion to their
    size, and a window function numbers the rows in each bucket. Bucket sizes are collected to the driver: at most one
    per group plus eight per shuffle partition. The ranks do not depend on the number of buckets.
    """
    spark = df.sparkSession
    num_buckets_col, bucket_col, offset_col = map(
        spare_name, ("shares", "share", "before")
    )
    target_buckets = _RANGES_PER_PARTITION * settings.shuffle_partitions(spark)
    total_rows = sum(group_sizes.values())
    buckets_per_group = literal_table(
        spark,
        (
            (key, 1 + size * target_buckets // total_rows)
            for key, size in group_sizes.items()
        ),
        group_col,
        num_buckets_col,
    )
    sort_hash = F.shiftrightunsigned(F.xxhash64(*by), 32)
    bucketed = df.join(buckets_per_group, group_col).withColumn(
        bucket_col, F.shiftright(sort_hash * F.col(num_buckets_col), 32)
    )

    offsets, running_counts = [], Counter()
    for key, bucket, size in sorted(
        bucketed.groupBy(group_col, bucket_col).count().collect()
    ):
        offsets.append((key, bucket, running_counts[key]))
        running_counts[key] += size

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(sort_hash, *by)
    )
    with_offsets = bucketed.join(
        literal_table(spark, offsets, group_col, bucket_col, offset_col),
        [group_col, bucket_col],
    )
    return with_offsets.withColumn(
        rank_col, F.col(offset_col) + rank_in_bucket - 1
    ).drop(num_buckets_col, bucket_col, offset_col)
