"""Range-partition documents into shards of nearly equal size, using splitters from a size-weighted sample of the keys.

A document's sort key is the hash of its text, then its id. Splitters divide the keys into many more ranges than shards.
Range sizes are computed exactly, oversized ranges are resampled and split, and consecutive ranges form a shard. No task
ever holds a whole shard, and a poor sample costs another pass over the keys but does not affect balance.

Samples, splitters and range sizes are collected to the driver. Their number scales with the number of shards and
shuffle partitions, not with the data volume.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.llm.corpus import (
    NULL_ID_SENTINEL,
    row_key,
    spare_name,
    store,
    text_or_empty,
)
from bayledger.operators.literals import literal_table
from bayledger.operators.ranges import with_range_number

Key = tuple[int, int]

_MIN_INT64 = -(2**63)
_RANGES_PER_SHARD = 128
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
# A range is oversized if its weight exceeds this multiple of the average.
_MAX_SKEW_FACTOR = 2


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    weight: int
    divisible: bool


def _sort_key() -> Column:
    return F.struct(
        F.xxhash64(text_or_empty()).alias("text"), row_key()["id"].alias("id")
    )


def _document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def _with_range(
    rows: DataFrame, splitters: Sequence[Key], key: str = "key", name: str = "range"
) -> DataFrame:
    return with_range_number(
        rows, [F.col(key)["text"], F.col(key)["id"]], splitters, name
    )


def _compute_range_stats(keys: DataFrame, splitters: Sequence[Key]) -> list[_Range]:
    has_multiple_keys = F.min(F.xxhash64("key")) != F.max(F.xxhash64("key"))
    ranges = _with_range(keys, splitters).groupBy("range")
    return sorted(
        _Range(*row)
        for row in ranges.agg(
            F.sum("rows"), F.sum("size"), F.sum("weight"), has_multiple_keys
        ).collect()
    )


def _sample_splitters(
    keys: DataFrame,
    current_splitters: Sequence[Key],
    range_ids: Sequence[int],
    target_weight: float,
    seed: int,
) -> set[Key]:
    """Return the current splitters plus new ones in the given ranges, at sample quantiles ``target_weight`` apart."""
    weight_per_sample = target_weight / _SAMPLES_PER_RANGE
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / 2**53
    sample = (
        keys.filter(uniform_hash * weight_per_sample < F.col("weight"))
        .transform(_with_range, current_splitters)
        .join(
            literal_table(
                keys.sparkSession, ([range_id] for range_id in range_ids), "range"
            ),
            "range",
        )
        .select("range", "key.*", F.greatest("weight", F.lit(weight_per_sample)))
    )
    splitters = set(current_splitters)
    for _, range_samples in groupby(sorted(sample.collect()), key=lambda row: row[0]):
        running_weight = 0.0
        for _, text_hash, doc_id, weight in range_samples:
            if weight > target_weight:
                # Isolate a hot key in its own range, whether or not the adjacent keys were sampled.
                splitters |= {
                    (text_hash, doc_id),
                    (
                        (text_hash, doc_id + 1)
                        if doc_id < NULL_ID_SENTINEL
                        else (text_hash + 1, _MIN_INT64)
                    ),
                }
                running_weight = 0.0
            elif running_weight + weight > target_weight:
                # Split before a group of identical texts. Split within the group only if that was not enough.
                splitters.add(
                    (text_hash, doc_id)
                    if (text_hash, _MIN_INT64) in splitters
                    else (text_hash, _MIN_INT64)
                )
                running_weight = weight
            else:
                running_weight += weight
    return splitters


def _compute_balanced_ranges(
    docs: DataFrame, num_ranges: int
) -> tuple[list[Key], list[_Range]]:
    """Add splitters until no divisible range is oversized, and return them with the resulting ranges."""
    keys = store(
        docs.groupBy(_sort_key().alias("key")).agg(
            F.count("*").alias("rows"), F.sum(_document_size()).alias("size")
        )
    )
    total_rows, total_size = keys.agg(F.sum("rows"), F.sum("size")).first()
    if not total_rows:
        return [], []
    # Weight each row by its size plus the mean size, to bound both the bytes and the row count of a range.
    keys = keys.withColumn(
        "weight", F.col("size") + F.col("rows") * (total_size // total_rows)
    )
    target_weight = (total_size + total_size // total_rows * total_rows) / num_ranges
    splitters, oversized_ids, seed = [], [0], 0
    while oversized_ids:
        splitters = sorted(
            _sample_splitters(keys, splitters, oversized_ids, target_weight, seed)
        )
        ranges = _compute_range_stats(keys, splitters)
        oversized_ids = [
            stats.number
            for stats in ranges
            if stats.divisible and stats.weight > _MAX_SKEW_FACTOR * target_weight
        ]
        seed += 1
    return splitters, ranges


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` (from 0) and ``slot`` (contiguous from 0 per shard).

    A shard's size differs from the mean by at most 1/32 of the mean, or by the size of the largest document. Shards
    and slots follow the sort key, so the order is pseudo-random and identical texts are adjacent. Identical texts are
    split across shards only if they do not fit in one range. Null text is treated as empty, duplicate rows each get
    their own slot, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    num_ranges = max(
        _RANGES_PER_SHARD * num_shards,
        _RANGES_PER_PARTITION * settings.shuffle_partitions(spark),
    )
    splitters, ranges = _compute_balanced_ranges(docs, num_ranges)

    total_size = sum(stats.size for stats in ranges)
    byte_offset = 0
    shard_row_counts = [0] * num_shards
    assignments = []
    for stats in ranges:
        midpoint_shard = (2 * byte_offset + stats.size) * num_shards // (2 * total_size)
        assignments.append(
            (stats.number, midpoint_shard, shard_row_counts[midpoint_shard])
        )
        byte_offset += stats.size
        shard_row_counts[midpoint_shard] += stats.rows

    key_col, range_col, shard_col, first_slot_col = map(
        spare_name, ("key", "range", "shard", "first_slot")
    )
    slot = (
        F.col(first_slot_col)
        + F.row_number().over(Window.partitionBy(range_col).orderBy(key_col))
        - 1
    )
    return (
        docs.withColumn(key_col, _sort_key())
        .transform(_with_range, splitters, key_col, range_col)
        .join(
            literal_table(spark, assignments, range_col, shard_col, first_slot_col),
            range_col,
            "left",
        )
        .withColumns(
            {
                "size": _document_size(),
                "shard": F.col(shard_col).cast("int"),
                "slot": slot,
            }
        )
        .drop(key_col, range_col, shard_col, first_slot_col)
    )


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write the documents to a new Parquet directory partitioned by ``shard``, with each file sorted by ``slot``."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
