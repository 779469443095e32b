"""Advisory data quality checks on facts. Unlike constraints, they report issues without necessarily failing a load."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.occupancy import is_valid_status
from bayledger.star.lookup import get_zone_join_key

# Natural key of a reading. It does not include the section.
READING_KEY = ("spot_id", "event_timestamp")

CHECKS = ("null_zones", "duplicate_readings", "invalid_status")


def all_zero(count_cols: Sequence[str]) -> Column:
    """Return a condition that is true when all the given count columns are zero."""
    return reduce(and_, (F.col(name) == 0 for name in count_cols))


def has_invalid_status() -> Column:
    return ~is_valid_status(F.col("occupancy_status"))


def count_row_violations(
    facts: DataFrame, zones: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``total_events``, ``null_zones`` and ``invalid_status`` per group, aggregating before the zone join."""
    join_key = get_zone_join_key(zones)
    counts = F.count("*").alias("events"), F.count_if(has_invalid_status()).alias(
        "invalid"
    )
    totals = facts.groupBy(*group_cols, join_key).agg(*counts)
    metrics = {
        "total_events": F.col("events"),
        "null_zones": F.when(F.col("found").isNull(), F.col("events")),
        "invalid_status": F.col("invalid"),
    }
    grouped = totals.join(
        zones.select(join_key, F.lit(True).alias("found")), join_key, "left"
    ).groupBy(*group_cols)
    return grouped.agg(
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
    )


def count_violations(
    facts: DataFrame, group_cols: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Count ``total_rows``, ``duplicate_readings`` and the rows matching each named condition, per group.

    Every row after the first for a spot and timestamp is a duplicate. Nulls are treated as equal.
    """
    per_reading = facts.groupBy(*group_cols, *READING_KEY).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
    count_cols = ("total_rows", "duplicate_readings", *checks)
    return (
        per_reading.withColumn("duplicate_readings", F.col("total_rows") - 1)
        .groupBy(*group_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )


def quality_verdict(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row with the three counts and ``passed`` (all are zero). Only the duplicate check shuffles facts."""
    results = count_row_violations(facts, zones).unionByName(
        count_duplicate_readings(facts), allowMissingColumns=True
    )
    return results.agg(*(F.sum(check).alias(check) for check in CHECKS)).withColumn(
        "passed", all_zero(CHECKS)
    )


def count_null_zones(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Count facts with no matching zone."""
    return count_row_violations(facts, zones).select("null_zones")


def count_duplicate_readings(facts: DataFrame) -> DataFrame:
    """Count duplicate facts by spot and timestamp, excluding the first occurrence."""
    return count_violations(facts, [], {}).select("duplicate_readings")


def count_invalid_status(facts: DataFrame) -> DataFrame:
    """Count facts whose status is neither occupied nor vacant."""
    return facts.agg(F.count_if(has_invalid_status()).alias("invalid_status"))


def stage_row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named stage with its ``row_count``."""
    counts = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)
