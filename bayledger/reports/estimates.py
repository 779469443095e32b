"""Approximate reports based on sketches and samples, for queries whose exact result needs a full shuffle."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from bayledger.functions.parsing import nan_to_null
from bayledger.functions.times import event_date
from bayledger.operators.joins import join_dimension
from bayledger.operators.ranking import top_per_key
from bayledger.star.facts import get_order_column
from bayledger.star.lookup import SECTION, join_zones, sum_by_zone, get_zone_join_key

# 2**14 registers give a standard error of 0.8% in at most 16 KB; small sets are stored far more compactly.
SKETCH_BITS = 14
# Table-wide sketches are pre-merged by this many tasks, so that no task receives one sketch per input split.
MERGE_TASKS = 64


def _merge_task_id() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS)).alias("merge_task")


def daily_spot_sketches(facts: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of spot IDs per section and day."""
    return (
        facts.dropna(subset=[SECTION, "spot_id", "event_timestamp"])
        .groupBy(SECTION, event_date())
        .agg(
            F.count("*").alias("total_events"),
            F.hll_sketch_agg("spot_id", SKETCH_BITS).alias("spots"),
        )
    )


def estimate_active_spots(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active spots per section-day, section-week and week, using only the daily sketches."""

    def merge_sketches(sketches: DataFrame, *group_cols: Column | str) -> DataFrame:
        aggregates = F.sum("total_events").alias("total_events"), F.hll_union_agg(
            "spots"
        ).alias("spots")
        return sketches.groupBy(*group_cols).agg(*aggregates)

    week_start = F.date_sub("event_date", F.weekday("event_date")).alias("period_start")
    weekly_sketches = merge_sketches(daily_sketches, SECTION, week_start)
    sketches_by_grain = {
        "section_day": daily_sketches.withColumnRenamed("event_date", "period_start"),
        "section_week": weekly_sketches,
        "all_week": merge_sketches(weekly_sketches, "period_start").withColumn(
            SECTION, F.lit(None).cast("string")
        ),
    }
    approx_spots = F.hll_sketch_estimate("spots").alias("approx_spots")
    estimates = (
        sketches.select(
            F.lit(grain).alias("grain"),
            SECTION,
            "period_start",
            "total_events",
            approx_spots,
        )
        for grain, sketches in sketches_by_grain.items()
    )
    return reduce(DataFrame.unionByName, estimates)


def source_profile(df: DataFrame) -> DataFrame:
    """Profile a flat table's columns in one scan: null or NaN count, max string length and estimated cardinality."""

    def build_partial_agg(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            value = nan_to_null(value)
        length = (
            F.length(value)
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("int")
        )
        # Hashing lets the sketch accept any type, count the empty string, and treat -0.0 as 0.0.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        stats = (
            F.count(value).alias("filled"),
            F.max(length).alias("longest"),
            sketch.alias("sketch"),
        )
        return F.struct(*stats).alias(field.name)

    def build_final_agg(name: str) -> Column:
        stats = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum("_rows")).alias("total_rows"),
            F.zeroifnull(F.sum(F.col("_rows") - stats["filled"])).alias("null_rows"),
            F.max(stats["longest"]).alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg(stats["sketch"], True)).alias(
                "approx_distinct"
            ),
        )

    by_task = df.select("*", _merge_task_id()).groupBy("merge_task")
    partials = by_task.agg(
        F.count("*").alias("_rows"), *map(build_partial_agg, df.schema)
    )
    return partials.agg(
        F.array(*map(build_final_agg, df.columns)).alias("profile")
    ).select(F.inline("profile"))


def duration_percentiles(
    facts: DataFrame, zones: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of booked minutes per zone, with a rank error of ``1 / accuracy``."""
    booked_events = facts.filter(
        (F.col("is_occupied") == 1) & (F.col("parking_duration_mins") > 0)
    )
    fractions = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx(
        "parking_duration_mins", list(fractions.values()), accuracy
    )
    return (
        join_zones(booked_events, zones, get_order_column(facts))
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("total_events"),
            *(percentiles[i].alias(name) for i, name in enumerate(fractions)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, sender_cols: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of the rows, for each sender kind and its column.

    The frequent-items sketch is accurate to within 10% of that share. The threshold is lowered by the same amount,
    so no heavy hitter is missed and no value below 80% of the share is reported.
    """
    max_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        df.select(
            _merge_task_id(),
            *(
                F.col(column).cast("string").alias(kind)
                for kind, column in sender_cols.items()
            ),
        )
        .unpivot("merge_task", list(sender_cols), "kind", "sender")
        .dropna()
        .groupBy("kind", "merge_task")
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"approx_top_k_accumulate(sender, {max_tracked})").alias("sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(
            "kind",
            "messages",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(F.col("count") >= F.col("messages") * (0.9 * min_share))
        .select(
            "kind",
            F.col("item").alias("sender"),
            F.col("count").alias("approx_messages"),
        )
    )


def sample_events_by_zone(
    facts: DataFrame, zones: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of up to ``sample_size`` events per zone, weighted to scale to zone totals.

    Each event gets a hash-based random key, so task retries are deterministic, and the smallest keys are selected.
    Keys above a threshold are filtered out before the shuffle (Meng, 2013); oversampling keeps the probability of an
    undersized sample below 1e-20.
    """
    join_key = get_zone_join_key(zones)
    order_col = get_order_column(facts)
    zone_sizes = sum_by_zone(facts, zones, [], {"zone_events": F.count("*")}).select(
        "zone_name", "zone_events"
    )
    events = join_dimension(
        facts,
        zones.select(join_key, "zone_name").join(zone_sizes, "zone_name"),
        join_key,
        order_col,
    )
    events = events.withColumn("lot", F.xxhash64(F.lit(seed), order_col))
    oversample_size = sample_size + 50 + math.sqrt(50**2 + 100 * sample_size)
    is_candidate = F.col("lot") / 2.0**64 + 0.5 <= oversample_size / F.col(
        "zone_events"
    )
    weight = F.col("zone_events") / F.least("zone_events", F.lit(sample_size))
    return top_per_key(
        events.filter(is_candidate), ["zone_name"], ["lot", order_col], sample_size
    ).select(
        order_col,
        "zone_name",
        "event_timestamp",
        "spot_id",
        "occupancy_status",
        weight.alias("sample_weight"),
    )
