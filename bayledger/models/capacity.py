"""Capacity planning: recommendations to add, remove or share parking spaces.

A zone's monitored spots are treated as a sample of all its spaces. A zone needs more capacity if its time-weighted
occupancy in the busiest period of a typical week exceeds the target. Reductions are more conservative and are based on
peak occupancy, because a period's mean hides the hours in which the spaces are needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.times import DAY_PART_HOURS, week_part
from bayledger.operators.timeline import repartition_spans
from bayledger.reports.usage import time_weighted_occupancy
from bayledger.star.lookup import build_section_zone_map
from bayledger.star.releases import clean_releases


@dataclass(frozen=True)
class CapacityPolicy:
    """Planning thresholds, as fractions of zone capacity unless the field name indicates otherwise."""

    target_load: float = 0.85
    remove_below: float = 0.5
    share_below: float = 0.5
    peak_quantile: float = 0.99
    min_spot_hours: int = 200
    standard_errors: float = 1.0


def compute_weekly_demand(
    hourly_occupancy: DataFrame, peak_quantile: float
) -> DataFrame:
    """Find each zone's ``busiest``, ``fullest`` and ``quietest`` period of the week from ``time_weighted_occupancy``.

    Each period has a mean ``load``, a ``peak`` (a high quantile of hourly load) and a standard error, which treats one
    spot in one day part of one day as an observation. ``busiest`` is selected by mean load; ``fullest`` and
    ``quietest`` by peak plus standard error.
    """
    period_stats = hourly_occupancy.groupBy(
        "zone_name", week_part(F.col("hour_start")).alias("period")
    ).agg(
        (F.sum("occupied_seconds") / F.sum("observed_seconds")).alias("load"),
        (F.sum("observed_seconds") / 3600).alias("spot_hours"),
        F.percentile("occupancy_rate", peak_quantile).alias("peak"),
    )
    observations = F.col("spot_hours") / DAY_PART_HOURS
    # Agresti-Coull adjustment: two pseudo-observations per outcome keep the error nonzero for small, constant samples.
    smoothed_load = (F.col("load") * observations + 2) / (observations + 4)
    standard_error = F.sqrt(smoothed_load * (1 - smoothed_load) / (observations + 4))
    estimate = F.struct("load", "peak", standard_error.alias("error"), "period")
    peak_sort_key = F.struct(F.col("peak") + standard_error, estimate)
    return period_stats.groupBy("zone_name").agg(
        F.sum("spot_hours").alias("observed_spot_hours"),
        F.max(estimate).alias("busiest"),
        F.max_by(estimate, peak_sort_key).alias("fullest"),
        F.min_by(estimate, peak_sort_key).alias("quietest"),
    )


def summarize_capacity(zones: DataFrame, releases: DataFrame) -> DataFrame:
    """Return each zone's latest capacity, its change since the first release, and whether it is still listed."""
    latest_capacities = (
        clean_releases(releases)
        .groupBy("zone_name")
        .agg(
            F.max("release_date").alias("last_listed"),
            F.max_by("total_capacity", "release_date").alias("latest"),
        )
    )
    capacity = F.coalesce("latest", "total_capacity")
    return zones.join(latest_capacities, "zone_name", "left").select(
        "zone_name",
        capacity.alias("current_capacity"),
        (capacity - F.col("total_capacity")).alias("recent_change"),
        F.col("last_listed")
        .eqNullSafe(releases.agg(F.max("release_date")).scalar())
        .alias("listed"),
    )


def recommend_actions(
    demand: DataFrame, capacities: DataFrame, policy: CapacityPolicy
) -> DataFrame:
    """Recommend one ``action`` per zone, with the number of ``spaces`` affected.

    ``add`` sizes the zone to meet the target load in its busiest period, and ``remove`` at its weekly peak. ``share``
    offers other users the spaces not needed at the peak of the quietest period. A threshold counts as crossed only
    beyond the estimate's margin of error. ``wait`` defers an action that would reverse a recent capacity change.
    ``measure`` (insufficient data) and ``delisted`` mark zones with no recommendation.
    """
    capacity = F.col("current_capacity")
    recent_change = F.col("recent_change")

    def load_bound(period: str, sign: int) -> Column:
        return F.col(period)["load"] + F.col(period)["error"] * (
            sign * policy.standard_errors
        )

    def peak_upper_bound(period: str) -> Column:
        return F.col(period)["peak"] + F.col(period)["error"] * policy.standard_errors

    def required_capacity(load: Column) -> Column:
        return F.ceil(capacity * load / policy.target_load)

    is_undersized = load_bound("busiest", -1) > policy.target_load
    is_oversized = peak_upper_bound("fullest") < policy.remove_below
    action = (
        F.when(~F.col("listed"), "delisted")
        .when(F.col("observed_spot_hours") < policy.min_spot_hours, "measure")
        .when(is_undersized, F.when(recent_change < 0, "wait").otherwise("add"))
        .when(is_oversized, F.when(recent_change > 0, "wait").otherwise("remove"))
        .when(peak_upper_bound("quietest") < policy.share_below, "share")
        .otherwise("keep")
    )
    spaces = (
        F.when(
            F.col("action") == "add",
            required_capacity(load_bound("busiest", 0)) - capacity,
        )
        .when(
            F.col("action") == "remove",
            capacity - required_capacity(peak_upper_bound("fullest")),
        )
        .when(
            F.col("action") == "share",
            capacity - required_capacity(peak_upper_bound("quietest")),
        )
        .otherwise(0)
    )
    return (
        demand.join(capacities, "zone_name")
        .withColumn("action", action)
        .select(
            "zone_name",
            "action",
            spaces.alias("spaces"),
            "current_capacity",
            "recent_change",
            F.col("busiest.period").alias("busiest_period"),
            F.col("busiest.load").alias("busiest_load"),
            F.col("quietest.period").alias("quietest_period"),
            F.col("quietest.load").alias("quietest_load"),
            F.col("quietest.peak").alias("quietest_peak"),
            "observed_spot_hours",
        )
    )


def plan_capacity_changes(
    facts: DataFrame,
    lookup: DataFrame,
    zones: DataFrame,
    releases: DataFrame,
    policy: CapacityPolicy | None = None,
) -> DataFrame:
    """Return a capacity recommendation for every zone with any sensor coverage."""
    policy = policy or CapacityPolicy()
    hourly_occupancy = time_weighted_occupancy(
        facts, build_section_zone_map(lookup, zones)
    )
    # Hourly rows per zone are bounded by the date range. Counting them would compute them twice, so use the fact count
    # as a size estimate.
    demand = compute_weekly_demand(
        repartition_spans(hourly_occupancy, facts.count(), "zone_name"),
        policy.peak_quantile,
    )
    return recommend_actions(demand, summarize_capacity(zones, releases), policy)


def estimate_shortfalls(plan: DataFrame, hourly_occupancy: DataFrame) -> DataFrame:
    """Evaluate ``remove`` and ``share`` recommendations against the output of ``time_weighted_occupancy``.

    For each action, return the affected ``hours`` and ``short_share``, the fraction of those hours in which demand
    exceeds the remaining capacity.
    """
    in_shared_period = week_part(F.col("hour_start")) == F.col("quietest_period")
    is_affected = (F.col("action") == "remove") | (
        (F.col("action") == "share") & in_shared_period
    )
    capacity = F.col("current_capacity")
    has_shortfall = F.col("occupancy_rate") * capacity > capacity - F.col("spaces")
    hours_by_action = (
        hourly_occupancy.join(plan, "zone_name").filter(is_affected).groupBy("action")
    )
    return hours_by_action.agg(
        F.count("*").alias("hours"),
        F.avg(has_shortfall.cast("double")).alias("short_share"),
    )
