"""Warehouse occupancy reports.

Occupancy here is the share of events whose status is ``Occupied``. Capacity is reported but never used as a
denominator. Zone-level reports exclude facts without a zone; the hourly and peak reports include them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.occupancy import PEAK_HOURS, period_label
from bayledger.functions.rounding import pct_half_up
from bayledger.functions.times import day_of_week, event_date, hour_of_day
from bayledger.operators.ranking import top_per_key
from bayledger.star.lookup import join_zones, sum_by_zone, get_zone_join_key


def event_count_aggregates() -> dict[str, Column]:
    """Return the total and occupied event counts used by every occupancy metric, keyed by column name."""
    return {"total_events": F.count("*"), "occupied_events": F.sum("is_occupied")}


def count_events(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count total and occupied events per group."""
    return facts.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in event_count_aggregates().items())
    )


def occupancy_pct() -> Column:
    """Compute ``avg_occupancy_pct`` from the two ``event_count_aggregates`` columns."""
    return pct_half_up(F.col("occupied_events"), F.col("total_events")).alias(
        "avg_occupancy_pct"
    )


def timestamped_facts(facts: DataFrame) -> DataFrame:
    """Drop facts with a null timestamp and add ``event_date`` and ``hour_of_day``."""
    timestamped = facts.filter(F.col("event_timestamp").isNotNull())
    return timestamped.withColumns(
        {"event_date": event_date(), "hour_of_day": hour_of_day("event_timestamp")}
    )


def zone_occupancy(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return event counts and occupancy per zone, sorted by descending occupancy."""
    totals = sum_by_zone(facts, zones, [], event_count_aggregates())
    return totals.select("*", occupancy_pct()).orderBy(
        F.desc("avg_occupancy_pct"), "zone_name"
    )


def hourly_occupancy(facts: DataFrame) -> DataFrame:
    """Return event counts and occupancy per hour of day, across all dates."""
    totals = count_events(timestamped_facts(facts), "hour_of_day")
    return totals.select("hour_of_day", "total_events", occupancy_pct()).orderBy(
        "hour_of_day"
    )


def peak_comparison(facts: DataFrame) -> DataFrame:
    """Return event counts and occupancy for peak and off-peak hours, in that order."""
    totals = count_events(facts, "peak_hour_flag").orderBy(F.desc("peak_hour_flag"))
    return totals.select(
        period_label(F.col("peak_hour_flag")).alias("period"),
        "total_events",
        occupancy_pct(),
    )


def zone_hour_counts(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Count total and occupied events for each zone and hour of day that has events."""
    return sum_by_zone(
        timestamped_facts(facts), zones, ["hour_of_day"], event_count_aggregates()
    ).drop("total_capacity")


def weekday_hour_occupancy(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return occupancy per zone, day of week and hour of day."""
    with_weekday = timestamped_facts(facts).withColumn(
        "day_of_week", day_of_week(F.col("event_date"))
    )
    totals = sum_by_zone(
        with_weekday, zones, ["day_of_week", "hour_of_day"], event_count_aggregates()
    )
    return totals.drop("total_capacity").select("*", occupancy_pct())


def zone_busiest_hours(facts: DataFrame, zones: DataFrame, count: int = 3) -> DataFrame:
    """Return each zone's top ``count`` hours of day by occupancy, flagging those in ``PEAK_HOURS``."""
    zone_hours = zone_hour_counts(facts, zones).select("*", occupancy_pct())
    order_by = [F.desc("avg_occupancy_pct"), F.desc("total_events"), "hour_of_day"]
    return top_per_key(zone_hours, ["zone_name"], order_by, count).select(
        "zone_name",
        "position",
        *zone_hours.columns[1:],
        F.col("hour_of_day").isin(*PEAK_HOURS).alias("is_peak")
    )


def occupancy_subtotals(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of occupancy and distinct spots by zone, date and period. A null dimension means "all"."""
    per_spot = count_events(
        timestamped_facts(facts),
        get_zone_join_key(zones),
        "event_date",
        "peak_hour_flag",
        "spot_id",
    )
    return (
        join_zones(per_spot, zones, "spot_id")
        .withColumn("period", period_label(F.col("peak_hour_flag")))
        .cube("zone_name", "event_date", "period")
        .agg(
            *(F.sum(name).alias(name) for name in event_count_aggregates()),
            F.count_distinct("spot_id").alias("spots")
        )
        .select("*", occupancy_pct())
    )
