"""Daily trends in occupancy, demand and revenue, and occupancy by weather and traffic conditions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.parsing import is_finite
from bayledger.functions.rounding import per_mille_half_up
from bayledger.functions.times import event_date, is_weekend
from bayledger.reports.occupancy import (
    count_events,
    event_count_aggregates,
    timestamped_facts,
)
from bayledger.sources.scratch import materialize
from bayledger.star.lookup import (
    ZONE_COLUMNS,
    join_zones,
    sum_by_zone,
    get_zone_join_key,
)
from bayledger.star.readings import first_reports
from bayledger.star.releases import clean_releases, diff_releases

# Temperatures outside this range, in degrees Celsius, are treated as sensor faults.
VALID_TEMPERATURE_RANGE = (-50, 60)
TEMPERATURE_BIN_WIDTH = 5


def _daily_counts(facts: DataFrame, zones: DataFrame) -> DataFrame:
    return sum_by_zone(
        timestamped_facts(facts), zones, ["event_date"], event_count_aggregates()
    )


def zone_daily_trend(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return daily occupancy per zone, its rolling rate over seven calendar days, and the week-over-week change."""
    zone_window = Window.partitionBy(*ZONE_COLUMNS).orderBy(F.unix_date("event_date"))

    def compute_rate(start_offset: int, end_offset: int) -> Column:
        frame = zone_window.rangeBetween(start_offset, end_offset)
        return F.sum("occupied_events").over(frame) / F.sum("total_events").over(frame)

    daily_rate = F.col("occupied_events") / F.col("total_events")
    return _daily_counts(facts, zones).select(
        "zone_name",
        "event_date",
        "total_events",
        daily_rate.alias("occupancy_rate"),
        compute_rate(-6, 0).alias("rate_7d"),
        (daily_rate - compute_rate(-7, -7)).alias("week_change"),
    )


def unusual_zone_days(
    facts: DataFrame, zones: DataFrame, min_points: int = 10, min_spreads: int = 3
) -> DataFrame:
    """Detect daily occupancy outliers relative to the zone's median for the same day type (weekday or weekend).

    An outlier deviates by over ``min_points`` percentage points and over ``min_spreads`` median absolute deviations.
    Percentages are represented as integer tenths so that the comparisons are exact.
    """
    day_type_window = Window.partitionBy("zone_name", "weekend")

    def lower_median(column: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").over(
            day_type_window
        )

    pct_tenths = F.col("tenths")
    median = F.col("median")
    deviation = F.col("deviation")
    return (
        _daily_counts(facts, zones)
        .withColumn("weekend", is_weekend(F.col("event_date")))
        .withColumn(
            "tenths", per_mille_half_up(F.col("occupied_events"), F.col("total_events"))
        )
        .withColumn("median", lower_median("tenths"))
        .withColumn("deviation", F.abs(pct_tenths - median))
        .withColumn("spread", lower_median("deviation"))
        .filter(
            (deviation > min_points * 10) & (deviation > F.col("spread") * min_spreads)
        )
        .select(
            "zone_name",
            "event_date",
            (pct_tenths / 10).alias("occupancy_pct"),
            (median / 10).alias("median_pct"),
            (F.col("spread") / 10).alias("spread_pct"),
            F.when(pct_tenths > median, "high").otherwise("low").alias("direction"),
        )
    )


def zone_daily_revenue(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate payments and refunds per zone and day, deduplicating readings to avoid double counting."""
    amount = F.col("payment_amount")
    payments = (
        first_reports(facts)
        .filter(is_finite(amount) & (amount != 0))
        .withColumn("event_date", event_date())
    )
    aggregates = {
        "payments": F.count_if(amount > 0),
        "revenue": F.sum(F.greatest(amount, F.lit(0.0))),
        "refunds": F.count_if(amount < 0),
        "refunded": F.sum(F.greatest(-amount, F.lit(0.0))),
    }
    return sum_by_zone(payments, zones, ["event_date"], aggregates).select(
        "zone_name",
        "event_date",
        *aggregates,
        (F.col("revenue") / F.col("total_capacity")).alias("revenue_per_space"),
    )


def demand_vs_capacity_as_of(
    facts: DataFrame, zones: DataFrame, releases: DataFrame
) -> DataFrame:
    """Join each zone's daily demand to its latest published capacity as of that date."""
    per_spot = count_events(
        timestamped_facts(facts), get_zone_join_key(zones), "event_date", "spot_id"
    )
    demand = (
        join_zones(per_spot, zones, "spot_id")
        .groupBy(*ZONE_COLUMNS, "event_date")
        .agg(
            F.sum("occupied_events").alias("occupied_events"),
            F.count_distinct(
                F.when(F.col("occupied_events") > 0, F.col("spot_id"))
            ).alias("occupied_spots"),
        )
    )
    capacity_history = clean_releases(releases).select(
        F.col("zone_name").alias("listed_name"),
        F.col("total_capacity").alias("listed_capacity"),
        F.col("release_date").alias("capacity_date"),
        F.lead("release_date")
        .over(Window.partitionBy("zone_name").orderBy("release_date"))
        .alias("superseded_on"),
    )
    as_of_condition = [
        F.col("zone_name") == F.col("listed_name"),
        F.col("event_date") >= F.col("capacity_date"),
        F.col("superseded_on").isNull()
        | (F.col("event_date") < F.col("superseded_on")),
    ]
    capacity = F.coalesce("listed_capacity", "total_capacity")
    return demand.join(capacity_history, as_of_condition, "left").select(
        "zone_name",
        "event_date",
        "occupied_events",
        "occupied_spots",
        "capacity_date",
        capacity.alias("total_capacity"),
        (F.col("occupied_spots") / capacity).alias("spot_share"),
    )


def capacity_change_effects(
    facts: DataFrame,
    zones: DataFrame,
    raw_zones: DataFrame,
    releases: DataFrame,
    days: int = 7,
) -> DataFrame:
    """Estimate the effect of each capacity change on zone occupancy, comparing the ``days`` before and after it.

    ``effect`` is a difference-in-differences estimate: the change in the zone's rate minus ``common_change``, the
    change in the pooled rate of all zones over the same days. Changes without events in both periods are excluded.
    """
    # Explode each day into every candidate release date in range, whether or not a release occurred on that date.
    exploded = _daily_counts(facts, zones).withColumn(
        "offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    )
    exploded = exploded.withColumn(
        "release_date", F.date_sub("event_date", F.col("offset"))
    )
    # This and ``common_changes`` have one row per date, so both are small enough to broadcast.
    release_dates = F.broadcast(releases.select("release_date").distinct())
    counts = materialize(exploded.join(release_dates, "release_date"))

    def compute_rate(in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.col("occupied_events"))) / F.sum(
            F.when(in_period, F.col("total_events"))
        )

    before = compute_rate(F.col("offset") < 0)
    after = compute_rate(F.col("offset") >= 0)
    common_changes = F.broadcast(
        counts.groupBy("release_date").agg((after - before).alias("common_change"))
    )
    zone_rates = counts.groupBy("release_date", "zone_name").agg(
        before.alias("rate_before"), after.alias("rate_after")
    )
    return (
        diff_releases(raw_zones, releases)
        .filter(F.col("old_capacity") != F.col("new_capacity"))
        .select("release_date", "zone_name", "old_capacity", "new_capacity")
        .join(zone_rates.dropna(), ["release_date", "zone_name"])
        .join(common_changes, "release_date")
        .withColumn(
            "effect",
            F.col("rate_after") - F.col("rate_before") - F.col("common_change"),
        )
    )


def weather_traffic_occupancy(facts: DataFrame) -> DataFrame:
    """Compare occupancy by temperature bin and traffic level with the rate expected from the events' hours of day."""
    temperature = F.col("weather_temp")
    degrees = F.floor(temperature)
    temp_bin = F.when(
        temperature.between(*VALID_TEMPERATURE_RANGE),
        degrees - F.pmod(degrees, F.lit(TEMPERATURE_BIN_WIDTH)),
    )
    counts = count_events(
        timestamped_facts(facts),
        temp_bin.cast("int").alias("temp_band"),
        "traffic_level",
        "hour_of_day",
    )
    total_events = F.sum("total_events")
    hourly_rates = counts.groupBy("hour_of_day").agg(
        (F.sum("occupied_events") / total_events).alias("hour_rate")
    )
    return (
        # At most 24 rows are broadcast.
        counts.join(F.broadcast(hourly_rates), "hour_of_day")
        .groupBy("temp_band", "traffic_level")
        .agg(
            total_events.alias("total_events"),
            (F.sum("occupied_events") / total_events).alias("occupancy_rate"),
            (F.sum(F.col("total_events") * F.col("hour_rate")) / total_events).alias(
                "expected_rate"
            ),
        )
        .withColumn("lift", F.try_divide("occupancy_rate", "expected_rate"))
    )
