"""Parking utilization reports. Metrics are time-weighted, so sensors that report more often do not bias them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions.parsing import is_finite
from bayledger.functions.rounding import integer_divide
from bayledger.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_to,
    from_micros,
    hour_of_day,
    to_micros,
)
from bayledger.operators import timeline
from bayledger.operators.joins import join_groups
from bayledger.operators.quantiles import exact_quantiles
from bayledger.operators.ranking import first_per_key
from bayledger.operators.timeline import (
    Timeline,
    repartition_and_split_at_hours,
    sum_overlapping_spans,
)
from bayledger.sources.scratch import materialize
from bayledger.star.facts import get_order_column
from bayledger.star.lookup import (
    SECTION,
    ZONE_COLUMNS,
    join_zones,
    join_zones_to_aggregates,
    sum_by_zone,
    get_zone_join_key,
)
from bayledger.star.readings import (
    MAX_READING_GAP,
    compute_reading_spans,
    is_valid_reading,
    compute_status_runs,
    stays_from_runs,
)


def zone_availability(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each zone's spots by latest status, and estimate free spaces by extrapolating from non-stale spots."""
    readings = facts.filter(is_valid_reading())
    max_event_time = to_micros(readings.agg(F.max("event_timestamp")).scalar())
    latest = first_per_key(
        readings, ["spot_id"], [F.desc("event_timestamp"), get_order_column(facts)]
    )
    latest = latest.withColumn(
        "stale", max_event_time - to_micros(F.col("event_timestamp")) > MAX_READING_GAP
    )
    occupied_count = F.count_if(~F.col("stale") & (F.col("is_occupied") == 1))
    vacant_count = F.count_if(~F.col("stale") & (F.col("is_occupied") == 0))
    return (
        join_zones(latest, zones, "spot_id")
        .groupBy(*ZONE_COLUMNS)
        .agg(
            occupied_count.alias("occupied_spots"),
            vacant_count.alias("vacant_spots"),
            F.count_if("stale").alias("stale_spots"),
            integer_divide(
                F.col("total_capacity") * vacant_count, occupied_count + vacant_count
            ).alias("estimated_free"),
            F.max("event_timestamp").alias("last_reading_at"),
        )
    )


def parking_stays(facts: DataFrame) -> DataFrame:
    """Return one row per stay, with the section, vehicle type and booked duration from its first reading."""
    stays = stays_from_runs(
        compute_status_runs(facts, [SECTION, "vehicle_type", "parking_duration_mins"])
    )
    booked_minutes = F.col("parking_duration_mins").alias("booked_minutes")
    time_cols = ("started_at", "ended_at", "stay_minutes")
    return stays.select(
        "spot_id", *time_cols, "readings", SECTION, "vehicle_type", booked_minutes
    )


def zone_turnover(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize completed stays per zone: count, duration statistics and number that exceeded their booking."""
    stays = stays_from_runs(
        compute_status_runs(facts, [get_zone_join_key(zones), "parking_duration_mins"])
    )
    booked_micros = F.col("parking_duration_mins").cast("bigint") * MINUTE
    is_overstay = (booked_micros > 0) & (F.col("stay_micros") > booked_micros)
    completed_stays = materialize(
        join_zones(
            stays.filter(F.col("stay_micros").isNotNull()), zones, "start"
        ).select("zone_name", "spot_id", "stay_micros", is_overstay.alias("overstay"))
    )
    totals = completed_stays.groupBy("zone_name").agg(
        F.count("*").alias("stays"),
        (F.count("*") / F.count_distinct("spot_id")).alias("stays_per_spot"),
        F.avg(F.col("stay_micros") / MINUTE).alias("mean_minutes"),
        F.count_if("overstay").alias("overstays"),
    )
    quantiles = exact_quantiles(
        completed_stays, ["zone_name"], "stay_micros", {"median": 50, "p90": 90}
    )
    return totals.join(quantiles, "zone_name").select(
        "zone_name",
        "stays",
        "stays_per_spot",
        "mean_minutes",
        (F.col("median") / MINUTE).alias("median_minutes"),
        (F.col("p90") / MINUTE).alias("p90_minutes"),
        "overstays",
    )


def overstay_hotspots(
    facts: DataFrame, zones: DataFrame, grace_minutes: int = 10
) -> DataFrame:
    """Aggregate completed stays by zone and booking expiry hour, to help plan enforcement patrols.

    An overstay is a stay that exceeds its booking by more than the grace period. All its time beyond the booking
    counts as unpaid, and is valued at the booking's price per minute.
    """
    booked_mins = F.col("parking_duration_mins").cast("bigint")
    amount = F.col("payment_amount")
    stays = stays_from_runs(
        compute_status_runs(
            facts, [get_zone_join_key(zones), "parking_duration_mins", "payment_amount"]
        )
    )
    expiry = from_micros(F.col("start") + booked_mins * MINUTE)
    bookings = stays.filter(
        F.col("ended_at").isNotNull() & (booked_mins > 0)
    ).withColumn("hour_of_day", hour_of_day(expiry))
    excess_micros = F.col("stay_micros") - booked_mins * MINUTE
    unpaid_mins = F.when(
        excess_micros > grace_minutes * MINUTE, excess_micros / MINUTE
    ).otherwise(0.0)
    aggregates = {
        "bookings": F.count("*"),
        "overstays": F.count_if(unpaid_mins > 0),
        "unpaid_minutes": F.sum(unpaid_mins),
        "lost_revenue": F.sum(
            F.when(
                is_finite(amount) & (amount > 0), unpaid_mins * amount / booked_mins
            ).otherwise(0.0)
        ),
    }
    totals = sum_by_zone(bookings, zones, ["hour_of_day"], aggregates).drop(
        "total_capacity"
    )
    return totals.withColumn("overstay_rate", F.col("overstays") / F.col("bookings"))


def _spans_in_zones(facts: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reading spans that match a zone, and the zones with an upper bound on their number of ``spans``."""
    join_key = get_zone_join_key(zones)
    zone_sizes = materialize(
        join_zones_to_aggregates(
            facts.groupBy(join_key).agg(F.count("*").alias("spans")), zones
        )
    )
    spans = compute_reading_spans(facts).select(join_key, "start", "end", "is_occupied")
    sizing_options = {
        "counted_in": zone_sizes,
        "weight": F.col("spans"),
        "task_rows": timeline.SPANS_PER_TASK,
    }
    return (
        join_groups(
            spans, zone_sizes.drop("spans"), [join_key], "start", **sizing_options
        ),
        zone_sizes,
    )


def time_weighted_occupancy(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the spot-seconds with a known state, and the fraction that were occupied, per zone and hour."""
    duration = F.col("end") - F.col("start")
    aggregates = F.sum(duration).alias("observed"), F.sum(
        duration * F.col("is_occupied")
    ).alias("occupied")
    spans, zone_sizes = _spans_in_zones(facts, zones)
    totals = (
        repartition_and_split_at_hours(spans, ZONE_COLUMNS, zone_sizes)
        .groupBy(*ZONE_COLUMNS, "slice", "hour")
        .agg(*aggregates)
    )
    return totals.select(
        "zone_name",
        from_micros(F.col("hour")).alias("hour_start"),
        (F.col("observed") / SECOND).alias("observed_seconds"),
        (F.col("occupied") / SECOND).alias("occupied_seconds"),
        (F.col("occupied") / F.col("observed")).alias("occupancy_rate"),
    )


def zone_peak_demand(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the peak number of concurrently occupied spots per zone and day, and when it was first reached."""
    spans, zone_sizes = _spans_in_zones(facts, zones)
    spot_counts = sum_overlapping_spans(
        spans.filter(F.col("is_occupied") == 1),
        ZONE_COLUMNS,
        {"peak_occupied": F.lit(1)},
        zone_sizes,
    )
    spot_counts = spot_counts.withColumn("day", floor_to(F.col("hour"), DAY))
    return first_per_key(
        spot_counts, [*ZONE_COLUMNS, "day"], [F.desc("peak_occupied"), "start"]
    ).select(
        "zone_name",
        from_micros(F.col("day")).cast("date").alias("event_date"),
        "peak_occupied",
        from_micros(F.col("start")).alias("peak_at"),
        "total_capacity",
        (F.col("peak_occupied") / F.col("total_capacity")).alias("capacity_share"),
    )


def zone_full_episodes(
    facts: DataFrame, zones: DataFrame, full_pct: int = 90, min_minutes: int = 30
) -> DataFrame:
    """Find contiguous periods in which at least ``full_pct`` percent of a zone's observed spots were occupied."""
    spans, zone_sizes = _spans_in_zones(facts, zones)
    spot_counts = sum_overlapping_spans(
        spans,
        ["zone_name"],
        {"known": F.lit(1), "taken": F.col("is_occupied")},
        zone_sizes,
    )
    full_spans = spot_counts.filter(
        (F.col("known") > 0) & (F.col("taken") * 100 >= F.col("known") * full_pct)
    )
    timeline_rows = full_spans.withColumns({"state": F.lit(True), "readings": F.lit(1)})
    # Counting these rows to detect skew would compute them twice, so treat every zone as a hot key.
    episodes = Timeline(timeline_rows, "zone_name", hot=None, sliced_by="slice").runs(
        max_gap=0
    )
    duration = F.col("end") - F.col("start")
    return episodes.filter(duration >= min_minutes * MINUTE).select(
        "zone_name",
        from_micros(F.col("start")).alias("started_at"),
        from_micros(F.col("end")).alias("ended_at"),
        (duration / MINUTE).alias("full_minutes"),
    )
