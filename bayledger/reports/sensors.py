"""Sensor and feed quality reports: duplicates, arrival delays, faults and section changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.occupancy import OCCUPIED, VACANT, is_valid_status
from bayledger.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    from_micros,
    to_micros,
)
from bayledger.operators.joins import join_dimension, join_null_safe
from bayledger.operators.numbering import TIME_BITS, with_row_number, with_preceding_max
from bayledger.operators.quantiles import exact_quantiles
from bayledger.operators.timeline import with_trailing_count
from bayledger.sources.scratch import materialize
from bayledger.star.lookup import SECTION
from bayledger.star.readings import (
    MAX_DELAY,
    MAX_READING_GAP,
    arrival_delay,
    to_timeline_rows,
    build_spot_timeline,
    compute_status_runs,
)

FLAP_WINDOW = 10 * MINUTE


def duplicate_readings(events: DataFrame) -> DataFrame:
    """The spots and times reported more than once, nulls being equal, and whether the reports contradict."""
    key_cols = ["parking_spot_id", "event_timestamp"]
    status = F.col("occupancy_status")
    valid_status_count = sum(
        F.max(status.eqNullSafe(value).cast("bigint")) for value in (OCCUPIED, VACANT)
    )
    readings = events.groupBy(*key_cols).agg(
        F.count("*").alias("copies"),
        F.min("src_order").alias("first_src_order"),
        F.max("src_order").alias("last_src_order"),
        valid_status_count.alias("valid"),
    )
    # A distinct count needs a second shuffle, so apply it only to rows with an invalid status.
    invalid_by_key = events.filter(~is_valid_status(status)).groupBy(*key_cols)
    invalid_status_counts = invalid_by_key.agg(
        F.count_distinct(F.struct(status)).alias("invalid")
    )
    return (
        join_null_safe(
            readings.filter(F.col("copies") > 1),
            invalid_status_counts,
            key_cols,
            "left",
        )
        .withColumns(
            {
                "statuses": F.col("valid") + F.zeroifnull("invalid"),
                "conflicting": F.col("valid") == 2,
            }
        )
        .drop("valid", "invalid")
    )


def arrival_delay_report(facts: DataFrame) -> DataFrame:
    """Count late, early and out-of-order (within a spot) events per section, with median and p99 arrival delays."""
    events = facts.filter(F.col("event_timestamp").isNotNull()).withColumn(
        "delay", arrival_delay()
    )
    totals = events.groupBy(SECTION).agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("delay") > MAX_DELAY).alias("late_events"),
        F.count_if(F.col("delay") < 0).alias("early_events"),
    )
    spot_events = events.filter(F.col("spot_id").isNotNull()).select(
        SECTION, "spot_id", "src_order", "event_timestamp"
    )
    out_of_order = (
        with_preceding_max(
            spot_events, "event_timestamp", "src_order", "newest_before", "spot_id"
        )
        .filter(F.col("newest_before") > F.col("event_timestamp"))
        .groupBy(SECTION)
        .agg(F.count("*").alias("out_of_order"))
    )
    quantiles = exact_quantiles(events, [SECTION], "delay", {"median": 50, "p99": 99})
    return join_null_safe(
        join_null_safe(totals, quantiles, [SECTION]), out_of_order, [SECTION], "left"
    ).select(
        *totals.columns,
        F.coalesce("out_of_order", F.lit(0)).alias("out_of_order"),
        (F.col("median") / SECOND).alias("median_delay"),
        (F.col("p99") / SECOND).alias("p99_delay"),
    )


def sensor_health_report(facts: DataFrame) -> DataFrame:
    """Summarize each spot's reporting gaps, longest run in one state and peak state changes per ``FLAP_WINDOW``."""
    is_transition = F.col("next_state") != F.col("state")
    ends_at = F.coalesce("next_start", "end")
    runs = with_trailing_count(
        compute_status_runs(facts),
        "spot_id",
        ends_at,
        is_transition,
        FLAP_WINDOW,
        "recent_changes",
    )
    return runs.groupBy("spot_id").agg(
        F.sum("readings").alias("readings"),
        F.count_if(is_transition).alias("changes"),
        F.count_if(F.col("next_start") - F.col("end") > MAX_READING_GAP).alias(
            "silences"
        ),
        (F.max(F.col("end") - F.col("start")) / HOUR).alias("longest_steady_hours"),
        F.max("recent_changes").alias("max_changes_10min"),
    )


def section_outages(facts: DataFrame, min_missed: int = 20) -> DataFrame:
    """Detect periods with no messages from an entire section, and whether its gateway is the likely cause.

    An outage lasts at least an hour, and long enough to miss ``min_missed`` messages at the section's average rate.
    Estimating that rate also requires ``min_missed`` messages. An ongoing outage extends to the feed's latest arrival
    and has a null ``back_at``. ``spots`` counts the section's sensors seen before the outage. With fewer than two,
    ``suspect`` cannot distinguish a sensor failure from a gateway failure.
    """
    arrival = to_micros(F.col("received_at"))
    # Outages last at least an hour, so pre-aggregate by hour; the date range then bounds the window partitions below.
    active_hours = facts.groupBy(SECTION, floor_to(arrival, HOUR).alias("hour")).agg(
        F.count("*").alias("messages"),
        F.min(arrival).alias("first"),
        F.max(arrival).alias("last"),
    )
    first_seen = (
        facts.dropna(subset="spot_id")
        .groupBy(SECTION, "spot_id")
        .agg(F.min(arrival).alias("first"))
    )
    new_spots = first_seen.groupBy(
        SECTION, floor_to(F.col("first"), HOUR).alias("hour")
    ).count()
    section_window = Window.partitionBy(SECTION)
    gaps = (
        active_hours.dropna(subset=SECTION)
        .join(new_spots, [SECTION, "hour"], "left")
        .select(
            SECTION,
            "last",
            F.lead("first").over(section_window.orderBy("hour")).alias("back"),
            (
                F.max("last").over(section_window) - F.min("first").over(section_window)
            ).alias("observed"),
            F.sum("messages").over(section_window).alias("messages"),
            F.zeroifnull(F.sum("count").over(section_window.orderBy("hour"))).alias(
                "spots"
            ),
        )
    )
    gap_micros = F.coalesce("back", facts.agg(F.max(arrival)).scalar()) - F.col("last")
    missed_count = F.try_divide(
        gap_micros.cast("double") * F.col("messages"), "observed"
    )
    return gaps.filter(
        (gap_micros >= HOUR)
        & (missed_count >= min_missed)
        & (F.col("messages") >= min_missed)
    ).select(
        SECTION,
        from_micros(F.col("last")).alias("silent_since"),
        from_micros(F.col("back")).alias("back_at"),
        (gap_micros / HOUR).alias("silent_hours"),
        missed_count.alias("missed_messages"),
        "spots",
        F.when(F.col("spots") > 1, "gateway")
        .otherwise("sensor or gateway")
        .alias("suspect"),
    )


def spot_section_history(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a versioned SCD Type 2 history of each spot's section, ignoring sections missing from ``lookup``."""
    valid_facts = facts.dropna(subset=["spot_id", "event_timestamp"])
    matched_facts = join_dimension(
        valid_facts, lookup.select(SECTION), SECTION, "src_order", "left_semi"
    )
    runs = materialize(
        build_spot_timeline(to_timeline_rows(matched_facts, F.col(SECTION))).runs()
    )
    return with_row_number(runs, "start", "version", ["spot_id"], TIME_BITS).select(
        "spot_id",
        F.col("version").cast("int"),
        F.col("state").alias(SECTION),
        from_micros(F.col("start")).alias("valid_from"),
        from_micros(F.col("next_start")).alias("valid_to"),
        "readings",
    )
