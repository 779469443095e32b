"""Transform sensor events into occupancy facts without dropping or duplicating events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.functions.occupancy import PEAK_HOURS, is_occupied, peak_hour_flag
from bayledger.functions.parsing import nan_to_null
from bayledger.functions.times import day_of_week, hour_of_day
from bayledger.operators.joins import can_broadcast, join_dimension
from bayledger.operators.numbering import (
    with_row_number_from_files,
    with_row_number_from_ranges,
    with_row_number,
    compute_order_ranges,
)
from bayledger.schemas import FACT_OCCUPANCY
from bayledger.sources.scratch import materialize
from bayledger.star.lookup import (
    SECTION,
    ZONE_COLUMNS,
    join_zones,
    build_section_zone_map,
)

# Maps event column names to their warehouse names.
FACT_COLUMN_RENAMES = {
    "parking_spot_id": "spot_id",
    "parking_duration": "parking_duration_mins",
    "weather_temperature": "weather_temp",
    "nearby_traffic_level": "traffic_level",
}


def derive_fact_columns(
    events: DataFrame, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Apply row-level transforms: rename columns, add the occupancy and peak-hour flags, and convert NaN to null.

    Other columns, such as the section and ``src_order``, are preserved. Also supports streaming DataFrames.
    """
    return events.withColumnsRenamed(FACT_COLUMN_RENAMES).withColumns(
        {
            "is_occupied": is_occupied(F.col("occupancy_status")),
            "peak_hour_flag": peak_hour_flag(F.col("event_timestamp"), peak_hours),
            "payment_amount": nan_to_null(F.col("payment_amount")),
            "weather_temp": nan_to_null(F.col("weather_temp")),
        }
    )


def assign_fact_id(facts: DataFrame) -> DataFrame:
    """Assign consecutive fact IDs in source order."""
    return with_row_number(facts, "src_order", "id")


def with_zone_id(facts: DataFrame, section_zone_map: DataFrame) -> DataFrame:
    """Add each fact's ``zone_id`` from the output of ``build_section_zone_map``, or null for unmapped sections."""
    return join_dimension(
        facts, section_zone_map.select(SECTION, "zone_id"), SECTION, "src_order", "left"
    )


def with_surrogate_keys(
    facts: DataFrame, section_zone_map: DataFrame, after: int = 0
) -> DataFrame:
    """Add ``zone_id`` and a sequential ``id`` starting at ``after + 1``. The result is sorted by ``id``.

    The facts are not shuffled if their files are in source order and the keys for their sections can be broadcast.
    """
    zone_keys = section_zone_map.select(SECTION, "zone_id")
    if (numbered := with_row_number_from_files(facts, "src_order", "id")) is not None:
        zone_keys = materialize(zone_keys)
        if not can_broadcast(zone_keys):
            zone_keys = materialize(
                zone_keys.join(facts.select(SECTION).distinct(), SECTION, "left_semi")
            )
        if can_broadcast(zone_keys):
            return with_zone_id(numbered, zone_keys).withColumn(
                "id", F.col("id") + after
            )
    facts_with_zone, ranges = run_concurrently(
        facts.sparkSession,
        lambda: with_zone_id(facts, materialize(zone_keys)),
        lambda: compute_order_ranges(facts, "src_order"),
    )
    return with_row_number_from_ranges(
        facts_with_zone, "src_order", "id", ranges
    ).withColumn("id", F.col("id") + after)


def project_fact_columns(facts: DataFrame) -> DataFrame:
    """Select only the columns in the fact table schema."""
    return facts.select(*FACT_OCCUPANCY)


def build_fact_occupancy(
    events: DataFrame,
    lookup: DataFrame,
    dim_zones: DataFrame,
    peak_hours: Sequence[int] = PEAK_HOURS,
) -> DataFrame:
    """Build the fact table: one row per event, sorted by IDs 1..n in source order, with a zone key where matched."""
    return project_fact_columns(
        with_surrogate_keys(
            derive_fact_columns(events, peak_hours),
            build_section_zone_map(lookup, dim_zones),
        )
    )


def get_order_column(facts: DataFrame) -> str:
    """Return the column that sorts facts in source order: ``id`` if assigned, otherwise ``src_order``."""
    return "id" if "id" in facts.columns else "src_order"


def enrich_events(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone name, capacity, hour and day of week to facts with IDs, dropping those without a zone."""
    event_time = F.col("event_timestamp")
    return join_zones(facts, zones, "id").select(
        *(column for column in FACT_OCCUPANCY if column != "zone_id"),
        *ZONE_COLUMNS,
        hour_of_day(event_time).alias("hour"),
        day_of_week(event_time).alias("day_of_week"),
    )
