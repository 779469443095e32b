"""Individual load, export and dashboard steps, for debugging where a row was changed or dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.occupancy import OCCUPIED, period_label
from bayledger.functions.rounding import round_half_even
from bayledger.functions.text import normalize_zone_name
from bayledger.functions.times import day_of_week, hour_of_day
from bayledger.jobs import export, load
from bayledger.plans.inputs import Inputs
from bayledger.reports import dashboard
from bayledger.reports.occupancy import zone_occupancy
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.warehouse import Warehouse
from bayledger.star import facts, lookup, quality, zones

_ZONE_COLUMNS = (
    "src_order",
    "zone_name",
    "community_num",
    "parking_area",
    "total_capacity",
    "load_timestamp",
)
_EVENT_COLUMNS = (
    "src_order",
    "event_timestamp",
    "spot_id",
    "occupancy_status",
    "zone_name",
)


def rename_zone_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw zone columns to match the warehouse schema."""
    return zones.rename_zone_columns(Inputs(spark, data_dir).raw_zones).select(
        *_ZONE_COLUMNS
    )


def drop_unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out placeholder zones."""
    return zones.drop_unknown_zones(rename_zone_columns(spark, data_dir))


def keep_positive_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known zones with positive capacity."""
    return zones.keep_positive_capacity(drop_unknown_zones(spark, data_dir))


def dedupe_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate zones by normalised name, keeping the first valid row."""
    return zones.dedupe_zones(
        zones.normalize_zone_names(keep_positive_capacity(spark, data_dir))
    )


def assign_zone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from source row to zone surrogate key."""
    return zones.assign_zone_id(dedupe_zones(spark, data_dir)).select(
        "src_order", "zone_id", "zone_name"
    )


def zone_value_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw zone's name and load timestamp before and after cleaning."""
    normalized_name = normalize_zone_name("community_name_en").alias("zone_name")
    parsed = zones.parse_load_timestamps(Inputs(spark, data_dir).raw_zones)
    return parsed.select(
        "src_order", "community_name_en", normalized_name, "load_text", "load_timestamp"
    )


def missing_lookup_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup entries whose target zone is missing. These trigger a warning during a load."""
    inputs = Inputs(spark, data_dir)
    return lookup.find_missing_lookup_targets(inputs.lookup, inputs.clean_zones)


def map_section_to_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event's section to a zone name using the lookup table."""
    inputs = Inputs(spark, data_dir)
    return lookup.map_section_to_zone(inputs.events, inputs.lookup).select(
        "src_order", lookup.SECTION, "zone_name"
    )


def resolve_zone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's section, mapped zone name and resolved zone key."""
    mapped_events = map_section_to_zone(spark, data_dir)
    return lookup.resolve_zone_id(mapped_events, Inputs(spark, data_dir).dim).select(
        *mapped_events.columns, "zone_id"
    )


def assign_fact_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from source position to fact ID."""
    return facts.assign_fact_id(Inputs(spark, data_dir).events).select(
        "src_order", "id"
    )


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and status with the derived hour, weekday, period and flags."""
    event_time = F.col("event_timestamp")
    return Inputs(spark, data_dir).facts.select(
        "src_order",
        event_time,
        hour_of_day(event_time).alias("hour_of_day"),
        day_of_week(event_time).alias("day_of_week"),
        "peak_hour_flag",
        period_label(F.col("peak_hour_flag")).alias("period"),
        "occupancy_status",
        "is_occupied",
    )


def count_null_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with no matching zone."""
    inputs = Inputs(spark, data_dir)
    return quality.count_null_zones(inputs.facts, inputs.zones)


def count_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a duplicate spot and timestamp, excluding the first occurrence."""
    return quality.count_duplicate_readings(Inputs(spark, data_dir).facts)


def count_invalid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events whose status is neither occupied nor vacant."""
    return quality.count_invalid_status(Inputs(spark, data_dir).facts)


def load_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the zones into an empty warehouse and return the stored dimension table."""
    warehouse = Warehouse.in_scratch(spark)
    draft = warehouse.draft()
    load.write_zones(draft, load.validate_zones(Inputs(spark, data_dir).raw_zones))
    warehouse.publish(draft)
    return warehouse.zones()


def load_fact_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the stored fact table."""
    return Inputs(spark, data_dir).loaded_warehouse().facts()


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a load would quarantine, with their failed validation rules."""
    rejected = load.validate_events(Inputs(spark, data_dir).events).rejected
    return rejected.select(
        "src_order",
        "received_at",
        lookup.SECTION,
        "spot_id",
        "event_timestamp",
        "reason",
    )


def export_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zone dimension to CSV and read it back."""
    return export.export_dim_zones(
        Inputs(spark, data_dir).dim, scratch_folder(spark, "exports")
    )


def export_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zone report to CSV and read it back."""
    inputs = Inputs(spark, data_dir)
    return export.export_zone_summary(
        inputs.facts, inputs.zones, scratch_folder(spark, "exports")
    )


def export_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly report to CSV and read it back."""
    return export.export_hourly_trend(
        Inputs(spark, data_dir).facts, scratch_folder(spark, "exports")
    )


def filter_events(
    spark: SparkSession,
    data_dir: str,
    zone_names: Sequence[str] | None = None,
    status: str = OCCUPIED,
) -> DataFrame:
    """Apply the dashboard's zone and status filters to events. Defaults to occupied events in all zones."""
    inputs = Inputs(spark, data_dir)
    filtered_tables = dashboard.filter_status(
        inputs.facts, status
    ), dashboard.filter_zones(inputs.zones, zone_names)
    return lookup.join_zones(*filtered_tables, "src_order").select(*_EVENT_COLUMNS)


def rounding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse report and dashboard rounding of each zone's occupancy to explain last-digit differences."""
    inputs = Inputs(spark, data_dir)
    dashboard_pct = round_half_even(
        F.col("occupied_events") / F.col("total_events") * 100
    )
    return zone_occupancy(inputs.facts, inputs.zones).select(
        "zone_name",
        F.col("avg_occupancy_pct").alias("report_pct"),
        dashboard_pct.alias("dashboard_pct"),
        (F.col("avg_occupancy_pct") != dashboard_pct).alias("differs"),
    )
