"""Build the zone dimension from raw capacity data."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.parsing import parse_timestamp
from bayledger.functions.text import normalize_zone_name
from bayledger.operators.joins import join_groups
from bayledger.operators.numbering import with_row_number
from bayledger.operators.ranking import first_per_key
from bayledger.schemas import DIM_ZONES
from bayledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Zone name that marks a placeholder row in the source data.
UNKNOWN_ZONE = "Unknown"


def _is_placeholder() -> Column:
    return F.col("zone_name").eqNullSafe(UNKNOWN_ZONE)


def _has_capacity() -> Column:
    return F.col("total_capacity").isNotNull() & (F.col("total_capacity") > 0)


def rename_zone_columns(raw_zones: DataFrame) -> DataFrame:
    """Rename the source name and capacity columns to match the warehouse schema."""
    return raw_zones.withColumnsRenamed(
        {"community_name_en": "zone_name", "park_spaces_count": "total_capacity"}
    )


def drop_unknown_zones(zones: DataFrame) -> DataFrame:
    """Drop placeholder rows by exact name match. Null names are kept so that the load can report them."""
    return zones.filter(~_is_placeholder())


def keep_positive_capacity(zones: DataFrame) -> DataFrame:
    """Drop rows whose capacity is null, zero or negative."""
    return zones.filter(_has_capacity())


def normalize_zone_names(zones: DataFrame) -> DataFrame:
    """Trim and uppercase zone names."""
    return zones.withColumn("zone_name", normalize_zone_name("zone_name"))


def dedupe_zones(zones: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per zone name. Capacities of duplicate rows are not summed."""
    return first_per_key(zones, [*within, "zone_name"], ["src_order"])


def parse_load_timestamps(zones: DataFrame) -> DataFrame:
    """Parse ``load_timestamp`` (null if unparseable) and keep the raw string in ``load_text``."""
    raw_timestamp = F.col("load_timestamp")
    return zones.withColumns(
        {"load_text": raw_timestamp, "load_timestamp": parse_timestamp(raw_timestamp)}
    )


def clean_zones(raw_zones: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate zones by name, without assigning keys. Each ``within`` group is cleaned independently.

    Step order matters: filtering before deduplication keeps a later valid row when the first has no capacity.
    """
    return (
        raw_zones.transform(rename_zone_columns)
        .transform(drop_unknown_zones)
        .transform(keep_positive_capacity)
        .transform(normalize_zone_names)
        .transform(dedupe_zones, within)
        .transform(parse_load_timestamps)
    )


def assign_zone_id(zones: DataFrame, after: Column | int = 0) -> DataFrame:
    """Assign consecutive zone IDs in source order, starting at ``after + 1``."""
    numbered = with_row_number(zones, "src_order", "zone_id")
    return numbered.withColumn("zone_id", (F.col("zone_id") + after).cast("int"))


def project_dim_columns(zones: DataFrame) -> DataFrame:
    """Select only the columns in the zone dimension schema."""
    return zones.select(*DIM_ZONES)


def build_dim_zones(raw_zones: DataFrame) -> DataFrame:
    """Build the zone dimension: cleaned zones with surrogate keys 1..n in source order."""
    return (
        clean_zones(raw_zones).transform(assign_zone_id).transform(project_dim_columns)
    )


def warn_of_unreadable_load_times(cleaned_zones: DataFrame) -> int:
    """Log and return the number of cleaned zones whose load timestamp could not be parsed."""
    unparseable_count = cleaned_zones.filter(
        F.col("load_text").isNotNull() & F.col("load_timestamp").isNull()
    ).count()
    if unparseable_count:
        log.warning(
            "%d zones have an unreadable load time, which is left null",
            unparseable_count,
        )
    return unparseable_count


def audit_zone_cleaning(raw_zones: DataFrame) -> DataFrame:
    """Return each raw row's cleaning outcome (kept, or the reason it was dropped) and the zone it maps to."""
    rejection_reason = F.when(_is_placeholder(), "unknown").when(
        ~_has_capacity(), "no_capacity"
    )
    flagged = (
        rename_zone_columns(raw_zones)
        .withColumn("rejection", rejection_reason)
        .transform(normalize_zone_names)
    )
    cleaned_zones = assign_zone_id(clean_zones(raw_zones)).select(
        "zone_name",
        "zone_id",
        F.col("src_order").alias("kept_order"),
        F.col("total_capacity").alias("kept_capacity"),
    )
    is_valid = F.col("rejection").isNull()
    is_duplicate = is_valid & (F.col("src_order") != F.col("kept_order"))
    return join_groups(
        flagged, materialize(cleaned_zones), ["zone_name"], "src_order", "left"
    ).select(
        "src_order",
        "zone_name",
        F.coalesce(
            "rejection", F.when(is_duplicate, "duplicate").otherwise("kept")
        ).alias("outcome"),
        F.when(is_valid, F.col("zone_id")).alias("zone_id"),
        F.when(is_duplicate, F.col("total_capacity") - F.col("kept_capacity")).alias(
            "capacity_gap"
        ),
    )
