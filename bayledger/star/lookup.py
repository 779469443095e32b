"""Map sensor sections to zones.

Reports accept zones in two forms: the zone dimension, for stored facts that have a ``zone_id``, or the
output of ``build_section_zone_map``, for events that have not been loaded and only have a section.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.text import normalize_zone_name
from bayledger.operators.edit_distance import join_within_two_edits
from bayledger.operators.joins import join_dimension
from bayledger.sources.scratch import materialize

log = logging.getLogger(__name__)

SECTION = "parking_lot_section"
ZONE_COLUMNS = ("zone_name", "total_capacity")

FOUND = "OK"
NOT_FOUND = "NOT FOUND"


def _normalize_lookup(lookup: DataFrame) -> DataFrame:
    """Uppercase target zone names without trimming them. Sections are left unchanged."""
    return lookup.select(SECTION, F.upper("zone_name").alias("zone_name"))


def map_section_to_zone(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``zone_name`` for each event's section, or null if the section is not in the lookup."""
    return join_dimension(
        events, _normalize_lookup(lookup), SECTION, "src_order", "left"
    )


def resolve_zone_id(events: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Add the ``zone_id`` for each event's ``zone_name``, or null if no zone matches."""
    return join_dimension(
        events,
        dim_zones.select("zone_name", "zone_id"),
        "zone_name",
        "src_order",
        "left",
    )


def build_section_zone_map(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each mapped section with its zone's columns, so events need one join instead of two."""
    return _normalize_lookup(lookup).join(zones.drop("src_order"), "zone_name")


def get_zone_join_key(zones: DataFrame) -> str:
    """Return the join key for ``zones``: the section column if present, otherwise ``zone_id``."""
    return SECTION if SECTION in zones.columns else "zone_id"


def join_zones(
    df: DataFrame, zones: DataFrame, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Add zone name and capacity to unaggregated rows. Unmatched rows are kept only in a left join."""
    join_key = get_zone_join_key(zones)
    return join_dimension(
        df, zones.select(join_key, *ZONE_COLUMNS), join_key, salt_by, how
    )


def join_zones_to_aggregates(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Like ``join_zones``, but for rows already aggregated by the zone key, which have no key skew."""
    join_key = get_zone_join_key(zones)
    return totals.join(zones.select(join_key, *ZONE_COLUMNS), join_key)


def sum_by_zone(
    df: DataFrame,
    zones: DataFrame,
    group_cols: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute additive aggregates per zone and ``group_cols``. Pre-aggregates so the join shuffles only totals."""
    totals = df.groupBy(get_zone_join_key(zones), *group_cols).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return (
        join_zones_to_aggregates(totals, zones)
        .groupBy(*ZONE_COLUMNS, *group_cols)
        .agg(*(F.sum(name).alias(name) for name in aggs))
    )


def lookup_status(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Flag whether each lookup target matches a zone exactly (``status``) and after uppercasing (``resolves``).

    The two differ for a lowercase target, which is reported as not found even though its events resolve to a zone.
    """
    exact_match_names = zones.select(F.col("zone_name").alias("written_match"))
    upper_match_names = zones.select(F.col("zone_name").alias("upper_match"))
    return (
        lookup.join(
            exact_match_names, F.col("zone_name") == F.col("written_match"), "left"
        )
        .join(upper_match_names, F.upper("zone_name") == F.col("upper_match"), "left")
        .select(
            SECTION,
            "zone_name",
            F.when(F.col("written_match").isNotNull(), FOUND)
            .otherwise(NOT_FOUND)
            .alias("status"),
            F.col("upper_match").isNotNull().alias("resolves"),
        )
    )


def find_missing_lookup_targets(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Return lookup entries whose target does not exactly match any zone name."""
    return lookup.join(zones, "zone_name", "left_anti").select(SECTION, "zone_name")


def warn_of_missing_targets(lookup: DataFrame, zones: DataFrame) -> int:
    """Log and return the number of lookup entries with no matching zone. These never fail a load."""
    missing_count, example = (
        find_missing_lookup_targets(lookup, zones)
        .agg(F.count("*"), F.min("zone_name"))
        .first()
    )
    if missing_count:
        log.warning(
            "%d lookup entries name no zone, for example %r", missing_count, example
        )
    return missing_count


def require_unique_sections(lookup: DataFrame) -> None:
    """Raise ``ValueError`` if the lookup has a duplicate section, since joins would duplicate its events."""
    duplicate = lookup.groupBy(SECTION).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"the lookup lists section {duplicate[SECTION]!r} more than once"
        )


def find_unmapped_sections(
    events: DataFrame, lookup: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return sections that map to no zone, with the reason and statistics on the events missing from zone reports."""
    section_stats = events.groupBy(SECTION).agg(
        F.count("*").alias("total_events"),
        F.count_distinct("parking_spot_id").alias("spots"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    reason = (
        F.when(F.col(SECTION).isNull(), "no_section")
        .when(F.col("target").isNull(), "not_in_lookup")
        .otherwise("no_such_zone")
    )
    return (
        section_stats.join(build_section_zone_map(lookup, zones), SECTION, "left_anti")
        .join(lookup.withColumnRenamed("zone_name", "target"), SECTION, "left")
        .select(SECTION, reason.alias("reason"), "target", *section_stats.columns[1:])
    )


def suggest_lookup_fixes(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """For each unresolved entry, count the zone names within edit distance 2 and suggest the closest one."""
    zone_names = materialize(zones.select("zone_name").dropna())
    unresolved = (
        lookup.withColumnRenamed("zone_name", "target")
        .join(zone_names, F.upper("target") == F.col("zone_name"), "left_anti")
        .withColumn("spelling", normalize_zone_name("target"))
    )
    best_matches = (
        join_within_two_edits(
            materialize(unresolved.select("spelling").distinct()),
            "spelling",
            zone_names,
            "zone_name",
        )
        .groupBy("spelling")
        .agg(
            F.min(F.struct("distance", "zone_name")).alias("best"),
            F.count("*").alias("candidates"),
        )
    )
    return unresolved.join(best_matches, "spelling", "left").select(
        SECTION,
        "target",
        F.col("best.zone_name").alias("suggested_zone"),
        "best.distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
