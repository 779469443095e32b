"""Data quality checks for the sources, the lookup table and key constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.text import normalize_zone_name
from bayledger.plans.inputs import Inputs, write_landing_folder
from bayledger.reports import sensors
from bayledger.sources.csv_reader import EVENT_LAYOUT, type_violations
from bayledger.sources.scratch import materialize
from bayledger.sources.text_files import read_lines
from bayledger.star import constraints, lookup, quality
from bayledger.star.facts import build_fact_occupancy
from bayledger.star.releases import zones_in_latest_release
from bayledger.star.zones import audit_zone_cleaning


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events without a zone, duplicate readings and invalid statuses, and report whether all checks pass."""
    data = Inputs(spark, data_dir)
    return quality.quality_verdict(data.facts, data.zones)


def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lookup entry matches a zone, warning about unmatched entries."""
    data = Inputs(spark, data_dir)
    lookup.warn_of_missing_targets(data.lookup, data.clean_zones)
    return lookup.lookup_status(data.lookup, data.clean_zones)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zone and fact rows that violate each not-null and length constraint."""
    data = Inputs(spark, data_dir)
    zone_violations_df = constraints.constraint_violations(
        data.clean_zones, constraints.ZONE_CONSTRAINTS
    )
    return zone_violations_df.unionByName(
        constraints.constraint_violations(data.facts, constraints.FACT_CONSTRAINTS)
    )


def csv_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and cast failures per sensor file and typed column."""
    return type_violations(
        read_lines(spark, write_landing_folder(Inputs(spark, data_dir).sensor_lines)),
        EVENT_LAYOUT,
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and duplicates in zone names, official zone numbers and resend ids."""
    data = Inputs(spark, data_dir)
    violation_dfs = (
        constraints.unique_key_violations(
            data.raw_zones, normalize_zone_name("community_name_en"), "zone_name"
        ),
        constraints.unique_key_violations(
            data.raw_zones, F.col("community_num"), "community_num"
        ),
        constraints.unique_key_violations(
            data.resends, F.col("src_order"), "resend_id"
        ),
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that would be orphaned by deleting zones missing from the latest capacity release."""
    data = Inputs(spark, data_dir)
    dim_df = materialize(data.dim)
    facts_df = build_fact_occupancy(data.events, data.lookup, dim_df)
    orphans_df = constraints.orphan_facts(
        facts_df, zones_in_latest_release(dim_df, data.releases)
    )
    return lookup.join_zones(orphans_df, dim_df, "id").select(
        "id", "zone_id", "zone_name", "event_timestamp", "spot_id"
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spots and times reported more than once, and whether the reports contradict each other."""
    return sensors.duplicate_readings(Inputs(spark, data_dir).events)


def zone_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning kept each raw zone row, with the reason for any dropped row."""
    return audit_zone_cleaning(Inputs(spark, data_dir).raw_zones)


def unmapped_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections whose events do not map to a zone, with the reason."""
    data = Inputs(spark, data_dir)
    return lookup.find_unmapped_sections(data.events, data.lookup, data.clean_zones)


def suggest_lookup_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely zone for each misspelt lookup target."""
    data = Inputs(spark, data_dir)
    return lookup.suggest_lookup_fixes(data.lookup, data.clean_zones)
