"""Queries that build the dashboard tables for every saved selection."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.jobs.export import refresh_dashboards
from bayledger.jobs.layout import filter_facts
from bayledger.plans.inputs import Inputs
from bayledger.reports import dashboard
from bayledger.sources.scratch import scratch_folder

# Time range and peak flag filters. Every saved selection is evaluated once per scope.
SCOPES = {
    "all": {},
    "week": {"since": datetime(2025, 3, 10), "until": datetime(2025, 3, 17)},
    "day_peak": {
        "since": datetime(2025, 3, 14),
        "until": datetime(2025, 3, 15),
        "peak": True,
    },
}


def _load_selection_counts(
    spark: SparkSession, data_dir: str, *breakdown: str
) -> DataFrame:
    data = Inputs(spark, data_dir)
    return dashboard.aggregate_by_selection(
        data.facts, data.zones, data.selections, *breakdown
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all panels, the zone options and the detail table, and return the panels in long format."""
    data = Inputs(spark, data_dir)
    return refresh_dashboards(
        data.facts, data.zones, data.selections, scratch_folder(spark, "dashboard")
    )["panels"]


def zone_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone filter options in order of first appearance."""
    data = Inputs(spark, data_dir)
    return dashboard.zone_options(data.facts, data.zones)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for the KPI cards."""
    return dashboard.kpi_summary(
        _load_selection_counts(spark, data_dir), Inputs(spark, data_dir).selections
    )


def zone_occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy rate per zone, lowest first."""
    return dashboard.zone_occupancy_rate(_load_selection_counts(spark, data_dir))


def capacity_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's capacity with its occupied event count."""
    return dashboard.capacity_vs_demand(_load_selection_counts(spark, data_dir))


def vehicle_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by vehicle type."""
    return dashboard.vehicle_type_counts(
        _load_selection_counts(spark, data_dir, "vehicle_type")
    )


def vehicle_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle type's event count and share of the total."""
    return dashboard.vehicle_type_shares(
        _load_selection_counts(spark, data_dir, "vehicle_type")
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy by hour of day."""
    return dashboard.hourly_profile(_load_selection_counts(spark, data_dir, "hour"))


def peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare off-peak and peak occupancy."""
    return dashboard.peak_profile(
        _load_selection_counts(spark, data_dir, "peak_hour_flag")
    )


def traffic_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by nearby traffic level."""
    return dashboard.traffic_level_counts(
        _load_selection_counts(spark, data_dir, "traffic_level")
    )


def event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all selected events, numbered newest first."""
    data = Inputs(spark, data_dir)
    return dashboard.event_detail(data.facts, data.zones, data.selections)


def filter_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone occupancy from the published facts for every saved selection and each scope in ``SCOPES``."""
    data = Inputs(spark, data_dir)
    warehouse = data.loaded_warehouse()
    scoped_dfs = (
        filter_facts(warehouse, **filters).withColumn("scope", F.lit(name))
        for name, filters in SCOPES.items()
    )
    return dashboard.selected_zone_totals(
        reduce(DataFrame.union, scoped_dfs), warehouse.zones(), data.selections, "scope"
    )
