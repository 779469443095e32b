"""Queries that compute reports directly from the landing tables, without a warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.plans.inputs import Inputs
from bayledger.reports import estimates, occupancy, sensors, trends, usage
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.tables import store


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: the percentage of occupied events per zone."""
    inputs = Inputs(spark, data_dir)
    return occupancy.zone_occupancy(inputs.facts, inputs.zones)


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of occupied events by hour of day."""
    return occupancy.hourly_occupancy(Inputs(spark, data_dir).facts)


def peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and off-peak occupancy."""
    return occupancy.peak_comparison(Inputs(spark, data_dir).facts)


def weekday_hour_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's occupancy by weekday and hour."""
    inputs = Inputs(spark, data_dir)
    return occupancy.weekday_hour_occupancy(inputs.facts, inputs.zones)


def occupancy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy and active spots by zone, date and period, including all subtotals."""
    inputs = Inputs(spark, data_dir)
    return occupancy.occupancy_subtotals(inputs.facts, inputs.zones)


def zone_busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top three hours of the day by occupancy."""
    inputs = Inputs(spark, data_dir)
    return occupancy.zone_busiest_hours(inputs.facts, inputs.zones)


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy per zone, with a rolling seven-day rate and the week-over-week change."""
    inputs = Inputs(spark, data_dir)
    return trends.zone_daily_trend(inputs.facts, inputs.zones)


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and refunds per zone and day."""
    inputs = Inputs(spark, data_dir)
    return trends.zone_daily_revenue(inputs.facts, inputs.zones)


def weather_traffic_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy by temperature and traffic level, controlling for hour of day."""
    return trends.weather_traffic_occupancy(Inputs(spark, data_dir).facts)


def demand_vs_capacity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily demand with its capacity as of that day."""
    inputs = Inputs(spark, data_dir)
    return trends.demand_vs_capacity_as_of(inputs.facts, inputs.zones, inputs.releases)


def capacity_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in a zone's occupancy after a capacity change, net of the trend across all zones."""
    inputs = Inputs(spark, data_dir)
    return trends.capacity_change_effects(
        inputs.facts, inputs.zones, inputs.raw_zones, inputs.releases
    )


def unusual_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each zone's daily occupancy."""
    inputs = Inputs(spark, data_dir)
    return trends.unusual_zone_days(inputs.facts, inputs.zones)


def zone_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's occupied, vacant and stale spots as of the latest readings."""
    inputs = Inputs(spark, data_dir)
    return usage.zone_availability(inputs.facts, inputs.zones)


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of each spot's parking stays."""
    return usage.parking_stays(Inputs(spark, data_dir).facts)


def zone_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover, stay duration and overstays per zone."""
    inputs = Inputs(spark, data_dir)
    return usage.zone_turnover(inputs.facts, inputs.zones)


def overstay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overstays, unpaid minutes and lost revenue by zone and booking expiry hour."""
    inputs = Inputs(spark, data_dir)
    return usage.overstay_hotspots(inputs.facts, inputs.zones)


def time_weighted_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly occupancy per zone, weighted by duration rather than event count."""
    inputs = Inputs(spark, data_dir)
    return usage.time_weighted_occupancy(inputs.facts, inputs.zones)


def zone_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of concurrently occupied spots per zone and day."""
    inputs = Inputs(spark, data_dir)
    return usage.zone_peak_demand(inputs.facts, inputs.zones)


def zone_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least 30 minutes in which a zone was full or nearly full."""
    inputs = Inputs(spark, data_dir)
    return usage.zone_full_episodes(inputs.facts, inputs.zones)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and out-of-order messages per section."""
    return sensors.arrival_delay_report(Inputs(spark, data_dir).facts)


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reporting gaps, stuck readings and flapping per sensor."""
    return sensors.sensor_health_report(Inputs(spark, data_dir).facts)


def section_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect section-wide outages and estimate the number of messages lost."""
    return sensors.section_outages(Inputs(spark, data_dir).facts)


def spot_section_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of sections that each sensor reported from."""
    inputs = Inputs(spark, data_dir)
    return sensors.spot_section_history(inputs.facts, inputs.lookup)


def approx_active_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active spots per section, day and week from persisted daily sketches."""
    daily_sketches = estimates.daily_spot_sketches(Inputs(spark, data_dir).facts)
    return estimates.estimate_active_spots(
        store(daily_sketches, scratch_folder(spark, "spot-sketches"))
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor feed column: nulls, string lengths and approximate distinct count."""
    return estimates.source_profile(Inputs(spark, data_dir).events)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of booked duration per zone."""
    inputs = Inputs(spark, data_dir)
    return estimates.duration_percentiles(inputs.facts, inputs.zones)


def approx_loudest_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: spots and sections that send at least 0.5% of all messages."""
    sender_columns = {"spot": "parking_spot_id", "section": "parking_lot_section"}
    return estimates.find_heavy_hitters(Inputs(spark, data_dir).events, sender_columns)


def sample_events_by_zone(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a weighted random sample of up to 200 events per zone."""
    inputs = Inputs(spark, data_dir)
    return estimates.sample_events_by_zone(inputs.facts, inputs.zones, seed=seed)
