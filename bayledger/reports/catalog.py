"""Registry of reports that depend only on the stored fact and zone tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bayledger.reports import estimates, occupancy, sensors, trends, usage

Report = Callable[[DataFrame, DataFrame], DataFrame]


def _ignore_zones_arg(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda facts, zones: report(facts)


REPORTS: dict[str, Report] = {
    "zone_occupancy": occupancy.zone_occupancy,
    "hourly_occupancy": _ignore_zones_arg(occupancy.hourly_occupancy),
    "peak_comparison": _ignore_zones_arg(occupancy.peak_comparison),
    "weekday_hour_occupancy": occupancy.weekday_hour_occupancy,
    "zone_busiest_hours": occupancy.zone_busiest_hours,
    "occupancy_subtotals": occupancy.occupancy_subtotals,
    "zone_daily_trend": trends.zone_daily_trend,
    "unusual_zone_days": trends.unusual_zone_days,
    "zone_daily_revenue": trends.zone_daily_revenue,
    "weather_traffic_occupancy": _ignore_zones_arg(trends.weather_traffic_occupancy),
    "zone_availability": usage.zone_availability,
    "zone_turnover": usage.zone_turnover,
    "overstay_hotspots": usage.overstay_hotspots,
    "time_weighted_occupancy": usage.time_weighted_occupancy,
    "zone_peak_demand": usage.zone_peak_demand,
    "zone_full_episodes": usage.zone_full_episodes,
    "sensor_health_report": _ignore_zones_arg(sensors.sensor_health_report),
    "duration_percentiles": estimates.duration_percentiles,
}
