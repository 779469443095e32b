"""Registry of streaming jobs and their required inputs, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bayledger.streaming import alerts, ingest, live_reports
from bayledger.streaming.inboxes import watch_csv_folder, watch_event_folder
from bayledger.streaming.job import StreamJob
from bayledger.streaming.resends import ResendMatches
from bayledger.streaming.stays import CompletedStays


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job and its sources. After the folder argument, a job may take the lookup and zones, or time formats."""

    job: Callable[..., StreamJob]
    needs_zones: bool = False
    parses_times: bool = False
    inboxes: int = 1
    watch: Callable[[SparkSession, str, int], DataFrame] = watch_event_folder


STREAMS = {
    "facts": StreamSpec(ingest.FactIngest, needs_zones=True),
    "first_reports": StreamSpec(ingest.ReadingDeduplication),
    "csv_landing": StreamSpec(
        live_reports.CsvLanding, parses_times=True, watch=watch_csv_folder
    ),
    "zone_occupancy": StreamSpec(live_reports.ZoneOccupancy, needs_zones=True),
    "hourly_zone_occupancy": StreamSpec(
        live_reports.HourlyZoneOccupancy, needs_zones=True
    ),
    "spot_state": StreamSpec(live_reports.SpotState),
    "quality_monitor": StreamSpec(live_reports.QualityMonitor, needs_zones=True),
    "high_occupancy_alerts": StreamSpec(alerts.HighOccupancyAlerts),
    "silence_alerts": StreamSpec(alerts.SilenceAlerts),
    "completed_stays": StreamSpec(CompletedStays),
    "resend_matches": StreamSpec(ResendMatches, inboxes=2),
}
