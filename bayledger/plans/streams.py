"""Queries that run the streaming jobs over the landing tables.

Each table is replayed in several batches. The job stops after each batch and resumes from its checkpoint for
the next, simulating a scheduled incremental job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.times import to_micros
from bayledger.operators.ranges import compute_range_boundaries
from bayledger.plans.inputs import Inputs
from bayledger.sources.replay import Replay, deliver_files
from bayledger.sources.scratch import materialize, scratch_folder
from bayledger.streaming import alerts, ingest, live_reports
from bayledger.streaming.inboxes import watch_csv_folder
from bayledger.streaming.job import StreamJob
from bayledger.streaming.resends import ResendMatches
from bayledger.streaming.stays import CompletedStays

NUM_DELIVERIES = 3


def _replay_in_source_order(events: DataFrame) -> Replay:
    order_col = F.col("src_order")
    return Replay.of(
        events, order_col, compute_range_boundaries(events, order_col, NUM_DELIVERIES)
    )


def _folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")


def _run(job: StreamJob, *replays: Replay) -> DataFrame:
    for batch_index in range(NUM_DELIVERIES):
        for replay in replays:
            replay.deliver(batch_index)
        job.catch_up(*(replay.stream() for replay in replays))
    return job.result()


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor stream and return the stored facts."""
    inputs = Inputs(spark, data_dir)
    job = ingest.FactIngest(
        spark, _folder(spark), inputs.lookup, materialize(inputs.dim)
    )
    return _run(job, _replay_in_source_order(inputs.events))


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor stream by spot and timestamp, keeping the first reading."""
    return _run(
        ingest.ReadingDeduplication(spark, _folder(spark)),
        _replay_in_source_order(Inputs(spark, data_dir).events),
    )


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly report incrementally as sensor CSV files arrive in a landing directory."""
    job = live_reports.CsvLanding(spark, _folder(spark))
    landing_dir = scratch_folder(spark, "landing")
    for _ in deliver_files(
        Inputs(spark, data_dir).sensor_lines, landing_dir, NUM_DELIVERIES
    ):
        job.catch_up(watch_csv_folder(spark, landing_dir, batch_bytes=None))
    return job.result()


def stream_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the zone report incrementally from the sensor stream."""
    inputs = Inputs(spark, data_dir)
    job = live_reports.ZoneOccupancy(
        spark, _folder(spark), inputs.lookup, inputs.clean_zones
    )
    return _run(job, _replay_in_source_order(inputs.events))


def stream_hourly_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy from the stream per zone and event-time hour, counting late messages separately."""
    inputs = Inputs(spark, data_dir)
    job = live_reports.HourlyZoneOccupancy(
        spark, _folder(spark), inputs.lookup, inputs.clean_zones
    )
    return _run(job, _replay_in_source_order(inputs.events))


def stream_spot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each spot's latest state from an out-of-order stream."""
    return _run(
        live_reports.SpotState(spark, _folder(spark)),
        _replay_in_source_order(Inputs(spark, data_dir).events),
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks and report their results per arrival hour."""
    inputs = Inputs(spark, data_dir)
    job = live_reports.QualityMonitor(
        spark, _folder(spark), inputs.lookup, inputs.clean_zones
    )
    return _run(job, _replay_in_source_order(inputs.events))


def stream_high_occupancy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect four-hour sliding windows in which a section had a high share of occupied events."""
    return _run(
        alerts.HighOccupancyAlerts(spark, _folder(spark)),
        _replay_in_source_order(Inputs(spark, data_dir).events),
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor reporting gaps longer than twelve hours."""
    return _run(
        alerts.SilenceAlerts(spark, _folder(spark)),
        _replay_in_source_order(Inputs(spark, data_dir).events),
    )


def stream_completed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed parking stays detected in the stream."""
    return _run(
        CompletedStays(spark, _folder(spark)),
        _replay_in_source_order(Inputs(spark, data_dir).events),
    )


def stream_match_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match resends to live readings and classify each as a duplicate, a correction or a previously lost reading."""
    inputs = Inputs(spark, data_dir)
    arrival_micros = to_micros(F.col("received_at"))
    boundaries = compute_range_boundaries(inputs.events, arrival_micros, NUM_DELIVERIES)
    replays = (
        Replay.of(df, arrival_micros, boundaries)
        for df in (inputs.events, inputs.resends)
    )
    return _run(ResendMatches(spark, _folder(spark)), *replays)
