"""Streaming tests for crash recovery, varying batch boundaries, lagging streams and intermediate results."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bayledger.functions.times import to_micros
from bayledger.operators.ranges import compute_range_boundaries
from bayledger.plans import sql
from bayledger.sources.replay import Replay, deliver_files
from bayledger.streaming import alerts, ingest, live_reports
from bayledger.streaming.inboxes import watch_csv_folder, watch_event_folder
from bayledger.streaming.resends import ResendMatches
from bayledger.streaming.stays import CompletedStays
from tests import awkward_tables, rows
from tests.comparison import assert_same_table, run_sql, collect_tuples
from tests.costs import measured
from tests.failures import crash_after_write
from tests.rows import NOON

VACANT = {"occupancy_status": "Vacant"}

# Query name -> (job class, whether it takes the zones, table whose write is followed by an injected crash).
JOBS = {
    "stream_fact_ingest": (ingest.FactIngest, True, "facts"),
    "stream_dedupe_readings": (ingest.ReadingDeduplication, False, "first_reports"),
    "stream_zone_occupancy": (live_reports.ZoneOccupancy, True, "zone_occupancy"),
    "stream_spot_state": (live_reports.SpotState, False, "spot_state"),
    "stream_hourly_zone_occupancy": (
        live_reports.HourlyZoneOccupancy,
        True,
        "zone_hours",
    ),
    "stream_quality_monitor": (live_reports.QualityMonitor, True, "hourly_findings"),
    "stream_high_occupancy_alerts": (alerts.HighOccupancyAlerts, False, "alerts"),
    "stream_silence_alerts": (alerts.SilenceAlerts, False, "closed_alerts"),
    "stream_completed_stays": (CompletedStays, False, "stays"),
}


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def at(hours, **values):
    return {"event_timestamp": hours_after_noon(hours), "src_order": hours} | values


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends events to the input directory, runs a job on them and returns its result."""

    def process_events(job, *events):
        rows.events(spark, *events).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        job.catch_up(watch_event_folder(spark, str(tmp_path / "inbox")))
        return job.result()

    return process_events


@pytest.mark.parametrize("resends_first", [True, False])
def test_resend_matching_recovers_from_crashes_in_either_stream_order(
    spark, awkward, tmp_path, resends_first
):
    arrival_time = to_micros(F.col("received_at"))
    tables = awkward.events, awkward.resends
    events, resends = (
        Replay.of(table, arrival_time, compute_range_boundaries(table, arrival_time, 2))
        for table in tables
    )
    job = ResendMatches(spark, str(tmp_path))
    for replay in (resends, events) if resends_first else (events, resends):
        for batch_id in range(2):
            replay.deliver(batch_id)
            if batch_id:
                with pytest.raises(
                    StreamingQueryException, match="Crash"
                ), crash_after_write("outcomes"):
                    job.catch_up(events.stream(), resends.stream())
            job.catch_up(events.stream(), resends.stream())
    assert_same_table(
        job.result().toArrow(),
        run_sql(sql.statement("stream_match_resends"), awkward.folder),
    )


def test_invalid_events_are_quarantined_with_reason(spark, awkward, tmp_path, feed):
    job = ingest.FactIngest(spark, str(tmp_path), awkward.lookup, awkward.dim)
    assert collect_tuples(
        feed(job, at(0), at(1, parking_spot_id=None)), "src_order"
    ) == [(0,)]
    assert collect_tuples(job.quarantine.read_all(), "src_order", "reason") == [
        (1, "spot_id:not_null")
    ]


def test_silence_alert_is_raised_before_sensor_recovers(spark, tmp_path, feed):
    job = alerts.SilenceAlerts(spark, str(tmp_path))
    assert feed(job, at(0), at(12, parking_spot_id=None)).isEmpty()
    assert collect_tuples(feed(job, at(13, parking_spot_id=None))) == [
        (1, NOON, None, 13.0)
    ]
    assert collect_tuples(feed(job, at(20))) == [
        (1, NOON, NOON + timedelta(hours=20), 20.0)
    ]


def test_occupancy_alert_is_retracted_when_window_occupancy_drops(
    spark, tmp_path, feed
):
    job = alerts.HighOccupancyAlerts(spark, str(tmp_path))
    assert feed(job, *[at(0)] * 4).count() == 4
    assert feed(job, *[at(0, occupancy_status="Vacant")] * 2).isEmpty()


def test_future_dated_events_raise_alerts_without_closing_other_windows(
    spark, tmp_path, feed
):
    job = alerts.HighOccupancyAlerts(spark, str(tmp_path))
    assert (
        feed(
            job, *[at(30 * 24, received_at=hours_after_noon(50))] * 4, at(0), at(0)
        ).count()
        == 4
    )
    assert sorted(collect_tuples(feed(job, at(3), at(3)), "window_start"))[:2] == [
        (NOON,),
        (hours_after_noon(30 * 24 - 3),),
    ]


def test_late_reading_retracts_or_splits_silence_alert(spark, tmp_path, feed):
    job = alerts.SilenceAlerts(spark, str(tmp_path))
    assert sorted(collect_tuples(feed(job, at(0), at(20), at(60)), "silent_hours")) == [
        (20.0,),
        (40.0,),
    ]
    silence_alerts = sorted(
        collect_tuples(feed(job, at(10), at(35), at(-24)), "silent_since", "back_at")
    )
    assert silence_alerts == [
        (hours_after_noon(-24), NOON),
        (hours_after_noon(20), hours_after_noon(35)),
        (hours_after_noon(35), hours_after_noon(60)),
    ]


def test_long_open_stay_is_stored_as_one_row_and_split_by_late_reading(
    spark, tmp_path, feed
):
    job = CompletedStays(spark, str(tmp_path))
    assert feed(job, *map(at, range(50))).isEmpty()
    assert collect_tuples(job.stays.read(job.next_batch_id()), "readings") == [(50,)]
    assert collect_tuples(feed(job, at(56) | VACANT)) == [
        (1, NOON, hours_after_noon(56), "A", 50)
    ]
    late_reading = {"event_timestamp": hours_after_noon(9.5), "src_order": 99} | VACANT
    assert sorted(collect_tuples(feed(job, late_reading))) == [
        (1, NOON, hours_after_noon(9.5), "A", 10),
        (1, hours_after_noon(10), hours_after_noon(56), "A", 40),
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_high_occupancy_alerts", "stream_silence_alerts", "stream_completed_stays"],
)
def test_out_of_order_stream_matches_reference_sql(spark, tmp_path, name):
    tables = awkward_tables.generate_tables(seed=3)
    events = tables["sensor_events"]
    for event, order in zip(
        events, random.Random(3).sample(range(len(events)), len(events))
    ):
        event["src_order"] = order
    folder = awkward_tables.write(tables, tmp_path)
    boundaries = [len(events) * percent // 100 for percent in (5, 40, 99)]
    replay = Replay.of(
        spark.read.parquet(f"{folder}/sensor_events.parquet"),
        F.col("src_order"),
        boundaries,
    )
    job = JOBS[name][0](spark, str(tmp_path / "job"))
    for batch_id in range(4):
        replay.deliver(batch_id)
        job.catch_up(replay.stream())
    assert_same_table(job.result().toArrow(), run_sql(sql.statement(name), folder))


def test_csv_files_are_counted_exactly_once_after_crash(spark, awkward, tmp_path):
    job = live_reports.CsvLanding(spark, str(tmp_path))
    landing_dir = str(tmp_path / "landing")
    for _ in deliver_files(awkward.sensor_lines, landing_dir, 2):
        with pytest.raises(StreamingQueryException, match="Crash"), crash_after_write(
            "hourly_occupancy"
        ):
            job.catch_up(watch_csv_folder(spark, landing_dir))
        job.catch_up(watch_csv_folder(spark, landing_dir))
    assert_same_table(
        job.result().toArrow(),
        run_sql(sql.statement("stream_csv_landing"), awkward.folder),
    )


def test_csv_backlog_is_batched_and_parsed_with_multiple_timestamp_formats(
    spark, tmp_path
):
    (tmp_path / "landing").mkdir()
    for name, timestamp in (
        ("a.csv", "2025-03-09T02:30:00"),
        ("b.csv", "9/3/2025 2:45"),
    ):
        (tmp_path / "landing" / name).write_text(f"Timestamp\n{timestamp}\n")
    job = live_reports.CsvLanding(spark, str(tmp_path), ["iso-t", "d/M/yyyy H:mm"])
    job.catch_up(watch_csv_folder(spark, str(tmp_path / "landing"), batch_bytes=10))
    assert job.next_batch_id() == 2
    assert collect_tuples(job.result(), "hour_start", "total_events") == [
        (datetime(2025, 3, 9, 2), 2)
    ]


def test_deduplication_cost_does_not_grow_with_history(spark, tmp_path):
    job = ingest.ReadingDeduplication(spark, str(tmp_path))
    read_counts = []
    for batch_id in range(50):
        batch_df = rows.events(
            spark,
            *(at(batch_id, parking_spot_id=spot_id) for spot_id in range(100)),
            at(0, src_order=999),
        )
        with measured(spark) as metrics:
            ingest.append_deduplicated(
                job.reports, batch_id, batch_df.coalesce(1), job.KEY
            )
        read_counts.append(metrics.read)
        epoch_hour = (hours_after_noon(batch_id) - datetime(1970, 1, 1)) // timedelta(
            hours=1
        )
        assert (
            len(job.reports.read(batch_id + 1, [epoch_hour]).inputFiles())
            <= job.reports.max_parts
        )
    assert job.reports.read(50).count() == 5000
    assert sum(read_counts[36:48]) <= 1.2 * sum(read_counts[12:24])
