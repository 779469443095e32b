"""Streaming alerts for high-occupancy sections and inactive sensors.

Neither job uses a watermark. Rows are processed regardless of lateness or clock skew, and any alerts they
invalidate are retracted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.functions.times import (
    HOUR,
    floor_to,
    from_micros,
    hour_start,
    hours,
    to_micros,
)
from bayledger.reports.occupancy import count_events
from bayledger.sources.hourly_log import epoch_hour, collect_distinct_hours
from bayledger.sources.scratch import materialize
from bayledger.star.facts import derive_fact_columns
from bayledger.star.lookup import SECTION
from bayledger.star.readings import MAX_DELAY, arrival_delay
from bayledger.streaming.job import StreamJob


class HighOccupancyAlerts(StreamJob):
    """Alerts on sections whose on-time events show high occupancy over a four-hour sliding window.

    Counts are stored per section and hour, and each window sums its four hourly counts. An alert is raised as soon
    as a window meets the thresholds, and retracted if later events bring its occupancy rate back below the threshold.
    """

    WINDOW_HOURS = 4
    MIN_EVENTS, MIN_OCCUPIED_PCT = 4, 80
    COUNTS = {"total_events": "bigint", "occupied_events": "bigint"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        hour_schema = {SECTION: "string", "hour_start": "timestamp_ntz"}
        window_schema = {
            SECTION: "string",
            "window_start": "timestamp_ntz",
            "window_end": "timestamp_ntz",
        }
        self.counts = self.log(
            "section_hours", hour_schema | self.COUNTS, "hour_start", *self.COUNTS
        )
        self.alerts = self.revised(
            "alerts", window_schema | self.COUNTS, "window_start"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = derive_fact_columns(batch_df).filter(
            F.col(SECTION).isNotNull() & (arrival_delay() <= MAX_DELAY)
        )
        affected_hours = collect_distinct_hours(on_time_df, "event_timestamp")
        increments = count_events(
            on_time_df,
            SECTION,
            hour_start(F.col("event_timestamp")).alias("hour_start"),
        )
        self.counts.append(batch_id, increments, affected_hours)

        window_starts = {
            hour - offset
            for hour in affected_hours
            for offset in range(self.WINDOW_HOURS)
        }
        hours_to_read = {
            start + offset
            for start in window_starts
            for offset in range(self.WINDOW_HOURS)
        }
        updated_alerts = self._raised(
            self.counts.read(batch_id + 1, hours_to_read)
        ).filter(epoch_hour("window_start").isin(window_starts))
        self.alerts.revise(
            batch_id,
            self.alerts.read(batch_id, window_starts),
            updated_alerts,
            window_starts,
        )

    def result(self) -> DataFrame:
        return self.alerts.read(self.next_batch_id())

    def _raised(self, hourly_counts: DataFrame) -> DataFrame:
        total_events, occupied_events = map(F.col, self.COUNTS)
        window_starts = F.array(
            *(
                F.col("hour_start") - hours(offset)
                for offset in range(self.WINDOW_HOURS)
            )
        )
        return (
            hourly_counts.withColumn("window_start", F.explode(window_starts))
            .groupBy(SECTION, "window_start")
            .agg(*(F.sum(name).alias(name) for name in self.COUNTS))
            .filter(
                (total_events >= self.MIN_EVENTS)
                & (occupied_events * 100 >= total_events * self.MIN_OCCUPIED_PCT)
            )
            .withColumn("window_end", F.col("window_start") + hours(self.WINDOW_HOURS))
        )


class SilenceAlerts(StreamJob):
    """Alerts on sensors that are inactive for over twelve hours by arrival time, and records when they resume.

    Per-spot state holds only the first and last seen times and the inactivity gaps. A late row matters only if it
    falls within a gap, so each batch rereads just the gaps that ended after its oldest row. An ongoing gap is
    measured up to the latest arrival from any sensor, so its alert is raised without waiting for the sensor to resume.
    """

    MAX_QUIET = 12 * HOUR
    SILENCE = {
        "spot_id": "bigint",
        "silent_since": "timestamp_ntz",
        "back_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.closed = self.revised("closed_alerts", self.SILENCE, "back_at")
        # Events with a null spot ID are tracked too, because they advance the feed's latest arrival time.
        self.heard = self.table(
            "heard_spots", dict.fromkeys(("spot_id", "start", "end", "quiet"), "bigint")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (affected_hours := collect_distinct_hours(batch_df, "received_at")):
            return
        batch_intervals = materialize(self._signs_of_life(batch_df))
        previous_state = self.heard.read_last(before=batch_id).drop("quiet")
        previous_gaps = self.closed.read_since(batch_id, min(affected_hours))
        updated_gaps = self._silences(
            self._between(previous_gaps, previous_state)
            .unionByName(batch_intervals)
            .dropna()
        )

        intervals = previous_state.unionByName(batch_intervals)
        inactive_micros = intervals.agg(F.max("end")).scalar() - F.col("end")
        updated_state = intervals.groupBy("spot_id").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        run_concurrently(
            self.spark,
            lambda: self.closed.revise(
                batch_id, previous_gaps, updated_gaps, affected_hours
            ),
            lambda: self.heard.write(
                batch_id, updated_state.withColumn("quiet", inactive_micros)
            ),
        )

    def result(self) -> DataFrame:
        next_batch_id = self.next_batch_id()
        gap_micros = to_micros(F.col("back_at")) - to_micros(F.col("silent_since"))
        ongoing_gaps = (
            self.heard.read_last(before=next_batch_id)
            .dropna()
            .withColumn("silent_since", from_micros(F.col("end")))
        )
        return (
            self.closed.read(next_batch_id)
            .withColumn("quiet", gap_micros)
            .unionByName(
                ongoing_gaps.filter(F.col("quiet") > self.MAX_QUIET),
                allowMissingColumns=True,
            )
            .select(*self.SILENCE, (F.col("quiet") / HOUR).alias("silent_hours"))
        )

    def _signs_of_life(self, batch_df: DataFrame) -> DataFrame:
        """Return each spot's first and last arrival per ``MAX_QUIET`` bucket; gaps within one are too short to alert."""
        arrival_micros = to_micros(F.col("received_at"))
        buckets = batch_df.groupBy(
            F.col("parking_spot_id").alias("spot_id"),
            floor_to(arrival_micros, self.MAX_QUIET).alias("slot"),
        )
        return buckets.agg(
            F.min(arrival_micros).alias("start"), F.max(arrival_micros).alias("end")
        ).drop("slot")

    def _between(self, gaps: DataFrame, spot_state: DataFrame) -> DataFrame:
        """Return the active intervals between each spot's first and last arrival, excluding the given gaps."""
        gap_start, gap_end = (
            to_micros(F.col(name)) for name in ("silent_since", "back_at")
        )
        boundaries = (
            gaps.select("spot_id", gap_start.alias("stopped"), gap_end.alias("start"))
            .unionByName(
                spot_state.select("spot_id", "start"), allowMissingColumns=True
            )
            .unionByName(
                spot_state.select("spot_id", F.col("end").alias("stopped")),
                allowMissingColumns=True,
            )
        )
        next_gap_start = F.lead("stopped").over(
            Window.partitionBy("spot_id").orderBy("stopped")
        )
        return boundaries.select("spot_id", "start", next_gap_start.alias("end"))

    def _silences(self, active_intervals: DataFrame) -> DataFrame:
        """Find gaps over ``MAX_QUIET`` between active intervals, which may overlap and number a few per spot per day."""
        spot_window = Window.partitionBy("spot_id").orderBy("start", "end")
        gap_start = F.max("end").over(spot_window)
        gap_end = F.lead("start").over(spot_window)
        gaps = active_intervals.select(
            "spot_id", gap_start.alias("since"), gap_end.alias("back")
        )
        return gaps.filter(F.col("back") - F.col("since") > self.MAX_QUIET).withColumns(
            {
                "silent_since": from_micros(F.col("since")),
                "back_at": from_micros(F.col("back")),
            }
        )
