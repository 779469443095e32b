"""Streaming jobs that update reports incrementally.

Per-spot state is kept in Spark's state store. Totals must accept arbitrarily late rows, so they are kept in
the output table and incremented by each batch. Events are pre-aggregated by section before the join to zones.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.functions.parsing import DEFAULT_TIME_FORMATS
from bayledger.functions.times import hour_start
from bayledger.reports.occupancy import event_count_aggregates, occupancy_pct
from bayledger.schemas import SENSOR_EVENTS
from bayledger.sources.csv_reader import EVENT_LAYOUT, LINE_LINEAGE_SCHEMA, parse_lines
from bayledger.sources.hourly_log import collect_distinct_hours
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import BatchTable, KeyedTable
from bayledger.star import quality
from bayledger.star.facts import derive_fact_columns
from bayledger.star.lookup import (
    SECTION,
    ZONE_COLUMNS,
    join_zones,
    join_zones_to_aggregates,
    require_unique_sections,
    build_section_zone_map,
    sum_by_zone,
)
from bayledger.star.readings import MAX_DELAY, arrival_delay, is_valid_reading
from bayledger.streaming.ingest import append_deduplicated
from bayledger.streaming.job import StreamJob

_COUNTS_SCHEMA = {"total_events": "bigint", "occupied_events": "bigint"}


def _materialize_section_zone_map(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Materialize the section-to-zone mapping once for reuse by every batch in a run."""
    require_unique_sections(lookup)
    return materialize(
        build_section_zone_map(lookup, zones).select(SECTION, *ZONE_COLUMNS)
    )


def _aliased_event_counts() -> list[Column]:
    return [expr.alias(name) for name, expr in event_count_aggregates().items()]


def _add_to_hourly_totals(
    table: BatchTable, batch_id: int, increments: DataFrame
) -> None:
    """Add the increments and write the next table version. The first column is the hour key; the rest are counts."""
    hour_col, *count_cols = table.schema
    combined_df = table.read_last(before=batch_id).unionByName(
        increments.select(hour_col, *count_cols)
    )
    table.write(
        batch_id,
        combined_df.groupBy(hour_col).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        ),
    )


class ZoneOccupancy(StreamJob):
    """Maintain the zone occupancy report, including the latest arrival time for each zone."""

    def __init__(
        self, spark: SparkSession, folder: str, lookup: DataFrame, zones: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.zones = _materialize_section_zone_map(lookup, zones)
        schema = (
            {"zone_name": "string", "total_capacity": "int"}
            | _COUNTS_SCHEMA
            | {"last_received": "timestamp_ntz"}
        )
        self.report = self.table("zone_occupancy", schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        last_received = F.max("received_at").alias("last_received")
        section_counts = (
            derive_fact_columns(batch)
            .groupBy(SECTION)
            .agg(*_aliased_event_counts(), last_received)
        )
        previous_report = self.report.read_last(before=batch_id)
        by_zone = (
            join_zones_to_aggregates(section_counts, self.zones)
            .unionByName(previous_report, allowMissingColumns=True)
            .groupBy("zone_name")
        )
        # Prefer this run's capacity over the stored value, since the zone data may have been updated.
        capacity = F.max_by("total_capacity", F.col(SECTION).isNotNull()).alias(
            "total_capacity"
        )
        sums = (F.sum(name).alias(name) for name in _COUNTS_SCHEMA)
        self.report.write(
            batch_id,
            by_zone.agg(capacity, *sums, F.max("last_received").alias("last_received")),
        )

    def result(self) -> DataFrame:
        return self.report.read_last().select(
            *ZONE_COLUMNS, *_COUNTS_SCHEMA, occupancy_pct(), "last_received"
        )


class SpotState(StreamJob):
    """Track the latest reading per spot by event time, so a late-arriving older reading never overwrites it."""

    output_mode = "update"
    READING = {
        "event_timestamp": "timestamp_ntz",
        "src_order": "bigint",
        "occupancy_status": "string",
        SECTION: "string",
        "vehicle_type": "string",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = {"spot_id": "bigint"} | self.READING | {"messages": "bigint"}
        self.spots = KeyedTable(self.table("spot_state", schema), ["spot_id"])

    def transform(self, events: DataFrame) -> DataFrame:
        ordering_key = F.struct("event_timestamp", F.bitwise_not("src_order"))
        latest_reading = F.max_by(F.struct(*self.READING), ordering_key)
        return (
            derive_fact_columns(events)
            .filter(is_valid_reading())
            .groupBy("spot_id")
            .agg(latest_reading.alias("reading"), F.count("*").alias("messages"))
            .select("spot_id", "reading.*", "messages")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.spots.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.spots.read()


class HourlyZoneOccupancy(StreamJob):
    """Aggregate occupancy by zone and event hour. Late events are counted separately and written to a side table."""

    def __init__(
        self, spark: SparkSession, folder: str, lookup: DataFrame, zones: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.zones = _materialize_section_zone_map(lookup, zones)
        key_schema = {"zone_name": "string", "hour_start": "timestamp_ntz"}
        counts_schema = _COUNTS_SCHEMA | {"late_events": "bigint"}
        self.hours = self.log(
            "zone_hours", key_schema | counts_schema, "hour_start", *counts_schema
        )
        self.late_rows = self.table(
            "late_events", SENSOR_EVENTS | {"zone_name": "string"}
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.dropna(subset="event_timestamp")
        is_late = arrival_delay() > MAX_DELAY
        count_exprs = {
            "total_events": F.count_if(~is_late),
            "occupied_events": F.count_if(~is_late & (F.col("is_occupied") == 1)),
            "late_events": F.count_if(is_late),
        }
        facts = derive_fact_columns(events).withColumn(
            "hour_start", hour_start(F.col("event_timestamp"))
        )
        increments = sum_by_zone(facts, self.zones, ["hour_start"], count_exprs)
        run_concurrently(
            self.spark,
            lambda: self.hours.append(
                batch_id, increments, collect_distinct_hours(events, "event_timestamp")
            ),
            lambda: self.late_rows.write(
                batch_id, join_zones(events.filter(is_late), self.zones, "src_order")
            ),
        )

    def result(self) -> DataFrame:
        hourly_counts = self.hours.read(self.next_batch_id())
        return hourly_counts.select(
            "zone_name", "hour_start", *_COUNTS_SCHEMA, occupancy_pct(), "late_events"
        )


class QualityMonitor(StreamJob):
    """Report the three data quality checks and a pass/fail flag per arrival hour. Failures do not stop the stream."""

    sorts_in_place = True

    def __init__(
        self, spark: SparkSession, folder: str, lookup: DataFrame, zones: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.zones = _materialize_section_zone_map(lookup, zones)
        hour_schema = {"received_hour": "timestamp_ntz"}
        key_schema = {"spot_id": "bigint", "event_timestamp": "timestamp_ntz"}
        self.seen = self.log(
            "seen_readings", hour_schema | key_schema, "event_timestamp"
        )
        self.findings = self.table(
            "hourly_findings",
            hour_schema | dict.fromkeys(("total_events", *quality.CHECKS), "bigint"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        facts = derive_fact_columns(batch).withColumn(
            "received_hour", hour_start(F.col("received_at"))
        )
        new_readings = append_deduplicated(
            self.seen, batch_id, facts, quality.READING_KEY
        )
        increments = (
            quality.count_row_violations(facts, self.zones, ["received_hour"])
            .join(
                new_readings.groupBy("received_hour").agg(F.count("*").alias("firsts")),
                "received_hour",
                "left",
            )
            .withColumn(
                "duplicate_readings", F.col("total_events") - F.zeroifnull("firsts")
            )
        )
        _add_to_hourly_totals(self.findings, batch_id, increments)

    def result(self) -> DataFrame:
        return self.findings.read_last().withColumn(
            "passed", quality.all_zero(quality.CHECKS)
        )


class CsvLanding(StreamJob):
    """Aggregate occupancy by event hour from ``watch_csv_folder`` sensor files, quarantining invalid lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    ) -> None:
        super().__init__(spark, folder)
        self.layout = replace(EVENT_LAYOUT, time_formats=time_formats)
        self.hours = self.table(
            "hourly_occupancy",
            {"hour_start": "timestamp_ntz"} | _COUNTS_SCHEMA | {"files": "bigint"},
        )
        self.quarantine = self.table(
            "rejected_lines", LINE_LINEAGE_SCHEMA | {"reason": "string"}
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        reason = F.coalesce(
            "problem",
            F.when(F.col("event_timestamp").isNull(), "event_timestamp:not_null"),
        )
        events = materialize(
            parse_lines(batch, self.layout).withColumn("reason", reason)
        )
        self.quarantine.write(batch_id, events.filter(F.col("reason").isNotNull()))
        # Each file belongs to exactly one batch, so distinct file counts are additive across batches.
        increments = (
            derive_fact_columns(events.filter(F.col("reason").isNull()))
            .groupBy(hour_start(F.col("event_timestamp")).alias("hour_start"))
            .agg(*_aliased_event_counts(), F.count_distinct("file_name").alias("files"))
        )
        _add_to_hourly_totals(self.hours, batch_id, increments)

    def result(self) -> DataFrame:
        return self.hours.read_last().select(
            "hour_start", *_COUNTS_SCHEMA, occupancy_pct(), "files"
        )
