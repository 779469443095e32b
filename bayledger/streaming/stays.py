"""Sessionize streaming readings into parking stays, emitting each stay once its spot is vacated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.times import from_micros, to_micros
from bayledger.operators.joins import join_dimension
from bayledger.sources.hourly_log import compute_batch_distribution
from bayledger.sources.scratch import materialize
from bayledger.star.facts import derive_fact_columns
from bayledger.star.lookup import SECTION
from bayledger.star.readings import (
    MAX_DELAY,
    MAX_READING_GAP,
    arrival_delay,
    to_timeline_rows,
    is_valid_reading,
    build_spot_timeline,
    stays_from_runs,
)
from bayledger.streaming.job import StreamJob

STAY_SCHEMA = {
    "spot_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    SECTION: "string",
    "readings": "bigint",
}
_READING_SCHEMA = {
    "spot_id": "bigint",
    "event_timestamp": "timestamp_ntz",
    "is_occupied": "smallint",
    "src_order": "bigint",
    SECTION: "string",
}
_SPAN_COLUMNS = ("spot_id", "start", "end", "state", "readings", SECTION)


def _to_spans(readings: DataFrame) -> DataFrame:
    return to_timeline_rows(readings, F.col("is_occupied") == 1).select(
        *_SPAN_COLUMNS, "src_order"
    )


def _build_pre_replay_spans(
    affected_stays: DataFrame, replayed_spans: DataFrame
) -> DataFrame:
    """Collapse the part of each stay before its spot's ``since`` into one span. The remaining readings are replayed."""
    earlier_stays = affected_stays.withColumn(
        "start", to_micros(F.col("started_at"))
    ).filter(F.col("start") < F.col("since"))
    last_readings = earlier_stays.select("spot_id", F.col("end").alias("last_reading"))
    replay_counts = (
        join_dimension(replayed_spans, last_readings, "spot_id", "src_order")
        .filter(F.col("start") <= F.col("last_reading"))
        .groupBy("spot_id")
        .agg(F.count_distinct("start").alias("replayed"))
    )
    truncated_cols = {
        "end": F.least("end", F.col("since") - 1),
        "state": F.lit(True),
        "readings": F.col("readings") - F.zeroifnull("replayed"),
    }
    return (
        earlier_stays.join(replay_counts, "spot_id", "left")
        .withColumns(truncated_cols)
        .select(*_SPAN_COLUMNS)
    )


class CompletedStays(StreamJob):
    """Build stays from readings timestamped within two hours of arrival, regardless of processing order or delay.

    Each batch replays the spots it contains, starting at each spot's earliest new reading. An open stay is stored as
    one row regardless of its duration, so an in-order feed rereads very little data. If a late reading splits,
    extends or shortens a stay, the stay is retracted and rewritten.
    """

    sorts_in_place = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.readings = self.log(
            "readings", _READING_SCHEMA | {"batch": "bigint"}, "event_timestamp"
        )
        # No reading after ``open_until`` can change the stay.
        self.stays = self.revised(
            "stays",
            STAY_SCHEMA | {"end": "bigint", "open_until": "timestamp_ntz"},
            "open_until",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        valid_readings = derive_fact_columns(batch).filter(
            is_valid_reading() & (F.abs(arrival_delay()) <= MAX_DELAY)
        )
        rows_per_hour, in_place = compute_batch_distribution(
            valid_readings, "event_timestamp"
        )
        if not rows_per_hour:
            return
        self.readings.append(
            batch_id,
            valid_readings.withColumn("batch", F.lit(batch_id)),
            rows_per_hour,
            in_place,
        )
        # Read back from the log to get column pruning. Every scan of the batch itself reads and checks all its columns.
        new_readings = self.readings.read_since(
            batch_id + 1, min(rows_per_hour)
        ).filter(F.col("batch") == batch_id)
        replay_starts = materialize(
            new_readings.groupBy("spot_id").agg(
                to_micros(F.min("event_timestamp")).alias("since")
            )
        )
        stays = join_dimension(
            self.stays.read_since(batch_id, min(rows_per_hour)),
            replay_starts,
            "spot_id",
            "started_at",
        )
        affected_stays = materialize(
            stays.filter(to_micros(F.col("open_until")) >= F.col("since"))
        )
        previous_spans = _to_spans(
            self.readings.read_since(batch_id, min(rows_per_hour))
        )
        replayed_spans = (
            join_dimension(previous_spans, replay_starts, "spot_id", "src_order")
            .filter("start >= since")
            .drop("since")
        )

        history_spans = materialize(
            replayed_spans.unionByName(
                _build_pre_replay_spans(affected_stays, replayed_spans),
                allowMissingColumns=True,
            )
        )
        runs = build_spot_timeline(
            _to_spans(new_readings).unionByName(history_spans)
        ).runs(MAX_READING_GAP, [SECTION])
        open_until = F.coalesce("ended_at", from_micros(F.col("end") + MAX_READING_GAP))
        updated_stays = stays_from_runs(runs).withColumn("open_until", open_until)
        self.stays.revise(batch_id, affected_stays, updated_stays, rows_per_hour)

    def result(self) -> DataFrame:
        return (
            self.stays.read(self.next_batch_id())
            .dropna(subset="ended_at")
            .select(*STAY_SCHEMA)
        )
