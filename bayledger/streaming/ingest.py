"""Streaming ingestion jobs that load valid events as facts or deduplicate readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.jobs.load import (
    REJECTED_EVENTS_SCHEMA,
    validate_events,
    resolve_zone_ids,
)
from bayledger.operators.joins import can_broadcast, join_null_safe
from bayledger.operators.ranking import first_per_key
from bayledger.operators.sieve import find_duplicate_keys, split_by_bloom_filter
from bayledger.schemas import FACT_VALUES, SENSOR_EVENTS
from bayledger.sources.hourly_log import (
    HourlyLog,
    epoch_hour,
    compute_batch_distribution,
)
from bayledger.sources.scratch import materialize
from bayledger.star.facts import with_zone_id
from bayledger.streaming.job import StreamJob

# Up to this many rows, shuffling the whole batch is cheaper than running extra jobs to find its duplicate keys.
SMALL_BATCH_ROWS = 50_000


def _prune_seen_keys(
    seen_keys: DataFrame, df: DataFrame, time_col: str, rows_per_hour: Mapping[int, int]
) -> DataFrame:
    """Prune logged keys to those the batch may duplicate, so a few late rows do not pull in whole hours of keys."""
    hour = epoch_hour(time_col)
    late_hours = [
        hour_id
        for hour_id, logged_count in seen_keys.groupBy(hour).count().collect()
        if logged_count > rows_per_hour[hour_id]
    ]
    if not late_hours:
        return seen_keys
    is_late_hour = hour.isin(late_hours)
    late_keys = materialize(df.filter(is_late_hour).select(*seen_keys.columns))
    candidate_keys, _ = split_by_bloom_filter(
        seen_keys.filter(is_late_hour), late_keys, seen_keys.columns
    )
    return materialize(candidate_keys.union(seen_keys.filter(~is_late_hour)))


def append_deduplicated(
    log: HourlyLog, batch_id: int, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Append and return the first row per key not seen in earlier batches. The key must include the log's time column.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. The log serves as the state instead.
    Only the hours present in the batch are read, and a small batch filters them to its own keys before any shuffle.
    A large batch compares the key columns first, then ranks and looks up only the rows with duplicate keys.
    """
    rows_per_hour, in_place = compute_batch_distribution(df, log.time)
    seen_keys = log.read(batch_id, rows_per_hour).select(*key_cols)
    candidates_df = df
    unique_df = df.limit(0)
    if is_large := sum(rows_per_hour.values()) > SMALL_BATCH_ROWS:
        seen_keys = _prune_seen_keys(seen_keys, df, log.time, rows_per_hour)
        candidates_df, unique_df = split_by_bloom_filter(
            df,
            find_duplicate_keys(df.select(*key_cols).union(seen_keys), key_cols),
            key_cols,
        )
    deduplicated_df = materialize(
        first_per_key(candidates_df, key_cols, ["src_order"]).select(*log.schema)
    )
    lookup_keys = deduplicated_df.select(*key_cols)
    if can_broadcast(lookup_keys):
        seen_keys = join_null_safe(
            seen_keys, F.broadcast(lookup_keys), key_cols, "left_semi"
        )
    else:
        seen_keys, _ = split_by_bloom_filter(seen_keys, lookup_keys, key_cols)
    new_df = unique_df.select(*log.schema).unionByName(
        join_null_safe(deduplicated_df, seen_keys, key_cols, "left_anti")
    )
    log.append(batch_id, new_df, rows_per_hour, is_large and in_place)
    return new_df


class FactIngest(StreamJob):
    """Load sensor events as facts keyed by ``src_order``, quarantining events that violate a constraint."""

    def __init__(
        self, spark: SparkSession, folder: str, lookup: DataFrame, zone_dim: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.sections = resolve_zone_ids(lookup, zone_dim)
        self.facts = self.table("facts", {"src_order": "bigint"} | FACT_VALUES)
        self.quarantine = self.table("rejected_events", REJECTED_EVENTS_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        validated = validate_events(batch)
        facts = with_zone_id(validated.accepted, self.sections)
        self.write_together(
            batch_id, (self.facts, facts), (self.quarantine, validated.rejected)
        )

    def result(self) -> DataFrame:
        return self.facts.read_all()


class ReadingDeduplication(StreamJob):
    """Keep the first event per spot and timestamp, unchanged. Rows with a null key go to a separate table."""

    KEY = ("parking_spot_id", "event_timestamp")
    sorts_in_place = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reports = self.log("first_reports", SENSOR_EVENTS, "event_timestamp")
        self.keyless = self.table("keyless_rows", SENSOR_EVENTS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        has_null_key = (
            F.col("parking_spot_id").isNull() | F.col("event_timestamp").isNull()
        )
        run_concurrently(
            self.spark,
            lambda: append_deduplicated(
                self.reports, batch_id, batch.filter(~has_null_key), self.KEY
            ),
            lambda: self.keyless.write(batch_id, batch.filter(has_null_key)),
        )

    def result(self) -> DataFrame:
        return self.reports.read(self.next_batch_id())
