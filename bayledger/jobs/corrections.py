"""Upserts of readings resent by gateways, with incremental updates to the daily summary.

The readings table has one row per spot and timestamp. A resend supersedes the original, and the most recently
received resend takes precedence, so the result does not depend on how resends are batched, ordered or replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.functions.occupancy import is_occupied
from bayledger.functions.times import event_date
from bayledger.operators.joins import join_null_safe
from bayledger.operators.ranking import first_per_key
from bayledger.operators.sieve import split_by_bloom_filter, deduplicate_wide_rows
from bayledger.reports.occupancy import count_events, occupancy_pct
from bayledger.schemas import SENSOR_EVENTS
from bayledger.settings import sortable_splits
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import (
    Table,
    can_write_without_shuffle,
    date_partition_filter,
)
from bayledger.star.lookup import SECTION

KEY = ["parking_spot_id", "event_timestamp"]
GROUP_KEYS = [SECTION, "event_date"]

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def _has_key() -> Column:
    return F.col("parking_spot_id").isNotNull() & F.col("event_timestamp").isNotNull()


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date to avoid small files while letting Spark split skewed partitions."""
    return df.hint("rebalance", "event_date")


class ReadingStore:
    """A date-partitioned readings table and a quarantine table for rows with a null spot ID or timestamp."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = SENSOR_EVENTS | {"origin": "string", "event_date": "date"}
        self.readings = Table(spark, f"{folder}/readings", columns, ["event_date"])
        self.quarantine = Table(
            spark, f"{folder}/keyless_rows", SENSOR_EVENTS | {"feed": "string"}
        )

    def load(self, events: DataFrame) -> None:
        """Rebuild the store, keeping the first event in source order for each spot and timestamp.

        Readings are shuffled by date only if the write would otherwise produce many small files.
        """
        deduplicated = deduplicate_wide_rows(
            events.filter(_has_key()), KEY, ["src_order"]
        )
        readings = deduplicated.withColumns(
            {"origin": F.lit(KEPT), "event_date": event_date()}
        )
        skip_shuffle = can_write_without_shuffle(events, event_date())
        with sortable_splits(events.sparkSession):
            run_concurrently(
                events.sparkSession,
                lambda: self.readings.replace(
                    readings if skip_shuffle else _rebalance_by_date(readings)
                ),
                lambda: self.quarantine.replace(
                    events.filter(~_has_key()).withColumn("feed", F.lit("events"))
                ),
            )

    def merge(self, resends: DataFrame) -> None:
        """Upsert resends, rewriting only the date partitions that contain changes."""
        self.set_aside_keyless(resends)
        changes = self.changes(resends)
        if not changes.isEmpty():
            self.apply(changes)

    def set_aside_keyless(self, resends: DataFrame) -> None:
        """Quarantine resends with a null spot ID or timestamp, skipping duplicates."""
        invalid = (
            resends.filter(~_has_key())
            .withColumn("feed", F.lit("resends"))
            .dropDuplicates(["src_order"])
        )
        self.quarantine.append(
            invalid.join(self.quarantine.read(), ["feed", "src_order"], "left_anti")
        )

    def changes(self, resends: DataFrame) -> DataFrame:
        """Return the readings to insert or update, each with its previous section in ``former_section``."""
        latest_first = [F.desc("received_at"), F.desc("src_order")]
        incoming = resends.filter(_has_key()).withColumn("event_date", event_date())
        version = F.struct("received_at", "src_order")
        stored, _ = split_by_bloom_filter(
            self.readings.read().filter(date_partition_filter(incoming)), incoming, KEY
        )
        stored = stored.select(
            *KEY, F.struct("origin", SECTION, version.alias("version")).alias("stored")
        )
        is_new = F.col("stored").isNull()
        return materialize(
            first_per_key(incoming, KEY, latest_first)
            .join(stored, KEY, "left")
            .filter(
                is_new
                | (F.col("stored.origin") == KEPT)
                | (version > F.col("stored.version"))
            )
            .withColumn(
                "origin",
                F.when(
                    is_new | (F.col("stored.origin") == INSERTED), INSERTED
                ).otherwise(UPDATED),
            )
            .withColumn(
                "former_section",
                F.when(is_new, F.col(SECTION)).otherwise(F.col("stored")[SECTION]),
            )
            .drop("stored")
        )

    def with_changes(self, changes: DataFrame) -> DataFrame:
        """Return the readings in the affected date partitions with the changes applied.

        Only stored rows that may match a change are shuffled. The rest are already grouped by date in their files.
        """
        candidates, unchanged = split_by_bloom_filter(
            self.readings.read().filter(date_partition_filter(changes)), changes, KEY
        )
        merged = candidates.join(changes, KEY, "left_anti").unionByName(
            changes.drop("former_section")
        )
        return unchanged.unionByName(_rebalance_by_date(merged))

    def apply(self, changes: DataFrame) -> None:
        """Apply the changes by rewriting the affected date partitions."""
        self.rewrite(self.with_changes(changes))

    def rewrite(self, readings: DataFrame) -> None:
        """Write the output of ``with_changes``. Spark sorts each task's rows by date before writing them."""
        with sortable_splits(self.readings.spark):
            self.readings.rewrite(readings)


def _daily_counts(readings: DataFrame) -> DataFrame:
    return count_events(
        readings.withColumn("is_occupied", is_occupied(F.col("occupancy_status"))),
        *GROUP_KEYS,
    )


class DailySummary:
    """Total and occupied reading counts per section and day, updated incrementally to match a full recompute."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = {
            SECTION: "string",
            "total_events": "bigint",
            "occupied_events": "bigint",
            "event_date": "date",
        }
        self.store = ReadingStore(spark, folder)
        self.summary = Table(spark, f"{folder}/daily_summary", columns, ["event_date"])
        self.uncorrected = Table(spark, f"{folder}/daily_summary_uncorrected", columns)

    def load(self, events: DataFrame) -> None:
        """Rebuild the readings and their baseline summary, before any resends are applied."""
        self.store.load(events)
        self.uncorrected.replace(_daily_counts(self.store.readings.read()))
        self.summary.replace(_rebalance_by_date(self.uncorrected.read()))

    def refresh(self, resends: DataFrame) -> None:
        """Upsert resends and recompute each changed reading's old and new group, dropping empty groups.

        The readings are written last, so a retry after a partial failure detects the same changes.
        """
        self.store.set_aside_keyless(resends)
        changes = self.store.changes(resends)
        if changes.isEmpty():
            return
        affected = changes.select(
            F.explode(F.array(SECTION, "former_section")).alias(SECTION), "event_date"
        ).distinct()
        affected = materialize(affected)
        corrected = self.store.with_changes(changes)
        readings, _ = split_by_bloom_filter(corrected, affected, GROUP_KEYS)
        recomputed = join_null_safe(
            _daily_counts(readings), affected, GROUP_KEYS, "left_semi"
        )
        unchanged = join_null_safe(
            self.summary.read().filter(date_partition_filter(changes)),
            affected,
            GROUP_KEYS,
            "left_anti",
        )
        self.summary.rewrite(_rebalance_by_date(unchanged.unionByName(recomputed)))
        self.store.rewrite(corrected)

    def report(self) -> DataFrame:
        """Return the summary with each count's change from the uncorrected baseline."""
        baseline = self.uncorrected.read().select(
            *GROUP_KEYS, F.struct("total_events", "occupied_events").alias("before")
        )
        return join_null_safe(self.summary.read(), baseline, GROUP_KEYS, "left").select(
            *GROUP_KEYS,
            "total_events",
            "occupied_events",
            occupancy_pct(),
            (F.col("total_events") - F.zeroifnull("before.total_events")).alias(
                "events_change"
            ),
            (F.col("occupied_events") - F.zeroifnull("before.occupied_events")).alias(
                "occupied_change"
            ),
        )
