"""Archival of old facts, with hourly aggregates that keep the three reports accurate over the full history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions.occupancy import period_label
from bayledger.functions.times import from_micros, hour_of_day, to_micros
from bayledger.jobs.append import next_load_batch
from bayledger.jobs.layout import in_period
from bayledger.reports.occupancy import event_count_aggregates, occupancy_pct
from bayledger.sources.tables import BatchTable, date_partition_filter
from bayledger.sources.warehouse import FACT_LAYOUT, Warehouse
from bayledger.star.lookup import sum_by_zone


def _aggregate_totals(facts: DataFrame) -> DataFrame:
    grouped = facts.groupBy(
        "zone_id", hour_of_day("event_timestamp").alias("hour_of_day"), "peak_hour_flag"
    )
    return grouped.agg(
        *(expr.alias(name) for name, expr in event_count_aggregates().items()),
        F.max("id").alias("last_id"),
    )


class Archive:
    """Archive for the current warehouse version. Each run adds one batch of facts and one batch of their totals."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.edition = warehouse.current()
        self.live, self.totals = self.edition.fact_files, self.edition.archived_totals
        folder = f"{self.edition.folder}/archived_facts"
        self.facts = BatchTable(
            warehouse.spark, folder, self.live.schema, ["event_date"]
        )

    def take_before(self, cutoff: datetime) -> None:
        """Move facts older than the cutoff to the archive, unchanged.

        Facts are copied, then deleted from the live table, and their totals are written last. Any archived batch
        without totals is completed first, so a failure at any point causes no data loss or duplicates.
        """
        self._finish_move()
        # Exclude uncommitted rows from a failed append, since the next append will rewrite them.
        expired = self.live.read().filter(
            in_period(until=cutoff)
            & (F.col("load_batch") < next_load_batch(self.edition))
        )
        if not expired.isEmpty():
            self.facts.write_next(expired)
            self._finish_move()

    def reports(self) -> dict[str, DataFrame]:
        """Return the three full-history reports, keyed by view name, without scanning archived facts."""
        history = _aggregate_totals(self.live.read()).unionByName(
            self.totals.read_all()
        )
        sums = {name: F.sum(name) for name in event_count_aggregates()}

        def sum_by(key: str) -> DataFrame:
            return (
                history.dropna(subset=key)
                .groupBy(key)
                .agg(*(expr.alias(name) for name, expr in sums.items()))
            )

        zones = sum_by_zone(history, self.warehouse.zones(), [], sums).select(
            "*", occupancy_pct()
        )
        periods = sum_by("peak_hour_flag").orderBy(F.desc("peak_hour_flag"))
        metrics = "total_events", occupancy_pct()
        return {
            "vw_zone_occupancy": zones.orderBy(
                F.desc("avg_occupancy_pct"), "zone_name"
            ),
            "vw_hourly_occupancy": sum_by("hour_of_day")
            .select("hour_of_day", *metrics)
            .orderBy("hour_of_day"),
            "vw_peak_comparison": periods.select(
                period_label(F.col("peak_hour_flag")).alias("period"), *metrics
            ),
        }

    def holdings(self) -> DataFrame:
        """Count live and archived facts per zone and date by scanning both tables."""
        live = self.live.read().withColumn("live", F.lit(True))
        archived = self.facts.read_all()
        return (
            live.unionByName(archived.withColumn("live", F.lit(False)))
            .groupBy("zone_id", "event_date")
            .agg(
                F.count_if("live").alias("live_events"),
                F.count_if(~F.col("live")).alias("archived_events"),
                F.sum("is_occupied").alias("occupied_events"),
                F.sum("peak_hour_flag").alias("peak_events"),
            )
        )

    def _finish_move(self) -> None:
        for batch_id in self.facts.batches()[len(self.totals.batches()) :]:
            archived = self.facts.read_batches([batch_id])
            max_micros, max_id = archived.agg(
                F.max(to_micros(F.col("event_timestamp"))), F.max("id")
            ).first()
            is_retained = (
                F.col("event_timestamp") > from_micros(F.lit(max_micros))
            ) | (F.col("id") > max_id)
            retained = self.live.read().filter(
                date_partition_filter(archived) & is_retained
            )
            affected_partitions = (
                archived.select("load_batch", F.col("event_date").cast("string"))
                .distinct()
                .collect()
            )
            self.live.rewrite(
                retained.sortWithinPartitions("load_batch", *FACT_LAYOUT),
                affected_partitions,
            )
            self.warehouse.refresh()
            self.totals.write(batch_id, _aggregate_totals(archived))
