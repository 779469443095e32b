"""Incremental maintenance of stored tables from resent readings, capacity releases and new files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.jobs import dimensions, layout
from bayledger.jobs.append import FIRST_APPEND_BATCH, append_new_files
from bayledger.jobs.archive import Archive
from bayledger.jobs.corrections import DailySummary, ReadingStore
from bayledger.jobs.load import FILE_LEDGER_SCHEMA, file_ledger
from bayledger.jobs.views import register_views
from bayledger.operators.ranges import compute_range_boundaries, range_filters
from bayledger.plans.inputs import Inputs, write_landing_folder
from bayledger.reports.occupancy import event_count_aggregates, occupancy_pct
from bayledger.schemas import EVENT_VALUES
from bayledger.sources.replay import deliver_files
from bayledger.sources.scratch import materialize, scratch_folder
from bayledger.sources.tables import store_all
from bayledger.sources.warehouse import FACTS
from bayledger.star import releases
from bayledger.star.lookup import ZONE_COLUMNS

ARCHIVE_CUTOFFS = (datetime(2025, 2, 24), datetime(2025, 3, 3))


def merge_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, merge the resends in two batches, replay the first batch, and return the merged table."""
    inputs = Inputs(spark, data_dir)
    store = ReadingStore(spark, scratch_folder(spark, "readings"))
    store.load(inputs.events)
    order_col = F.col("src_order")
    batch_filters = range_filters(
        order_col, compute_range_boundaries(inputs.resends, order_col, 2)
    )
    for batch_filter in (*batch_filters, batch_filters[0]):
        store.merge(inputs.resends.filter(batch_filter))
    return store.readings.read().select(*EVENT_VALUES, "received_at", "origin")


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily summary per section, refresh it twice with the same resends, and return it with its changes."""
    inputs = Inputs(spark, data_dir)
    summary = DailySummary(spark, scratch_folder(spark, "summary"))
    summary.load(inputs.events)
    for _ in range(2):
        summary.refresh(inputs.resends)
    return summary.report()


def _upsert_zone_releases(dim_zones: DataFrame, raw_releases: DataFrame) -> DataFrame:
    table = dimensions.dimension_versions(
        dim_zones.sparkSession, scratch_folder(dim_zones.sparkSession, "zones")
    )
    dimensions.initialize_dimension(table, dim_zones)
    dimensions.upsert_releases(
        table, materialize(releases.clean_releases(raw_releases))
    )
    return table.read_last()


def upsert_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all weekly capacity releases into the zone dimension, preserving its surrogate keys."""
    inputs = Inputs(spark, data_dir)
    return _upsert_zone_releases(inputs.dim, inputs.releases)


def zone_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each zone's effective-dated capacity history, one release at a time."""
    history = dimensions.CapacityHistory(spark, scratch_folder(spark, "zones"))
    history.apply(Inputs(spark, data_dir).releases)
    return history.read()


def zone_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones added, removed or changed by each capacity release."""
    inputs = Inputs(spark, data_dir)
    return releases.diff_releases(inputs.raw_zones, inputs.releases)


def zone_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zone lineage by linking zone names across name and number changes."""
    inputs = Inputs(spark, data_dir)
    return releases.build_zone_lineage(inputs.raw_zones, inputs.releases)


def append_new_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sensor files to a loaded warehouse in two batches, rerun with no new files, and return the file ledger."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.loaded_warehouse()
    landing_dir = scratch_folder(spark, "landing")
    for _ in deliver_files(inputs.sensor_lines, landing_dir, deliveries=2):
        append_new_files(warehouse, landing_dir, inputs.lookup)
    append_new_files(warehouse, landing_dir, inputs.lookup)
    return file_ledger(warehouse.current()).read().select(*FILE_LEDGER_SCHEMA)


def backfill_missing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all facts, backfill zones that only appear in later capacity releases, and return the backfilled rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.unscreened_warehouse()
    warehouse.current().zone_files.rewrite(
        _upsert_zone_releases(warehouse.zones(), inputs.releases)
    )
    warehouse.refresh()
    return layout.backfill_missing_zones(warehouse, inputs.lookup)


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply capacity releases, a backfill and new sensor files to a published warehouse, and return per-zone totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.loaded_warehouse()
    register_views(warehouse)
    dimensions.update_published_zones(warehouse, inputs.releases)
    backfilled = layout.backfill_missing_zones(warehouse, inputs.lookup)
    append_new_files(
        warehouse, write_landing_folder(inputs.sensor_lines), inputs.lookup
    )

    agg_exprs = event_count_aggregates() | {
        "appended_events": F.count_if(F.col("load_batch") >= FIRST_APPEND_BATCH)
    }
    totals = (
        warehouse.read(FACTS)
        .groupBy("zone_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        warehouse.zones()
        .join(totals, "zone_id", "full")
        .join(
            backfilled.groupBy("zone_id").agg(F.count("*").alias("repaired_events")),
            "zone_id",
            "left",
        )
        .select(
            *ZONE_COLUMNS,
            *event_count_aggregates(),
            occupancy_pct(),
            "repaired_events",
            "appended_events",
        )
        .fillna(0, subset=[*agg_exprs, "repaired_events"])
    )


def archive_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a loaded warehouse's old facts in two runs, and return counts for the warehouse and the archive."""
    archive = Archive(Inputs(spark, data_dir).loaded_warehouse())
    for cutoff in ARCHIVE_CUTOFFS:
        archive.take_before(cutoff)
    store_all(archive.reports(), f"{archive.edition.folder}/reports_of_all_history")
    return archive.holdings()
