"""CLI command handlers. Each returns DataFrames keyed by name, and its docstring is used as the help text."""

import json
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bayledger.functions.parsing import DEFAULT_TIME_FORMATS
from bayledger.jobs import dimensions, export, gated, layout, load
from bayledger.jobs.append import append_new_files
from bayledger.jobs.archive import Archive
from bayledger.jobs.corrections import DailySummary
from bayledger.jobs.resumable import run_resumable_load
from bayledger.jobs.review import run_load_with_review
from bayledger.jobs.views import REPORT_VIEWS, register_views
from bayledger.plans.catalog import QUERIES
from bayledger.reports.catalog import REPORTS
from bayledger.reports.dashboard import build_dashboard_tables
from bayledger.schemas import SENSOR_EVENTS, ZONE_RELEASES
from bayledger.sources.csv_reader import read_lookup_csv
from bayledger.sources.jdbc import Database
from bayledger.sources.landed import LandedTables, read_parquet
from bayledger.sources.warehouse import Warehouse
from bayledger.streaming.catalog import STREAMS

Command = Callable[[SparkSession, Namespace], Mapping[str, DataFrame]]


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    register_views(warehouse)
    return warehouse


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    return Database(spark, args.url, properties)


def _open_star_schema(spark: SparkSession, args: Namespace) -> Warehouse | Database:
    return _open_database(spark, args) if args.url else _open_warehouse(spark, args)


def _get_time_formats(args: Namespace) -> Sequence[str]:
    return args.time_pattern or DEFAULT_TIME_FORMATS


def _read_load_summary(warehouse: Warehouse) -> dict[str, DataFrame]:
    version = warehouse.current()
    return {
        "verdict": load.quality_results(version).read(),
        "row_counts": load.load_audit(version).read(),
        "zone_occupancy": warehouse.read("vw_zone_occupancy"),
    }


def run_load(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Rebuild the warehouse from sensor and capacity CSV files."""
    warehouse = _open_warehouse(spark, args)
    lookup = read_lookup_csv(spark, args.lookup)
    load.load_csv_folders(
        warehouse, args.events, args.zones, lookup, args.strict, _get_time_formats(args)
    )
    return _read_load_summary(warehouse)


def run_load_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Rebuild the warehouse from landed Parquet tables."""
    warehouse = _open_warehouse(spark, args)
    landed = LandedTables(spark, args.data)
    sources = landed.events, landed.raw_zones, landed.lookup
    if args.gated:
        gated.run_gated_load(warehouse, *sources)
        return {"deliveries": gated.build_delivery_report(warehouse.current())}
    if args.reviewed:
        run_load_with_review(warehouse, *sources)
    elif args.load_id:
        run_resumable_load(warehouse, *sources, args.load_id, args.chunks)
    else:
        load.full_refresh(warehouse, *sources, args.strict)
    return _read_load_summary(warehouse)


def run_append(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Incrementally load new sensor CSV files from a folder."""
    warehouse = _open_warehouse(spark, args)
    append_new_files(
        warehouse,
        args.events,
        read_lookup_csv(spark, args.lookup),
        _get_time_formats(args),
    )
    return {"file_ledger": load.file_ledger(warehouse.current()).read()}


def run_releases(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Apply new capacity releases to the zone dimension and the capacity history."""
    warehouse = _open_warehouse(spark, args)
    releases = read_parquet(spark, args.lists, ZONE_RELEASES)
    dimensions.update_published_zones(warehouse, releases)
    # Each full load regenerates the zone surrogate keys. The history is keyed by name, so it persists across loads.
    history = dimensions.CapacityHistory(spark, warehouse.root)
    history.apply(releases)
    return {"zones": warehouse.zones(), "capacity_history": history.read()}


def run_archive(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Archive old facts and compute the three main reports over the full history."""
    archive = Archive(_open_warehouse(spark, args))
    archive.take_before(args.before)
    return archive.reports()


def run_arrange(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Cluster the fact files to improve data skipping for filters on zone, peak flag and status."""
    warehouse = _open_warehouse(spark, args)
    layout.cluster_facts(warehouse)
    return {"layout": layout.summarize_layout(warehouse)}


def run_backfill(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Backfill missing zones in the fact table from a corrected lookup or a newer capacity release."""
    return {
        "repaired": layout.backfill_missing_zones(
            _open_warehouse(spark, args), read_lookup_csv(spark, args.lookup)
        )
    }


def run_correct(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Merge resent readings into the stored readings and their daily summary."""
    summary = DailySummary(spark, args.folder)
    if args.start_from:
        summary.load(read_parquet(spark, args.start_from, SENSOR_EVENTS))
    summary.refresh(read_parquet(spark, args.resends, SENSOR_EVENTS))
    return {"daily_summary": summary.report()}


def run_stream(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Start or resume a streaming job, running until it has caught up or on a trigger interval."""
    stream = STREAMS[args.name]
    job_args = []
    if stream.needs_zones:
        job_args += [
            read_lookup_csv(spark, args.lookup),
            _open_warehouse(spark, args).zones(),
        ]
    if stream.parses_times:
        job_args += [_get_time_formats(args)]
    job = stream.job(spark, args.folder, *job_args)
    sources = (stream.watch(spark, inbox, args.batch_bytes) for inbox in args.inbox)
    job.start(*sources, every=args.every).awaitTermination()
    return {args.name: job.result()}


def run_export(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Export the fact and dimension tables and the zone and hourly reports as CSV."""
    return {"manifest": export.export_all(_open_star_schema(spark, args), args.to)}


def run_copy(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Overwrite the star schema in a relational database and reconcile the result."""
    database = _open_database(spark, args)
    export.copy_to_database(_open_warehouse(spark, args), database)
    return {"reconciliation": export.reconcile(database.facts(), database.zones())}


def run_dashboard(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Compute the dashboard tables for the given filters."""
    star = _open_star_schema(spark, args)
    return build_dashboard_tables(star.facts(), star.zones(), args.zone, args.status)


def run_facts(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """List facts filtered by zone, status, time and peak flag, using data skipping to limit the scan."""
    filters = args.zone, args.status, args.since, args.until, args.peak
    return {"facts": layout.filter_facts(_open_warehouse(spark, args), *filters)}


def run_report(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Compute reports from the stored facts and zones. Over JDBC, use the database's views where available."""
    star = _open_star_schema(spark, args)

    def build_report(name: str) -> DataFrame:
        if args.url and name in REPORT_VIEWS:
            return star.query(f"SELECT * FROM {REPORT_VIEWS[name]}")
        return REPORTS[name](star.facts(), star.zones())

    return {name: build_report(name) for name in args.names}


def run_sql(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Run Spark SQL over the warehouse's tables and views, or query a relational database."""
    if args.url:
        return {"result": _open_database(spark, args).query(args.statement)}
    spark.catalog.setCurrentDatabase(_open_warehouse(spark, args).database)
    return {"result": spark.sql(args.statement)}


def run_query(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    """Run a predefined query over a folder of landed Parquet tables."""
    return {args.name: QUERIES[args.name](spark, args.data)}
