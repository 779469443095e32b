"""Queries that run an end-to-end load and read back its output."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.functions.parsing import ISO_T_TIME, ISO_TIME
from bayledger.functions.times import event_date
from bayledger.jobs import export, gated, load, review
from bayledger.jobs.resumable import run_resumable_load
from bayledger.jobs.views import register_views
from bayledger.plans.inputs import Inputs, write_landing_folder
from bayledger.reports.occupancy import peak_comparison, zone_occupancy
from bayledger.schemas import conform_to_schema, with_optional_columns
from bayledger.sources.csv_reader import read_events_csv
from bayledger.sources.jdbc import Database, in_process_database
from bayledger.sources.scratch import materialize, scratch_folder
from bayledger.sources.text_files import restore_line_numbers
from bayledger.sources.warehouse import Warehouse
from bayledger.star.constraints import (
    FACT_CONSTRAINTS,
    ZONE_CONSTRAINTS,
    TableConstraints,
)
from bayledger.star.facts import build_fact_occupancy

log = logging.getLogger(__name__)

# The day-first format is tried before month-first, so 3/4/2025 is parsed as 3 April.
MIXED_TIME_FORMATS = (ISO_TIME, ISO_T_TIME, "d/M/yyyy H:mm", "M/d/yyyy H:mm")

# An example custom report, in SQL compatible with both Derby and PostgreSQL.
DAILY_OCCUPANCY_SQL = """
    SELECT first_event, total_events, occupied_events,
           (2000 * occupied_events + total_events) / (2 * total_events) / 1e1 AS avg_occupancy_pct
    FROM (SELECT MIN(event_timestamp) AS first_event, CAST(COUNT(*) AS BIGINT) AS total_events,
                 CAST(SUM(CAST(is_occupied AS BIGINT)) AS BIGINT) AS occupied_events
          FROM fact_occupancy WHERE zone_id IS NOT NULL GROUP BY CAST(event_timestamp AS DATE)) totals"""

_VIEW_LABEL_COLUMNS = {
    "vw_zone_occupancy": "zone_name",
    "vw_hourly_occupancy": "hour_of_day",
    "vw_peak_comparison": "period",
}
_REPORT_SCHEMA = {
    "report": "string",
    "label": "string",
    "total_capacity": "int",
    "total_events": "bigint",
    "occupied_events": "bigint",
    "avg_occupancy_pct": "double",
}


def etl_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from sensor and capacity CSV files, and return the zone occupancy report."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    events_folder = write_landing_folder(data.sensor_lines)
    zones_folder = write_landing_folder(data.zone_lines)
    load.load_csv_folders(warehouse, events_folder, zones_folder, data.lookup)
    return zone_occupancy(warehouse.facts(), warehouse.zones())


def etl_mixed_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sensor files with four timestamp formats, and return each stored fact with its source line and format."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    events_df = read_events_csv(
        spark, write_landing_folder(data.sensor_lines), MIXED_TIME_FORMATS
    )
    events_df = materialize(restore_line_numbers(events_df, data.sensor_lines))
    load.load_parsed_files(warehouse, events_df, data.raw_zones, data.lookup)
    fact_cols = "event_timestamp", "zone_id", "spot_id", "is_occupied", "peak_hour_flag"
    return (
        warehouse.current()
        .fact_files.read()
        .select("file_name", "line_no", "time_format", *fact_cols)
    )


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the landed tables, and return the zone occupancy report."""
    warehouse = Inputs(spark, data_dir).loaded_warehouse()
    return zone_occupancy(warehouse.facts(), warehouse.zones())


def etl_reviewed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load with previews and lookup validation, and return the peak report with the quality check results."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    quality_result = review.run_load_with_review(
        warehouse, data.events, data.raw_zones, data.lookup
    )
    quality_cols = {
        name: F.lit(quality_result[name]).cast(sql_type)
        for name, sql_type in load.QUALITY_RESULT_SCHEMA.items()
    }
    return peak_comparison(warehouse.facts()).withColumns(quality_cols)


def etl_refuse_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a full reload of a populated warehouse without quarantine, and report the outcome per table."""
    data = Inputs(spark, data_dir)
    warehouse = data.loaded_warehouse()
    dim_df = materialize(data.dim)
    facts_df = materialize(build_fact_occupancy(data.events, data.lookup, dim_df))
    try:
        load.reload_or_fail(warehouse, dim_df, facts_df)
        rejected = False
    except load.LoadRejectedError as error:
        log.warning("%s", error)
        rejected = True

    def summarize_load(
        incoming_df: DataFrame, constraints: TableConstraints
    ) -> DataFrame:
        stored_count = warehouse.read(constraints.name).agg(F.count("*")).scalar()
        counts_df = incoming_df.agg(
            F.count("*").alias("rows_offered"),
            F.count_if(constraints.violated()).alias("rows_violating"),
        )
        table_name = F.lit(constraints.name).alias("table_name")
        return counts_df.select(
            table_name,
            "*",
            F.lit(rejected).alias("refused"),
            stored_count.alias("rows_stored"),
        )

    return summarize_load(dim_df, ZONE_CONSTRAINTS).unionByName(
        summarize_load(facts_df, FACT_CONSTRAINTS)
    )


def etl_gated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the deliveries that pass every check, and report check results and rows loaded per delivery."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    gated.run_gated_load(warehouse, data.events, data.raw_zones, data.lookup)
    return gated.build_delivery_report(warehouse.current())


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after its first chunk, resume it, and summarise the loaded facts by date."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    for max_chunks in (1, None, None):
        run_resumable_load(
            warehouse,
            data.events,
            data.raw_zones,
            data.lookup,
            "first",
            chunks=2,
            max_chunks=max_chunks,
        )
    return (
        warehouse.facts()
        .groupBy(event_date())
        .agg(
            F.count("*").alias("total_events"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("is_occupied").alias("occupied_events"),
            F.count_if(F.col("zone_id").isNull()).alias("null_zones"),
        )
    )


def _read_labelled_views(read_view: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    return {
        view: read_view(view).withColumnRenamed(label_col, "label")
        for view, label_col in _VIEW_LABEL_COLUMNS.items()
    }


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named reports into one DataFrame, filling missing columns with nulls."""
    report_dfs = (df.withColumn("report", F.lit(name)) for name, df in reports.items())
    return reduce(
        DataFrame.union,
        (
            conform_to_schema(with_optional_columns(df, _REPORT_SCHEMA), _REPORT_SCHEMA)
            for df in report_dfs
        ),
    )


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the report views over empty tables, load the tables, and return the rows of all three views."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.reset()
    register_views(warehouse)
    load.full_refresh(warehouse, data.events, data.raw_zones, data.lookup)
    return _union_reports(_read_labelled_views(warehouse.read)).withColumnRenamed(
        "report", "view_name"
    )


def _export_and_query_database(
    data: Inputs, database: Database | None, run_query: Callable[[Database], DataFrame]
) -> DataFrame:
    """Copy a loaded warehouse to a relational database, and return the result of ``run_query`` against it.

    If ``database`` is None, connect using the ``spark.bayledger.jdbc.url`` session setting. If that is also
    unset, a local session falls back to a temporary in-process database.
    """
    if database is None and (url := settings.jdbc_url(data.spark)):
        database = Database(data.spark, url)
    if database is None:
        with in_process_database(data.spark) as temp_db:
            export.copy_to_database(data.loaded_warehouse(), temp_db, indexed=False)
            return materialize(run_query(temp_db))
    export.copy_to_database(data.loaded_warehouse(), database)
    return run_query(database)


def load_star_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy a loaded warehouse to a relational database, then read it back and reconcile the facts by zone."""
    data = Inputs(spark, data_dir)
    return _export_and_query_database(
        data, database, lambda db: export.reconcile(db.facts(), db.zones())
    )


def query_database_reports(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Query the three views and a daily report in a relational copy of the warehouse.

    The queries are pushed down to the database, so no fact rows are read back into Spark.
    """

    def query_reports(db: Database) -> DataFrame:
        daily_df = db.query(DAILY_OCCUPANCY_SQL).withColumn(
            "label", F.col("first_event").cast("date")
        )
        return _union_reports(
            _read_labelled_views(lambda view: db.query(f"SELECT * FROM {view}"))
            | {"daily_occupancy": daily_df}
        )

    return _export_and_query_database(Inputs(spark, data_dir), database, query_reports)


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a loaded warehouse's tables and reports as CSV, and return the manifest."""
    return export.export_all(
        Inputs(spark, data_dir).loaded_warehouse(), scratch_folder(spark, "exports")
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage of a full load."""
    data = Inputs(spark, data_dir)
    return review.dry_run_counts(data.events, data.raw_zones, data.lookup)


def preview_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first rows of both sources, the zone dimension and the fact table, and return a label for each row."""
    data = Inputs(spark, data_dir)
    previews = review.build_source_previews(data.events, data.raw_zones, data.lookup)
    stored_previews = review.write_previews(previews, scratch_folder(spark, "previews"))
    label_cols = {
        "raw_events": "parking_lot_section",
        "raw_zones": "community_name_en",
        "dim_zones": "zone_name",
        "fact_occupancy": "zone_name",
    }
    preview_dfs = (
        stored_previews[source].select(
            F.lit(source).alias("source"),
            "position",
            "src_order",
            F.col(label_col).alias("label"),
        )
        for source, label_col in label_cols.items()
    )
    return reduce(DataFrame.unionByName, preview_dfs)
