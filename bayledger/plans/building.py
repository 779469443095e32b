"""Read the source files, and build and write the star schema's fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.jobs import export, layout
from bayledger.plans.inputs import Inputs, write_landing_folder
from bayledger.sources import csv_reader
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.tables import store
from bayledger.sources.text_files import restore_line_numbers
from bayledger.star import facts, zones


def _store_parsed(rows: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Write parsed rows to scratch storage, keeping ``raw_line`` for malformed rows, and return the typed columns."""
    stored_df = store(
        restore_line_numbers(rows, source_lines),
        scratch_folder(rows.sparkSession, "parsed-lines"),
    )
    return stored_df.drop("src_order", "raw_line")


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor CSV files into typed events and store them with the raw text of malformed lines."""
    lines = Inputs(spark, data_dir).sensor_lines
    return _store_parsed(
        csv_reader.read_events_csv(spark, write_landing_folder(lines)), lines
    )


def read_zones_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the capacity CSV files into typed, uncleaned zones and store them with the raw text of malformed lines."""
    lines = Inputs(spark, data_dir).zone_lines
    return _store_parsed(
        csv_reader.read_zones_csv(spark, write_landing_folder(lines)), lines
    )


def build_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, after a warning about unreadable load times."""
    inputs = Inputs(spark, data_dir)
    zones.warn_of_unreadable_load_times(inputs.clean_zones)
    return inputs.dim


def build_fact_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the occupancy fact table: one row per sensor event, with its fact ID, zone key and flags."""
    inputs = Inputs(spark, data_dir)
    return facts.build_fact_occupancy(inputs.events, inputs.lookup, inputs.dim)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts that match a zone, enriched with zone name, capacity, event hour and day of week."""
    inputs = Inputs(spark, data_dir)
    return facts.enrich_events(facts.assign_fact_id(inputs.facts), inputs.zones)


def write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all facts in a layout optimised for selective reads, and summarise the stored table."""
    return layout.summarize_layout(Inputs(spark, data_dir).unscreened_warehouse())


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts to CSV sorted by fact ID, and return the rows read back from the files."""
    facts_df = build_fact_occupancy(spark, data_dir)
    return export.export_fact_occupancy(
        facts_df, scratch_folder(spark, "exports"), in_order=True
    )
