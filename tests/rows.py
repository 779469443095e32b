"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bayledger.schemas import RAW_ZONES, SECTION_LOOKUP, SENSOR_EVENTS, Schema, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

NOON = datetime(2025, 3, 3, 12)


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def events(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one sensor event per override. Defaults are valid occupied readings of spot 1, section A, a minute apart."""
    rows = []
    for i, override in enumerate(overrides):
        timestamp = override.get("event_timestamp") or NOON + timedelta(minutes=i)
        defaults = {
            "src_order": i,
            "received_at": timestamp,
            "event_timestamp": timestamp,
            "parking_lot_section": "A",
        }
        rows.append(
            defaults | {"parking_spot_id": 1, "occupancy_status": "Occupied"} | override
        )
    return make_dataframe(spark, SENSOR_EVENTS, rows)


def raw_zones(spark: SparkSession, *names_and_capacities: tuple) -> DataFrame:
    rows = (
        {"src_order": i, "community_name_en": name, "park_spaces_count": capacity}
        for i, (name, capacity) in enumerate(names_and_capacities)
    )
    return make_dataframe(spark, RAW_ZONES, rows)


def lookup(spark: SparkSession, **zone_by_section: str) -> DataFrame:
    return make_dataframe(spark, SECTION_LOOKUP, zone_by_section.items())


def list_data_files(directory: Path) -> set[Path]:
    """List part files recursively. Spark names each file uniquely, so an unchanged set means nothing was rewritten."""
    return set(directory.rglob("part-*"))
