"""Schemas of the landing and stored tables, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

EVENT_VALUES = {
    "event_timestamp": "timestamp_ntz",
    "parking_lot_section": "string",
    "parking_spot_id": "bigint",
    "occupancy_status": "string",
    "vehicle_type": "string",
    "payment_amount": "double",
    "parking_duration": "int",
    "weather_temperature": "double",
    "nearby_traffic_level": "string",
}
SENSOR_EVENTS = {"src_order": "bigint", "received_at": "timestamp_ntz"} | EVENT_VALUES

ZONE_VALUES = {
    "community_name_ar": "string",
    "community_name_en": "string",
    "community_num": "bigint",
    "parking_area": "string",
    "park_spaces_count": "int",
    "load_timestamp": "string",
}
RAW_ZONES = {"src_order": "bigint"} | ZONE_VALUES
ZONE_RELEASES = {"src_order": "bigint", "release_date": "date"} | ZONE_VALUES

SECTION_LOOKUP = {"parking_lot_section": "string", "zone_name": "string"}
CSV_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
SELECTIONS = {
    "selection_id": "bigint",
    "zone_names": "array<string>",
    "status_filter": "string",
}

DIM_ZONES = {
    "zone_id": "int",
    "zone_name": "string",
    "community_num": "bigint",
    "parking_area": "string",
    "total_capacity": "int",
    "load_timestamp": "timestamp_ntz",
}

FACT_VALUES = {
    "event_timestamp": "timestamp_ntz",
    "zone_id": "int",
    "spot_id": "bigint",
    "occupancy_status": "string",
    "is_occupied": "smallint",
    "peak_hour_flag": "smallint",
    "vehicle_type": "string",
    "payment_amount": "double",
    "parking_duration_mins": "int",
    "weather_temp": "double",
    "traffic_level": "string",
}
FACT_OCCUPANCY = {"id": "bigint"} | FACT_VALUES


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types. A missing column is an error."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def with_optional_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any ``schema`` columns missing from ``df``, filled with nulls."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: F.lit(None).cast(schema[name])
            for name in schema
            if name not in existing_cols
        }
    )


def single_row_df(spark: SparkSession, schema: Schema, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values; columns without a value are null."""
    columns = (
        F.lit(values.get(name)).cast(sql_type).alias(name)
        for name, sql_type in schema.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return single_row_df(spark, schema).limit(0)
