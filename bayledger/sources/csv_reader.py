"""Parse CSV deliveries into typed rows, resolving columns from each file's own header.

Spark's CSV source applies one column order to all files and has no line numbers, so the files are read as
text and split with column expressions. Multiline records are not supported.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.parsing import (
    DEFAULT_TIME_FORMATS,
    parse_as,
    match_time_format,
)
from bayledger.schemas import EVENT_VALUES, SECTION_LOOKUP, ZONE_VALUES, Schema
from bayledger.sources.text_files import (
    had_line_break,
    number_lines,
    read_lines,
    restore_line_breaks,
)

log = logging.getLogger(__name__)

# Field values treated as null, whether quoted or not.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

# Lineage columns linking a parsed row to its source line. ``raw_line`` is set only for rows with a problem.
LINE_LINEAGE_SCHEMA = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}

# Matches a field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long quoted fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Matches a full line in which every field that starts with a quote also ends with its closing quote.
_VALID_QUOTING_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),)*+\z'


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read from a CSV file, any header name overrides, and the accepted timestamp formats."""

    columns: Schema
    header_names: Mapping[str, str] = field(default_factory=dict)
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS


EVENT_LAYOUT = CsvLayout(
    EVENT_VALUES,
    # Column names used by the sensor feed.
    header_names={
        "event_timestamp": "Timestamp",
        "parking_lot_section": "Parking_Lot_Section",
        "parking_spot_id": "Parking_Spot_ID",
        "occupancy_status": "Occupancy_Status",
        "vehicle_type": "Vehicle_Type",
        "payment_amount": "Payment_Amount",
        "parking_duration": "Parking_Duration",
        "weather_temperature": "Weather_Temperature",
        "nearby_traffic_level": "Nearby_Traffic_Level",
    },
)
ZONE_LAYOUT = CsvLayout(ZONE_VALUES)


def _strip_bom(line: Column) -> Column:
    return F.ltrim(line, F.lit("\N{ZERO WIDTH NO-BREAK SPACE}"))


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.like('"%"'), unquoted).otherwise(text)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _has_malformed_quotes(line: Column) -> Column:
    return line.contains('"') & ~F.concat(line, F.lit(",")).rlike(
        _VALID_QUOTING_PATTERN
    )


def _parse_header(layout: CsvLayout, first_line: Column) -> Column:
    """Return a struct of the header's ``text``, ``width`` and the ``index`` of each declared column (-1 if absent)."""
    text = _strip_bom(first_line)
    names = F.transform(_split_fields(text), _unquote)
    indexes = (
        (F.array_position(names, layout.header_names.get(column, column)) - 1)
        .cast("int")
        .alias(column)
        for column in layout.columns
    )
    return F.struct(
        text.alias("text"),
        F.size(names).alias("width"),
        F.struct(*indexes).alias("index"),
    )


def _parse_columns(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Number the lines, and add ``is_record``, ``too_wide`` and each declared column's value and ``<column>_text``."""
    line, header = F.col("line_text"), F.col("header")

    def get_text_or_null(column: str) -> Column:
        return F.when(
            ~F.col("too_wide") & ~F.col(column).isin(*MISSING_VALUES), F.col(column)
        )

    return (
        number_lines(lines_df, partial(_parse_header, layout))
        .withColumn("is_record", (line != "") & (_strip_bom(line) != header["text"]))
        .withColumn("fields", _split_fields(line))
        .withColumn("too_wide", F.size("fields") > header["width"])
        .withColumns(
            {
                column: _unquote(F.get("fields", header["index"][column]))
                for column in layout.columns
            }
        )
        .withColumns(
            {f"{column}_text": get_text_or_null(column) for column in layout.columns}
        )
        .withColumns(
            {
                column: parse_as(F.col(f"{column}_text"), sql_type, layout.time_formats)
                for column, sql_type in layout.columns.items()
            }
        )
    )


def _cast_failure_conditions(layout: CsvLayout) -> dict[str, Column]:
    return {
        column: F.col(f"{column}_text").isNotNull() & F.col(column).isNull()
        for column, sql_type in layout.columns.items()
        if sql_type != "string"
    }


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the output of ``read_lines`` into typed rows, skipping empty lines and headers.

    ``problem`` is ``too_wide`` if a line has more fields than its header; its values are unreliable and are all
    set to null. It is ``bad_value`` if a failed cast left a value null, or if the line has an unclosed quote or an
    embedded line break. If the layout has multiple time formats, ``time_format`` is the index of the one that
    parsed the event timestamp.
    """
    line = F.col("line_text")
    bad_value = reduce(
        or_,
        _cast_failure_conditions(layout).values(),
        _has_malformed_quotes(line) | had_line_break(line),
    )
    problem = F.when(F.col("too_wide"), "too_wide").when(bad_value, "bad_value")
    audit_columns = {
        "raw_line": F.when(F.col("problem").isNotNull(), restore_line_breaks(line))
    }
    if len(layout.time_formats) > 1:
        audit_columns["time_format"] = match_time_format(
            F.col("event_timestamp_text"), layout.time_formats
        )
    return (
        _parse_columns(lines_df, layout)
        .filter("is_record")
        .withColumn("problem", problem)
        .withColumns(audit_columns)
        .select(
            "file_name",
            "line_no",
            *layout.columns,
            "problem",
            "src_order",
            *audit_columns,
        )
    )


def type_violations(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count missing values and cast failures per file and non-string column, with a sample failing value."""
    is_checked = F.col("is_record") & ~F.col("too_wide")
    column_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(is_checked).alias("rows_checked"),
            F.count_if(is_checked & F.col(f"{column}_text").isNull()).alias("missing"),
            F.count_if(is_checked & cast_failed).alias("unconvertible"),
            F.min(F.when(is_checked & cast_failed, F.col(f"{column}_text"))).alias(
                "example"
            ),
        )
        for column, cast_failed in _cast_failure_conditions(layout).items()
    )
    file_stats_df = (
        _parse_columns(lines_df, layout)
        .groupBy("file_name")
        .agg(F.array(*column_stats).alias("findings"))
    )
    return file_stats_df.select("file_name", F.inline("findings"))


def read_events_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Read sensor events from CSV files, parsing each timestamp with the first matching format."""
    return parse_lines(
        read_lines(spark, paths), replace(EVENT_LAYOUT, time_formats=time_formats)
    )


def read_zones_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw zones from CSV capacity lists."""
    return parse_lines(read_lines(spark, paths), ZONE_LAYOUT)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained section lookup from a CSV file, dropping incomplete entries with a warning."""
    lookup_df = spark.read.csv(path, header=True, escape='"').select(*SECTION_LOOKUP)
    incomplete_df = lookup_df.filter(
        reduce(or_, (F.col(column).isNull() for column in SECTION_LOOKUP))
    )
    count, example = incomplete_df.agg(
        F.count("*"), F.min(F.coalesce(*SECTION_LOOKUP))
    ).first()
    if count:
        log.warning(
            "%d lookup entries lack a section or a target and are left out, for example %r",
            count,
            example,
        )
    return lookup_df.dropna()
