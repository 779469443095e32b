"""Pass small driver-side tables and arrays to Spark as a single literal, avoiding Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(rows: Iterable[Sequence[int]], *field_names: str) -> Column:
    """Build a constant array of structs with the given ``bigint`` fields."""
    fields_ddl = ", ".join(f"{name}: bigint" for name in field_names)
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    return F.from_json(F.lit(rows_json), f"array<struct<{fields_ddl}>>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[int]], *column_names: str
) -> DataFrame:
    """Build a DataFrame of ``bigint`` columns with a broadcast hint. The caller must bound the row count."""
    return F.broadcast(
        spark.range(0, 1, 1, 1).select(F.inline(literal_array(rows, *column_names)))
    )
