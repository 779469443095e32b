"""Document table conventions and helpers shared by all operators.

A document table has an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty. IDs should be
unique, but this is not required: rows are keyed by ID and a hash of the text. Rows that share only an ID get separate
results, while rows that share both get the same result. Null IDs sort last. All other columns pass through regardless
of name, unless an operator overwrites one with an output column of the same name.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayledger.sources.scratch import materialize

NULL_ID_SENTINEL = 2**63 - 1
ROW_KEY_TYPE = "struct<id: bigint, variant: int>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Return the row key: a ``ROW_KEY_TYPE`` struct that has no null fields and sorts by ``doc_id``."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    # Match the type of materialized keys exactly, so joins need no cast and later steps can reuse the partitioning.
    return F.struct(doc_id, F.hash(text_or_empty())).cast(ROW_KEY_TYPE)


def spare_name(stem: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{stem}_{uuid.uuid4().hex[:12]}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate each reference."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result as a struct, or null if there is no match. ``results`` must be
    unique on its ``row`` column, which holds a ``row_key``.
    """
    key_col = spare_name("row")
    result_col = spare_name("found")
    result_structs = results.select(
        F.col("row").alias(key_col),
        F.struct(*results.drop("row").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, row_key()).join(result_structs, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col`` value. Unlike ``dropDuplicates``, this keeps text out of aggregation buffers."""
    row_number_col = spare_name("copy")
    numbered = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered.filter(F.col(row_number_col) == 1).drop(row_number_col)


def drop_rows(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``row`` column of ``keys_to_drop``, and deduplicate the rest by row key."""
    key_col = spare_name("row")
    remaining = docs.withColumn(key_col, row_key()).join(
        keys_to_drop.select(F.col("row").alias(key_col)), key_col, "left_anti"
    )
    return deduplicate_by_key(remaining, key_col).drop(key_col)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its upstream shuffle files, which will not be read again."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)
