"""Spark session settings read by the library. Numeric settings affect partitioning, never results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.bayledger.hotKeyRows"
JDBC_URL_CONF = "spark.bayledger.jdbc.url"
SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# During a sort, rows take about ten times their Parquet size in memory.
SORTABLE_SPLIT_BYTES = 32 << 20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed before it can be treated as a hot key."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "10000"))


def jdbc_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL that predefined queries export the star schema to, or ``None`` if unset."""
    return spark.conf.get(JDBC_URL_CONF, None)


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    return _parse_byte_size(spark, spark.conf.get(SPLIT_BYTES_CONF))


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size so that each task can sort its split without spilling."""
    original_size = spark.conf.get(SPLIT_BYTES_CONF)
    exceeds_limit = _parse_byte_size(spark, original_size) > SORTABLE_SPLIT_BYTES
    if exceeds_limit:
        spark.conf.set(SPLIT_BYTES_CONF, SORTABLE_SPLIT_BYTES)
    try:
        yield
    finally:
        if exceeds_limit:
            spark.conf.set(SPLIT_BYTES_CONF, original_size)
