"""File-based streaming sources. Any other source with the same schema, such as Kafka, can be used instead."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.schemas import SENSOR_EVENTS, to_ddl
from bayledger.sources.text_files import with_file_metadata

# Approximate input size per micro-batch when processing a backlog, oldest files first.
BATCH_BYTES = 64 << 30


def watch_event_folder(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream sensor events from the Parquet files in a folder and its subfolders."""
    reader = spark.readStream.schema(to_ddl(SENSOR_EVENTS)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def watch_csv_folder(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from the files in a folder. Each batch contains whole files, including their headers.

    Multi-part deliveries must not be split across batches, so pass ``batch_bytes=None`` to read all files at once.
    """
    reader = spark.readStream.options(
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    )
    return with_file_metadata(reader.text(folder, recursiveFileLookup=True))
