"""Base class for streaming jobs.

Spark's checkpoint gives a retried micro-batch the same id and the same rows. Every job writes a batch under
that id and reads only the output of earlier batches, so a stop or crash never loses or duplicates data.
"""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bayledger.concurrency import run_concurrently
from bayledger.schemas import Schema
from bayledger.settings import sortable_splits
from bayledger.sources import files
from bayledger.sources.hourly_log import HourlyLog, ChangelogTable
from bayledger.sources.scratch import temporary_tables
from bayledger.sources.tables import BatchTable


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one folder."""

    output_mode = "append"
    # Whether the tasks that read a batch also sort it before writing it to a log.
    sorts_in_place = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: Schema) -> BatchTable:
        """Return an output table in the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def log(
        self, name: str, schema: Schema, time_col: str, *sum_cols: str
    ) -> HourlyLog:
        """Return an hourly log that later batches can use for lookups."""
        return HourlyLog(
            self.spark, f"{self.folder}/{name}", schema, time_col, sum_cols
        )

    def revised(self, name: str, schema: Schema, time_col: str) -> ChangelogTable:
        """Return a changelog table whose rows can be retracted by later batches."""
        return ChangelogTable(self.spark, f"{self.folder}/{name}", schema, time_col)

    def next_batch_id(self) -> int:
        """Return the id of the first batch not yet committed to Spark's checkpoint."""
        commit_files = files.list_child_names(
            self.spark, f"{self.folder}/checkpoint/commits"
        )
        return (
            max((int(name) for name in commit_files if name.isdecimal()), default=-1)
            + 1
        )

    def write_together(
        self, batch_id: int, *outputs: tuple[BatchTable, DataFrame]
    ) -> None:
        """Write one batch to several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(table.write, batch_id, df) for table, df in outputs)
        )

    def transform(self, *sources: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        (source,) = sources
        return source

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``transform``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with a trigger interval such as ``"1 minute"``, or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*sources)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with sortable_splits(self.spark) if self.sorts_in_place else nullcontext():
            self.start(*sources).awaitTermination()

    def _store_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.store(batch, batch_id)
