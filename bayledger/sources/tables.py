"""Parquet tables and idempotent write strategies.

Writes never delete data. Replaced data is backed up in the ``_replaced`` folder next to the table.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.operators.ranking import first_per_key
from bayledger.schemas import Schema, conform_to_schema, to_ddl, empty_df
from bayledger.sources import files

# Completed writes are detected by their ``_SUCCESS`` marker, so enable it even if the cluster has disabled it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# Below this average row count per file, a shuffle before the write is worthwhile to avoid small files.
MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema. Reads return an empty DataFrame until the first write."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        self.finish_rewrite()
        if not self.exists():
            return empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .select(*self.schema)
        )

    def partition_values(self) -> list[str]:
        """List the values of the first partition column, as they appear in the folder names."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_child_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partition(self, value: int) -> "Table":
        """Return the partition for an integer value of the first partition column as a separate table."""
        column, *subpartition_columns = self.partition_by
        remaining_schema = {
            name: sql_type for name, sql_type in self.schema.items() if name != column
        }
        return Table(
            self.spark,
            f"{self.path}/{column}={value}",
            remaining_schema,
            subpartition_columns,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self.finish_rewrite()
        with files.replacing(self.spark, self.path) as folder:
            self._write(rows, folder)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Add or overwrite the partitions present in ``rows``. Each becomes visible only once fully written."""
        self._swap_in(self._draft(rows))

    def rewrite(
        self, rows: DataFrame, partitions_to_clear: Iterable[Sequence[object]] = ()
    ) -> None:
        """Overwrite the partitions in ``rows`` or ``partitions_to_clear``, or the whole table if it is unpartitioned.

        The rows may be derived from this table. They are staged and then committed with a single rename. A failure
        before the commit leaves the table unchanged; after it, the next reader completes the swap.
        """
        self.finish_rewrite()
        staging_path = self._draft(rows)
        for values in partitions_to_clear:
            partition = "/".join(
                f"{column}={value}"
                for column, value in zip(self.partition_by, values, strict=True)
            )
            files.make_folder(self.spark, f"{staging_path}/new/{partition}")
        files.move(self.spark, staging_path, f"{self.path}.due")
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending committed rewrite by moving its partitions into place."""
        pending_path = f"{self.path}.due"
        if files.exists(self.spark, pending_path):
            self._swap_in(pending_path)
            files.move(
                self.spark, pending_path, files.new_backup_path(self.spark, self.path)
            )

    def append(self, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.parquet(
            self.path, mode="append", partitionBy=list(self.partition_by)
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        conform_to_schema(rows, self.schema).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(folder, partitionBy=list(self.partition_by))

    def _draft(self, rows: DataFrame) -> str:
        """Write the rows to ``new`` in a staging folder and return that folder. Replaced data later goes in ``old``."""
        staging_path = files.new_backup_path(self.spark, self.path)
        self._write(rows, f"{staging_path}/new")
        return staging_path

    def _swap_in(self, staging_path: str) -> None:
        staged_partitions = (
            [""] if files.exists(self.spark, f"{staging_path}/new") else []
        )
        for column in self.partition_by:
            staged_partitions = [
                f"{parent}/{name}"
                for parent in staged_partitions
                for name in files.list_child_names(
                    self.spark, f"{staging_path}/new{parent}"
                )
                if name.startswith(f"{column}=")
            ]
        for partition in staged_partitions:
            files.replace_with_backup(
                self.spark,
                f"{staging_path}/new{partition}",
                self.path + partition,
                f"{staging_path}/old{partition}",
            )


@dataclass(frozen=True)
class BatchTable:
    """A table written in numbered batches, one ``batch=N`` folder each.

    A batch is visible once its write completes, and writing it again overwrites it. A step that reads
    earlier batches and then writes its own can therefore be retried after any failure.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()

    def write(self, batch: int, rows: DataFrame) -> None:
        Table(self.spark, self._folder(batch), self.schema, self.partition_by).replace(
            rows
        )

    def write_next(self, rows: DataFrame) -> None:
        """Write the batch that follows the last completed one."""
        self.write(max(self.batches(), default=-1) + 1, rows)

    def batches(self, before: int | None = None) -> list[int]:
        """List completed batch IDs in ascending order. Writes are sequential, so only the last can be incomplete."""
        names = files.list_child_names(self.spark, self.path)
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        batch_ids = [batch for batch in batch_ids if before is None or batch < before]
        if batch_ids and not files.exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the ``batch`` ID as the last column."""
        schema = {**self.schema, "batch": "bigint"}
        if not batch_ids:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*schema)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all completed batches of an append-only table."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch of a table of full snapshots. The common streaming case avoids a folder listing."""
        has_previous = before and files.exists(
            self.spark, f"{self._folder(before - 1)}/_SUCCESS"
        )
        return self.read_batches(
            [before - 1] if has_previous else self.batches(before)[-1:]
        ).drop("batch")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


@dataclass(frozen=True)
class KeyedTable:
    """A table upserted in batches 0, 1, 2, ...: each holds changed rows, and reads return the latest row per key.

    Every ``compact_every``-th batch is a full snapshot, so a read never scans more than that many batches. This
    suits key sets that do not grow over time, such as parking spots. Use ``HourlyLog`` for historical data.
    """

    log: BatchTable
    keys: Sequence[str]
    compact_every: int = 32

    def upsert(self, batch: int, rows: DataFrame) -> None:
        if batch > 0 and batch % self.compact_every == 0:
            changes_df = conform_to_schema(rows, self.log.schema).withColumn(
                "batch", F.lit(batch)
            )
            rows = self._newest(
                self.log.read_batches(self._live_batches(batch)).unionByName(changes_df)
            )
        self.log.write(batch, rows)

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self._live_batches(before)
        versions_df = self.log.read_batches(batch_ids)
        return (self._newest(versions_df) if len(batch_ids) > 1 else versions_df).drop(
            "batch"
        )

    def _live_batches(self, before: int | None) -> list[int]:
        batch_ids = self.log.batches(before)
        last_compaction = (
            max(batch_ids, default=0) // self.compact_every * self.compact_every
        )
        return [batch for batch in batch_ids if batch >= last_compaction]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, [F.desc("batch")])


def date_partition_filter(rows: DataFrame) -> Column:
    """Build a filter matching the ``event_date`` values in ``rows``, including null.

    The distinct dates are collected to enable static partition pruning. Their count is bounded by the date range.
    """
    day = F.unix_date("event_date")
    days = {epoch_day for (epoch_day,) in rows.select(day).distinct().collect()}
    date_filter = day.isin(sorted(days - {None}))
    return date_filter | day.isNull() if None in days else date_filter


def can_write_without_shuffle(rows: DataFrame, partition_key: Column) -> bool:
    """Return whether a write partitioned by ``partition_key`` gives large enough files without a shuffle."""
    rows_per_file_df = rows.groupBy(F.spark_partition_id(), partition_key).count()
    return (rows_per_file_df.agg(F.avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with a DataFrame of any schema, and read it back."""
    with files.replacing(rows.sparkSession, path) as folder:
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_all(results: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``store`` on several DataFrames concurrently, writing each to ``<folder>/<name>``."""
    spark = next(iter(results.values())).sparkSession
    writes = (
        partial(store, rows, f"{folder}/{name}") for name, rows in results.items()
    )
    return dict(zip(results, run_concurrently(spark, *writes)))
