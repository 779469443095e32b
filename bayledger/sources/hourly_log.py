"""Stream history, stored so that a micro-batch reads and writes only the hours it affects."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.rounding import integer_divide
from bayledger.functions.times import HOUR, floor_to, to_micros
from bayledger.schemas import Schema, conform_to_schema, to_ddl, empty_df
from bayledger.sources.tables import MIN_ROWS_PER_FILE, Table

# Epoch hour assigned to rows with a null timestamp.
_NULL_HOUR_SENTINEL = -(24 << 32)
_COMPACTED_SUFFIX = "-all"


def epoch_hour(time: str) -> Column:
    """Convert a timestamp column to whole wall-clock hours since 1970."""
    return F.coalesce(
        integer_divide(floor_to(to_micros(F.col(time)), HOUR), F.lit(HOUR)),
        F.lit(_NULL_HOUR_SENTINEL),
    )


def collect_distinct_hours(df: DataFrame, time: str) -> set[int]:
    """Collect the distinct epoch hours of a column. The result size is bounded by the time span, not the row count."""
    return {hour for (hour,) in df.select(epoch_hour(time)).distinct().collect()}


class BatchDistribution(NamedTuple):
    """A batch's row count per hour, and whether writing it by day without a shuffle gives large enough files."""

    hours: dict[int, int]
    fills_files: bool


def compute_batch_distribution(df: DataFrame, time: str) -> BatchDistribution:
    """Compute the row distribution over hours and tasks in one pass. Collects one row per hour and one per day."""
    hour = epoch_hour(time)
    keys_df = df.select(
        F.floor(hour / 24).alias("day"),
        hour.alias("hour"),
        F.spark_partition_id().alias("task"),
    )
    counts_df = keys_df.groupBy("day", "hour", "task").count()
    totals = (
        counts_df.rollup("day", "hour")
        .agg(F.sum("count"), F.count_distinct("task"))
        .collect()
    )
    rows_per_hour = {hour: count for _, hour, count, _ in totals if hour is not None}
    estimated_files = sum(
        num_tasks
        for day, hour, _, num_tasks in totals
        if day is not None and hour is None
    )
    return BatchDistribution(
        rows_per_hour,
        sum(rows_per_hour.values()) >= estimated_files * MIN_ROWS_PER_FILE,
    )


@dataclass(frozen=True)
class HourlyLog:
    """A log partitioned by the day of ``time`` and by batch, and sorted by hour for Parquet data skipping.

    Rewriting a batch with the same rows is idempotent. Rows that differ only in the ``sums`` columns are summed,
    and dropped if all sums are zero. Once a day has ``max_parts`` folders, the next batch that affects it compacts
    the whole day into one folder, and the earlier ones are no longer read.
    """

    spark: SparkSession
    path: str
    schema: Schema
    time: str
    sums: Sequence[str] = ()
    max_parts: int = 8

    def append(
        self,
        batch: int,
        df: DataFrame,
        hours: Iterable[int] = (),
        skip_shuffle: bool = False,
    ) -> None:
        """Append a batch, compacting any day covered by ``hours`` that has reached ``max_parts``.

        Rows are rebalanced by day first, unless ``skip_shuffle`` is set and no day needs compaction.
        """
        days_to_compact = [
            day
            for day in {hour // 24 for hour in hours}
            if len(self._parts(day, batch)) >= self.max_parts
        ]
        df = conform_to_schema(df, self.schema)
        if days_to_compact:
            df = self._added_up(
                df.unionByName(self._stored(days_to_compact, batch).drop("hour"))
            )
        output_df = (
            df.withColumn("hour", epoch_hour(self.time))
            .withColumn("day", F.floor(F.col("hour") / 24))
            .withColumn(
                "part",
                F.when(
                    F.col("day").isin(days_to_compact), f"{batch}{_COMPACTED_SUFFIX}"
                ).otherwise(str(batch)),
            )
        )
        output_schema = {
            **self.schema,
            "hour": "bigint",
            "day": "bigint",
            "part": "string",
        }
        balanced_df = (
            output_df
            if skip_shuffle and not days_to_compact
            else output_df.hint("rebalance", "day")
        )
        sorted_df = balanced_df.sortWithinPartitions("day", "part", "hour")
        Table(self.spark, self.path, output_schema, ["day", "part"]).replace_partitions(
            sorted_df
        )

    def read(self, before: int, hours: Iterable[int] | None = None) -> DataFrame:
        """Read the rows from batches earlier than ``before``, optionally filtered to ``hours``."""
        if hours is None:
            return self._net(self._stored(self._days(), before))
        hours = sorted(hours)
        return self._net(
            self._stored({hour // 24 for hour in hours}, before).filter(
                F.col("hour").isin(hours)
            )
        )

    def read_since(self, before: int, first_hour: int) -> DataFrame:
        """Read the rows from batches earlier than ``before``, starting at ``first_hour`` (inclusive)."""
        days = [day for day in self._days() if day >= first_hour // 24]
        return self._net(self._stored(days, before).filter(F.col("hour") >= first_hour))

    def _days(self) -> list[int]:
        return [
            int(day)
            for day in Table(
                self.spark, self.path, self.schema, ["day"]
            ).partition_values()
        ]

    def _parts(self, day: int, before: int) -> list[str]:
        """Return a day's active folders: the latest compacted one and those written after it."""
        folder, active_parts = f"{self.path}/day={day}", []
        parts = Table(self.spark, folder, self.schema, ["part"]).partition_values()
        for batch, part in sorted(
            (int(part.removesuffix(_COMPACTED_SUFFIX)), part) for part in parts
        ):
            if batch < before:
                active_parts = (
                    [part]
                    if part.endswith(_COMPACTED_SUFFIX)
                    else [*active_parts, part]
                )
        return [f"{folder}/part={part}" for part in active_parts]

    def _stored(self, days: Iterable[int], before: int) -> DataFrame:
        schema = {**self.schema, "hour": "bigint"}
        folders = [folder for day in days for folder in self._parts(day, before)]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*folders)
            if folders
            else empty_df(self.spark, schema)
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        """Aggregate ``sums`` by key, keeping zero totals so a compacted day has a folder even if its rows cancel."""
        if not self.sums:
            return df
        keys = [name for name in self.schema if name not in self.sums]
        return (
            df.filter(self._counts())
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in self.sums))
        )

    def _counts(self) -> Column:
        return reduce(
            or_, (F.col(name) != 0 for name in self.sums), F.lit(not self.sums)
        )

    def _net(self, df: DataFrame) -> DataFrame:
        return self._added_up(df).filter(self._counts()).select(*self.schema)


class ChangelogTable:
    """A changelog of results that late data may revise. A batch logs +1 per inserted row and -1 per retracted row."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, time: str
    ) -> None:
        self.schema = schema
        self.log = HourlyLog(
            spark, path, {**schema, "change": "bigint"}, time, ["change"]
        )

    def revise(
        self, batch: int, old_df: DataFrame, new_df: DataFrame, hours: Iterable[int]
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``. Rows present in both are not rewritten."""
        signed_dfs = ((old_df, -1), (new_df, 1))
        retracted_df, inserted_df = (
            conform_to_schema(df, self.schema).withColumn("change", F.lit(sign))
            for df, sign in signed_dfs
        )
        changes_df = (
            retracted_df.union(inserted_df)
            .groupBy(*self.schema)
            .agg(F.sum("change").alias("change"))
        )
        self.log.append(batch, changes_df.filter(F.col("change") != 0), hours)

    def read(self, before: int, hours: Iterable[int] | None = None) -> DataFrame:
        return self.log.read(before, hours).drop("change")

    def read_since(self, before: int, first_hour: int) -> DataFrame:
        return self.log.read_since(before, first_hour).drop("change")
