"""Replay stored rows into a watched folder as a series of deliveries, to backfill or test an incremental job.

Deliveries are staged and then moved into place, so that jobs never read partially written data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from bayledger.concurrency import run_concurrently
from bayledger.operators.ranges import range_filters
from bayledger.sources import files
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.text_files import HIVE_DEFAULT_PARTITION, write_lines_as_files

# One task reads a whole Parquet row group, so a delivery in a few large files would leave most of the cluster idle.
ROWS_PER_FILE = 250_000


def deliver_files(
    lines_df: DataFrame, landing_folder: str, deliveries: int
) -> Iterator[int]:
    """Stage lines as files and move them to the landing folder in name order, yielding each delivery's index."""
    spark = lines_df.sparkSession
    staging_path = scratch_folder(spark, "undelivered")
    write_lines_as_files(lines_df, staging_path)
    files.make_folder(spark, landing_folder)
    folders = [
        name
        for name in files.list_child_names(spark, staging_path)
        if name.startswith("file_name=")
    ]
    folders.sort(
        key=lambda name: unquote(name).removesuffix(f"={HIVE_DEFAULT_PARTITION}")
    )
    for index, names in enumerate(
        batched(folders, max(ceil(len(folders) / deliveries), 1))
    ):
        for name in names:
            files.move(spark, f"{staging_path}/{name}", f"{landing_folder}/{name}")
        yield index


@dataclass(frozen=True)
class Replay:
    """A table split into numbered Parquet deliveries, and the input folder that a stream reads them from."""

    spark: SparkSession
    schema: StructType
    waiting: str
    inbox: str

    @classmethod
    def of(cls, df: DataFrame, range_key: Column, boundaries: list[int]) -> "Replay":
        """Stage a replay where delivery ``n`` holds the ``n``-th range of ``range_key``, split at ``boundaries``."""
        spark = df.sparkSession
        replay = cls(
            spark,
            df.schema,
            scratch_folder(spark, "undelivered"),
            scratch_folder(spark, "inbox"),
        )
        deliveries = enumerate(map(df.where, range_filters(range_key, boundaries)))
        run_concurrently(
            spark,
            *(
                partial(replay._prepare, index, delivery_df)
                for index, delivery_df in deliveries
            ),
        )
        files.make_folder(spark, replay.inbox)
        return replay

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def deliver(self, index: int) -> None:
        if files.exists(self.spark, f"{self.waiting}/delivery={index}"):
            files.move(
                self.spark,
                f"{self.waiting}/delivery={index}",
                f"{self.inbox}/delivery-{index}",
            )

    def _prepare(self, index: int, df: DataFrame) -> None:
        """Stage one delivery. Each is written separately, since a partitioned write would sort all rows first."""
        if not df.isEmpty():
            df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                f"{self.waiting}/delivery={index}"
            )
