"""Scratch storage in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bayledger.sources import files

# Folders created by ``materialize`` in the innermost ``temporary_tables`` block.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bayledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, grouped by application for easy clean-up."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/bayledger-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new folder in shared scratch storage and read it back.

    Like ``checkpoint()``, this truncates lineage and survives executor loss. It also enables column pruning
    downstream, and gives the planner the actual size when it decides whether to broadcast.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "rows")
    df.write.parquet(folder, mode="errorifexists")
    _scoped_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside the block.

    Without this, a long-running stream would accumulate intermediate tables with every batch.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)
