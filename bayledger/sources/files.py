"""File utilities for any file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Backup folder for replaced versions. Spark's readers skip folders whose names start with an underscore.
REPLACED_FOLDER = "_replaced"


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system, creating the target's parent if needed."""
    fs, source_path = get_filesystem_and_path(spark, source)
    target_path = get_filesystem_and_path(spark, target)[1]
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def new_backup_path(spark: SparkSession, path: str) -> str:
    """Return a unique path for staged or replaced versions of ``path``, in the sibling ``_replaced`` folder."""
    parent, name = qualify_path(spark, path).rsplit("/", 1)
    return f"{parent}/{REPLACED_FOLDER}/{name}/{uuid.uuid4().hex}"


def replace_with_backup(spark: SparkSession, new: str, path: str, old: str) -> None:
    """Move ``new`` to ``path``, first moving any existing data to ``old`` as a backup."""
    if exists(spark, path):
        move(spark, path, old)
    move(spark, new, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. After the block completes, the output is available at ``path``.

    Nothing is deleted. An existing version stays in place until the new one is complete, and is then backed up.
    """
    if not exists(spark, path):
        yield path
        return
    staging_path = new_backup_path(spark, path)
    yield f"{staging_path}/new"
    replace_with_backup(spark, f"{staging_path}/new", path, f"{staging_path}/old")
