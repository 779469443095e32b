"""Fault injection helpers that crash a job between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from bayledger.sources import files


class Crash(Exception):
    """Simulated application crash."""


@contextmanager
def crash_after_write(table: str, nth: int = 1) -> Iterator[None]:
    """Raise ``Crash`` right after the ``nth`` Parquet write to a path that has ``table`` as one of its components."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def write_then_crash(writer: DataFrameWriter, path: str, **options: object) -> None:
        original_write(writer, path, **options)
        if table in path.split("/") and next(write_counter) == nth:
            raise Crash(table)

    with patch.object(DataFrameWriter, "parquet", write_then_crash):
        yield


@contextmanager
def crash_before_move(nth: int) -> Iterator[None]:
    """Raise ``Crash`` instead of performing the ``nth`` file or directory rename."""
    original_move, move_counter = files.move, count(1)

    def crash_or_move(*args: object) -> None:
        if next(move_counter) == nth:
            raise Crash(nth)
        original_move(*args)

    with patch.object(files, "move", crash_or_move):
        yield
