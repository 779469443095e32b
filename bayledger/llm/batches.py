"""Rebatch a task's Arrow data so that memory use is bounded by bytes rather than by row count."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of every run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split non-null strings into consecutive slices, each exceeding ``max_bytes`` by at most its last value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    boundaries = find_run_boundaries((np.cumsum(sizes) - sizes) // max_bytes)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group is split. Yield each table with its group boundaries.

    The caller is responsible for bounding the group size.
    """
    pending = []
    for batch in batches:
        table = pa.concat_tables(
            [*pending, pa.Table.from_batches([batch])]
        ).combine_chunks()
        boundaries = find_run_boundaries(*(table[key].to_numpy() for key in keys))
        if len(boundaries) > 2:
            yield table[: boundaries[-2]], boundaries[:-1]
        pending = [table[boundaries[-2] :]] if len(table) else []
    for table in pending:
        yield table, np.array([0, len(table)])


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries, for tasks that read or write files record by record."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(process_partition, schema)
