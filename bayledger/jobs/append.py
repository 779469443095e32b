"""Incremental, exactly-once ingestion of new sensor files into an existing warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bayledger.functions.parsing import DEFAULT_TIME_FORMATS
from bayledger.jobs.load import (
    file_ledger,
    record_files,
    validate_events,
    resolve_zone_ids,
    write_events,
)
from bayledger.sources.csv_reader import read_events_csv
from bayledger.sources.scratch import materialize
from bayledger.sources.text_files import list_deliveries
from bayledger.sources.warehouse import WarehouseVersion, Warehouse

# Batch IDs below this value are reserved for the full load, regardless of its chunk count.
FIRST_APPEND_BATCH = 1_000_000


def next_load_batch(version: WarehouseVersion) -> int:
    """Return the ID of the first uncommitted append batch."""
    return max(
        [
            FIRST_APPEND_BATCH,
            *(
                int(batch_id) + 1
                for batch_id in file_ledger(version).partition_values()
            ),
        ]
    )


def _require_unique_names(source_files: DataFrame) -> None:
    """Reject duplicate file names. The ledger is keyed by name, so a duplicate would be treated as already loaded."""
    duplicate = source_files.groupBy("file_name").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"the landing folder holds more than one file named {duplicate.file_name!r}"
        )


def append_new_files(
    warehouse: Warehouse,
    landing_folder: str,
    lookup: DataFrame,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    files_per_batch: int = 10_000,
) -> int:
    """Load all files not yet recorded in the ledger, in name order, and return the number loaded.

    Each batch is committed by writing its ledger rows last. If a run fails before that, the next run reuses the
    batch ID and overwrites the partial output.
    """
    source_files = list_deliveries(warehouse.spark, landing_folder)
    _require_unique_names(source_files)
    version = warehouse.current()
    ledger, loaded_count = file_ledger(version), 0
    while True:
        new_files = source_files.join(ledger.read(), "file_name", "left_anti")
        batch_files = materialize(new_files.orderBy("file_name").limit(files_per_batch))
        paths = [row.path for row in batch_files.select("path").collect()]
        if paths:
            batch_id = next_load_batch(version)
            events = materialize(read_events_csv(warehouse.spark, paths, time_formats))
            write_events(
                version,
                validate_events(events),
                resolve_zone_ids(lookup, version.zone_files.read()),
                batch_id,
            )
            record_files(version, batch_files, batch_id)
            warehouse.refresh()
        loaded_count += len(paths)
        if len(paths) < files_per_batch:
            return loaded_count
