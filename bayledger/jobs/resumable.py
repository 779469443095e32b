"""Resumable full load that checkpoints after each step, so that a restart skips completed work.

Facts are written in chunks, which are ranges of ``src_order``. The boundaries are fixed in the first step, and
a chunk's ids continue from the previous chunks, so the output is the same wherever the load is interrupted.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.jobs import load
from bayledger.operators.ranges import compute_range_boundaries, range_filters
from bayledger.schemas import single_row_df
from bayledger.sources.tables import BatchTable
from bayledger.sources.warehouse import WarehouseVersion, Warehouse

log = logging.getLogger(__name__)

DEFAULT_CHUNKS = 16
PROGRESS_SCHEMA = {
    "edition": "int",
    "cuts": "array<bigint>",
    "chunks_done": "int",
    "complete": "boolean",
}


def load_progress(warehouse: Warehouse, load_id: str) -> BatchTable:
    """Return a load's checkpoint table. It has one batch per completed step; the latest holds the current state."""
    return BatchTable(
        warehouse.spark, f"{warehouse.root}/load_progress/{load_id}", PROGRESS_SCHEMA
    )


def _record_progress(
    progress: BatchTable,
    draft: WarehouseVersion,
    boundaries: list[int],
    chunks_done: int,
    complete: bool = False,
) -> None:
    state = {
        "edition": draft.number,
        "cuts": boundaries,
        "chunks_done": chunks_done,
        "complete": complete,
    }
    progress.write_next(single_row_df(progress.spark, PROGRESS_SCHEMA, **state))


def run_resumable_load(
    warehouse: Warehouse,
    events: DataFrame,
    raw_zones: DataFrame,
    lookup: DataFrame,
    load_id: str,
    chunks: int = DEFAULT_CHUNKS,
    max_chunks: int | None = None,
) -> bool:
    """Start or resume the load identified by ``load_id``, and return whether it is complete and published.

    Every run of the same load must receive the same input. ``max_chunks`` limits the chunks processed in this
    run, which lets a long load be spread over several maintenance windows.
    """
    progress = load_progress(warehouse, load_id)
    state = progress.read_last().first()
    if state is None:
        draft = warehouse.draft()
        prepared = load.prepare_load(events, raw_zones, lookup)
        load.record_quality_result(draft, prepared)
        load.write_zones(draft, prepared.zones)
        sections = prepared.sections
        boundaries = compute_range_boundaries(events, F.col("src_order"), chunks)
        chunks_done = 0
        _record_progress(progress, draft, boundaries, chunks_done)
    elif state.complete:
        return True
    else:
        draft = warehouse.edition(state.edition)
        boundaries = state.cuts
        chunks_done = state.chunks_done
        sections = load.resolve_zone_ids(lookup, draft.zone_files.read())
        log.info("load %s resumes after chunk %d", load_id, chunks_done)

    chunk_filters = range_filters(F.col("src_order"), boundaries)
    for chunk_filter in chunk_filters[chunks_done:][:max_chunks]:
        load.write_events(
            draft,
            load.validate_events(events.filter(chunk_filter)),
            sections,
            batch=chunks_done,
        )
        chunks_done += 1
        _record_progress(progress, draft, boundaries, chunks_done)
    if chunks_done < len(chunk_filters):
        return False
    load.record_row_counts(draft, events, raw_zones)
    warehouse.publish(draft)
    _record_progress(progress, draft, boundaries, chunks_done, complete=True)
    return True
