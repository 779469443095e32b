"""Compute one period of a Pfair schedule (Baruah et al., 1996) in parallel over ranges of slots.

Each slot is assigned to the released block with the earliest deadline. The backlog (the number of blocks released but
not yet scheduled) depends only on the weights. Each task reconstructs its initial pending blocks from earlier backlogs.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayledger import settings

SLOTS_PER_TASK = 100_000


def _blocks_released(weight: int, period: int, num_slots: int) -> int:
    return -(-num_slots * weight // period)


def _scheduling_window(weight: int, period: int, block: int) -> tuple[int, int]:
    return block * period // weight, -(-(block + 1) * period // weight)


def _releases_by_slot(
    weights: Sequence[int], slots: range
) -> dict[int, list[tuple[int, int, int]]]:
    period, releases = sum(weights), defaultdict(list)
    for source, weight in enumerate(weights):
        for block in range(
            _blocks_released(weight, period, slots.start),
            _blocks_released(weight, period, slots.stop),
        ):
            release, deadline = _scheduling_window(weight, period, block)
            releases[release].append((deadline, source, block))
    return releases


def last_slot_by_backlog(weights: Sequence[int], slots: range) -> dict[int, int]:
    """Map each backlog size to the last slot in ``slots`` that ends with that backlog."""
    period = sum(weights)
    releases = _releases_by_slot(weights, slots)
    last_slots = {}
    backlog = (
        sum(_blocks_released(weight, period, slots.start) for weight in weights)
        - slots.start
    )
    for slot in slots:
        backlog += len(releases[slot]) - 1
        last_slots[backlog] = slot
    return last_slots


def _build_pending_heap(
    weights: Sequence[int], start: int, backlogs: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Build the heap of blocks released before slot ``start`` but not yet scheduled.

    Only blocks with a deadline after ``start`` can be pending. They have lower priority than all other blocks, so one
    is scheduled only when their pending count would exceed the backlog.
    """
    period = sum(weights)
    events = [(slot, True, backlog) for backlog, slot in backlogs]
    pending = []
    for source, weight in enumerate(weights):
        block, remainder = divmod(start * weight, period)
        if remainder:
            release, deadline = _scheduling_window(weight, period, block)
            events.append((release, False, (deadline, source, block)))
    for _, is_backlog, event in sorted(events):
        if not is_backlog:
            heapq.heappush(pending, event)
        while is_backlog and len(pending) > event:
            heapq.heappop(pending)
    return pending


def schedule_pfair_period(
    weights: Sequence[int],
    slots: range | None = None,
    backlogs: Iterable[tuple[int, int]] = (),
) -> list[tuple[int, int]]:
    """Return the ``(source, block)`` assigned to each slot in a period of ``sum(weights)`` slots.

    To schedule only a range of ``slots``, pass the ``last_slot_by_backlog`` items for all earlier slots as ``backlogs``.
    """
    slots = range(sum(weights)) if slots is None else slots
    if not slots:
        return []
    releases = _releases_by_slot(weights, slots)
    pending = _build_pending_heap(weights, slots.start, backlogs)
    schedule = []
    for slot in slots:
        for released in releases[slot]:
            heapq.heappush(pending, released)
        schedule.append(heapq.heappop(pending)[1:])
    return schedule


def build_schedule(
    spark: SparkSession,
    weights: Sequence[int],
    num_slots: int,
    at_once: int = SLOTS_PER_TASK,
) -> DataFrame:
    """Return the first ``num_slots`` slots as ``lane`` (weight index), ``turn`` (block index) and ``offset`` (slot).

    ``at_once`` limits how many slots a task holds in memory. It does not affect the result.
    """
    num_runs = -(-num_slots // at_once)
    num_partitions = max(1, min(num_runs, settings.shuffle_partitions(spark)))

    def get_run_slots(run: int) -> range:
        return range(run * at_once, min((run + 1) * at_once, num_slots))

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch["id"].to_pylist()):
            last_slots = last_slot_by_backlog(weights, get_run_slots(run))
            yield pa.record_batch(
                {
                    "run": [run] * len(last_slots),
                    "backlog": list(last_slots),
                    "slot": list(last_slots.values()),
                }
            )

    def schedule_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            run_slots = get_run_slots(row["run"])
            prior_backlogs = [
                (entry["backlog"], entry["slot"])
                for entry in row["backlogs"]
                if entry["slot"] < run_slots.start
            ]
            sources, blocks = zip(
                *schedule_pfair_period(weights, run_slots, prior_backlogs), strict=True
            )
            yield pa.record_batch(
                {"lane": sources, "turn": blocks, "offset": list(run_slots)}
            )

    backlogs = spark.range(0, num_runs, 1, num_partitions).mapInArrow(
        compute_backlogs, "run bigint, backlog bigint, slot bigint"
    )
    # Propagate each backlog entry forward, up to and including the next run with the same backlog size.
    end_run = F.lead("run", default=num_runs - 1).over(
        Window.partitionBy("backlog").orderBy("run")
    )
    return (
        backlogs.withColumn("until", end_run)
        .select(F.explode(F.sequence("run", "until")).alias("run"), "backlog", "slot")
        .repartition(num_partitions, "run")
        .groupBy("run")
        .agg(F.collect_list(F.struct("backlog", "slot")).alias("backlogs"))
        .mapInArrow(schedule_runs, "lane bigint, turn bigint, offset bigint")
    )
