"""Measure rows read and shuffled using Spark's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    """Row counts for file input, shuffle writes, and per-task shuffle reads grouped by stage."""

    read: int = 0
    shuffled: int = 0
    task_rows: list[list[int]] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Collect metrics for the jobs started inside the ``with`` block. The metrics are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = QueryMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        sid
        for job_id in job_ids
        for sid in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first, and they contribute no rows.
        if sc.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        if stage.shuffleReadRecords():
            tasks = as_java(
                scala_sc.statusStore().taskList(
                    stage_id, stage.attemptId(), stage.numTasks()
                )
            )
            metrics.task_rows.append(
                [
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                    for task in tasks
                ]
            )
