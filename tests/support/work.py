"""Collect Spark execution metrics from the driver's internal counters."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class WorkMetrics:
    jobs: int = 0
    files_listed: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    tasks: int = 0
    result_bytes: int = 0


@contextmanager
def measured(spark) -> Iterator[WorkMetrics]:
    """Yield Spark execution metrics for the enclosed block, populated when it exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()
    scheduler = context.dagScheduler()
    metric_sources = spark._jvm.org.apache.spark.metrics.source
    file_counter = metric_sources.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    files_before = file_counter.getCount()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    metrics.jobs, metrics.files_listed = (
        scheduler.nextJobId() - first_job_id,
        file_counter.getCount() - files_before,
    )
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        # Spark evicts skipped stages first once it reaches the 1,000-stage retention limit.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_written += stage.outputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.tasks += stage.numCompleteTasks()
            metrics.result_bytes += stage.resultSize()
