"""Run the pipeline stages in order, from fetched pages to the daily mart.

A stage is complete once its log row is written; the same commit records the run's progress.
Every stage can be retried after a failure at any point, so recovery only requires a restart.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from skyledger.failures import format_error
from skyledger.jobs import acquire, conform, feeds, publish
from skyledger.jobs.audit import build_log_rows, raise_alerts
from skyledger.jobs.run import StageOutcome, Run, RunStopped
from skyledger.plans.crawls import CRAWL_DESCRIPTION


class Stage(NamedTuple):
    """A stage's action, log description and resulting feed status."""

    action: Callable[[Run], StageOutcome]
    description: str
    feed_status: str


STAGES = {
    "crawl": Stage(acquire.crawl, CRAWL_DESCRIPTION, "CRAWLED"),
    "extract": Stage(acquire.extract, feeds.EXTRACT_DESCRIPTION, "EXTRACTED"),
    "transform": Stage(conform.transform, feeds.TRANSFORM_DESCRIPTION, "TRANSFORMED"),
    "load": Stage(conform.load, feeds.LOAD_DESCRIPTION, "LOADED"),
    "snapshot": Stage(
        publish.build_snapshot, feeds.SNAPSHOT_DESCRIPTION, "SNAPSHOT_LOADED"
    ),
    "hourly": Stage(
        publish.publish_hourly, "Publish the hourly mart", "HOURLY_MART_LOADED"
    ),
    "daily": Stage(publish.publish_daily, "Publish the daily mart", "PREPARED"),
}
STAGES_FROM_PAGES = tuple(STAGES)
STAGES_FROM_FILES = STAGES_FROM_PAGES[1:]
STAGES_FROM_STAGING = STAGES_FROM_PAGES[2:]
PUBLISH_STAGES = STAGES_FROM_PAGES[4:]


def run_pipeline(
    run: Run, stages: Sequence[str] = STAGES_FROM_PAGES, stop_on_unhealthy: bool = False
) -> None:
    """Report unhealthy feeds, run the stages, and persist the final status of the run's feed."""
    warehouse = run.warehouse
    alerts = feeds.report_unhealthy(warehouse, run.name)
    if stop_on_unhealthy and not alerts.isEmpty():
        raise RuntimeError(f"some feeds are unhealthy; see {warehouse.alerts.path}")
    try:
        run_pending_stages(run, stages)
    finally:
        if status := warehouse.log.note("feed_status"):
            feeds.set_status(warehouse, F.col("id") == run.feed_id, status)


def run_pending_stages(run: Run, stages: Sequence[str], finish: bool = False) -> None:
    """Execute and log the given stages, skipping those that the run has already completed.

    A run may start at any stage, but must then follow the stage order, or rows would be lost. With
    `finish`, a run that consists of only these stages ends after them, so the next run executes
    them again. A snapshot whose facts have since changed is rebuilt even within a run.
    """
    for stage_name in stages:
        progress = run.warehouse.log.manifest().notes
        completed = progress["done"] if progress.get("run") == run.number else []
        is_up_to_date = stage_name in completed and not (
            stage_name == "snapshot" and publish.is_snapshot_stale(run)
        )
        if is_up_to_date or (completed and progress["finished"]):
            continue
        if stage_name not in completed:
            if (
                completed
                and STAGES_FROM_PAGES.index(stage_name)
                != STAGES_FROM_PAGES.index(completed[-1]) + 1
            ):
                raise ValueError(
                    f"{run.name} cannot go from {completed[-1]} to {stage_name}"
                )
            completed = [*completed, stage_name]
        try:
            outcome = STAGES[stage_name].action(run)
        except RunStopped:
            raise
        except Exception as error:
            _log_stage_outcome(run, stage_name, StageOutcome(error=format_error(error)))
            raise
        finished = outcome.ends_run or (finish and completed == list(stages))
        _log_stage_outcome(
            run, stage_name, outcome, run=run.number, done=completed, finished=finished
        )


def _log_stage_outcome(
    run: Run, stage_name: str, outcome: StageOutcome, /, **progress
) -> None:
    stage = STAGES[stage_name]
    feed_status = "ERR" if outcome.error else stage.feed_status
    events = outcome.events
    log_fields = {"run": run.number, "feed_status": feed_status}
    if events is None:
        events = run.warehouse.spark.range(1, numPartitions=1)
        log_fields |= {
            "activity_type": stage_name.upper(),
            "description": stage.description,
            "config_id": run.feed_id,
            "status": "ERR" if outcome.error else "SUCCESS",
            "error_detail": outcome.error,
        }
    log_rows = build_log_rows(events, outcome.counts, **log_fields)
    if outcome.fault:
        error_fields = log_fields | {"status": "ERR", "error_detail": outcome.fault}
        log_rows = log_rows.union(build_log_rows(events, **error_fields))
    if outcome.error or outcome.fault or outcome.events is not None:
        raise_alerts(run.warehouse, log_rows, f"{run.name}-{stage_name}-{feed_status}")
    run.warehouse.log.append(log_rows, feed_status=feed_status, **progress)
