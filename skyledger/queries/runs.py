"""End-to-end pipeline runs."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.pipeline import STAGES_FROM_FILES, run_pending_stages, run_pipeline
from skyledger.jobs.run import Run, RunStopped
from skyledger.queries.defaults import RULES
from skyledger.session import new_scratch_path
from skyledger.sources.warehouse import Warehouse


def run_all_stages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from fetched pages to both marts and return the hourly mart."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_pipeline(Run.open(warehouse, RULES, needs_files=False))
    return warehouse.hourly_mart.read()


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_points: Sequence[str] = ("descriptions", "facts", "hourly_mart"),
) -> DataFrame:
    """Interrupt a run at each stop point, resume from persisted state, and return the facts."""
    warehouse_root = warehouse_dir or new_scratch_path(spark)
    for stop_point in (*stop_points, None):
        warehouse = Warehouse(spark, data_dir, warehouse_root)
        run = Run.open(
            warehouse,
            RULES,
            files=warehouse.input("landing_files"),
            stop_after=stop_point,
        )
        with suppress(RunStopped):
            # The first run has a backlog of facts to expire and publish even with no input files.
            run_pending_stages(
                replace(run, needs_files=run.number > 1), STAGES_FROM_FILES
            )
    return warehouse.facts.read()


def successive_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: str = "2024-03-05 00:00:00",
) -> DataFrame:
    """Run on files that arrived before `first_run_at`, then on all files; return the daily mart."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    files = warehouse.input("landing_files")
    for available_files in (files.where(files.arrived_at < first_run_at), files):
        run_pending_stages(
            Run.open(warehouse, RULES, files=available_files), STAGES_FROM_FILES
        )
    return warehouse.daily_mart.read()
