"""Shared defaults and helpers for the built-in queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from skyledger.jobs.pipeline import run_pending_stages
from skyledger.jobs.run import Run
from skyledger.rules import Rules
from skyledger.sources.warehouse import Warehouse

# A fixed timestamp makes the queries reproducible. Scheduled runs use the current time instead.
RULES = Rules(now=datetime(2024, 3, 7, 12))


def warehouse_after_stages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *stages: str,
    rules: Rules = RULES
) -> Warehouse:
    """Execute the given stages as a standalone run and return the warehouse."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_pending_stages(Run.open(warehouse, rules), stages, finish=True)
    return warehouse
