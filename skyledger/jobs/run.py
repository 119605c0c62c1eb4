"""A single pipeline run, which may span several restarts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from skyledger.rules import Rules
from skyledger.sources.warehouse import Warehouse

# A run can be configured to stop after updating any of these tables.
STOP_POINTS = ("staging", "descriptions", "facts", "hourly_mart")


class RunStopped(Exception):
    """Raised when a run reaches its `stop_after` point. Reopen the run to resume it."""


@dataclass(frozen=True)
class Run:
    """Context shared by all stages of a run.

    Attributes:
        number: the run's sequence number within the warehouse, starting at 1.
        feed_id: the feed that the run is logged under.
        pages: the fetched pages to crawl; defaults to the new rows in the input table.
        files: the landing files to extract; defaults to those written by crawl stages.
        needs_files: whether to end the run without changes when there are no new files to extract.
        stop_after: one of `STOP_POINTS`, used to inspect a partial run or to test recovery.
        mart_database: a catalog database to publish the marts to instead of the warehouse.
    """

    warehouse: Warehouse
    number: int
    rules: Rules
    feed_id: int = 1
    pages: DataFrame | None = None
    files: DataFrame | None = None
    needs_files: bool = True
    stop_after: str | None = None
    mart_database: str | None = None

    @classmethod
    def open(cls, warehouse: Warehouse, rules: Rules, **options) -> "Run":
        """Return the warehouse's unfinished run if there is one, otherwise a new run."""
        progress = warehouse.log.manifest().notes
        run_number = progress.get("run", 0) + progress.get("finished", True)
        return cls(warehouse, run_number, rules, **options)

    @property
    def name(self) -> str:
        return f"run-{self.number:06d}"

    @property
    def landing_folder(self) -> str:
        return f"{self.warehouse.root}/landing"

    def stored(self, stop_point: str) -> None:
        """Raise `RunStopped` if the stop point just reached matches `stop_after`."""
        if stop_point == self.stop_after:
            raise RunStopped(f"{self.name} stopped after storing {stop_point}")


@dataclass(frozen=True)
class StageOutcome:
    """The result of a stage, as reported to the log.

    Attributes:
        counts: metrics such as the number of rows appended.
        error: the error message, if the stage ended without doing its work.
        fault: the error message for a partial failure. It raises an alert, but the run continues.
        events: custom audit rows that replace the default single row.
        ends_run: whether the run ends here because later stages have nothing to do.
    """

    counts: Mapping[str, int] = field(default_factory=dict)
    error: str = ""
    fault: str = ""
    events: DataFrame | None = None
    ends_run: bool = False
