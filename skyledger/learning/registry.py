"""Model registry that stores trained models and their scores in the warehouse."""

import uuid
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

_SCORES_SCHEMA = {
    "model": "string",
    "path": "string",
    "metric": "string",
    "held_out_rows": "bigint",
    "score": "double",
    "baseline": "double",
}


def model_scores(warehouse: Warehouse) -> Table:
    """Return the table of each training run's model path, held-out score and baseline score."""
    return warehouse.table("model_scores", _SCORES_SCHEMA)


@dataclass(frozen=True)
class TrainingRun:
    """A training run of a named model. Each run has its own folder, so none overwrites another."""

    warehouse: Warehouse
    name: str
    version: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def path(self) -> str:
        return f"{self.warehouse.root}/models/{self.name}/{self.version}"

    def store(self, model: Model) -> Model:
        """Save the model and return it reloaded, so that scoring uses the persisted model."""
        model.save(self.path)
        return type(model).load(self.path)

    def store_table(self, model: DataFrame, **notes) -> Table:
        """Save a tabular model and return the stored table."""
        table = Table(self.warehouse.spark, self.path, dict(model.dtypes))
        table.replace(model, **notes)
        return table

    def report(
        self, test_df: DataFrame, metric: str, score: str, baseline: str
    ) -> None:
        """Record the means of the `score` and `baseline` SQL expressions over labelled rows."""
        metrics_df = test_df.selectExpr(
            f"count({score}) AS held_out_rows",
            f"avg({score}) AS score",
            f"avg({baseline}) AS baseline",
        )
        metadata = {
            "model": F.lit(self.name),
            "path": F.lit(self.path),
            "metric": F.lit(metric),
        }
        model_scores(self.warehouse).append(
            metrics_df.withColumns(metadata), self.version
        )
