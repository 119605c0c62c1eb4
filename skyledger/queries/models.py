"""Models trained on the fact history. Scores are saved to the warehouse's `model_scores` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import correction, imputation, zones
from skyledger.sources.warehouse import Warehouse

# Forecasts for this date and later are held out of training.
CUTOFF = date(2024, 3, 2)


def learn_feel_like(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict feels-like temperature from other readings, for gaps adjacent rows cannot fill."""
    return imputation.learn_feel_like(Warehouse(spark, data_dir, warehouse_dir), cutoff)


def learn_description(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the description from the readings, for facts that lack a publishable one."""
    return imputation.learn_description(
        Warehouse(spark, data_dir, warehouse_dir), cutoff
    )


def learn_temperature_correction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Correct early temperature forecasts, using each hour's final version as the target."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return correction.learn_temperature_correction(warehouse, cutoff)


def learn_rain_chance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict a calibrated probability that an hour's final forecast shows rain."""
    return correction.learn_rain_chance(
        Warehouse(spark, data_dir, warehouse_dir), cutoff
    )


def cluster_provinces(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster provinces into six climate zones by their mean hourly temperature profile."""
    return zones.cluster_provinces(Warehouse(spark, data_dir, warehouse_dir))
