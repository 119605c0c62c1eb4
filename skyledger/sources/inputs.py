"""Readers for the Parquet input tables used by jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

INPUT_SCHEMAS = {
    "feed_config": schemas.FEEDS,
    "data_link": schemas.LINKS,
    "fetched_pages": schemas.PAGES,
    "landing_files": schemas.LANDING_FILES,
    "records_staging": schemas.STAGING,
    "province_dim": schemas.NAME_DIMENSION_SCHEMA,
    "date_dim": schemas.DATE_DIMENSION_SCHEMA,
    "description_dim": schemas.NAME_DIMENSION_SCHEMA,
    "wind_direction_dim": schemas.NAME_DIMENSION_SCHEMA,
    "forecast_records": schemas.FACTS_SCHEMA,
    "hourly_mart": schemas.HOURLY_MART_SCHEMA,
    "daily_mart": schemas.DAILY_MART_SCHEMA,
}


class Dimensions(NamedTuple):
    """The four dimension tables referenced by the fact table's foreign keys."""

    provinces: DataFrame
    dates: DataFrame
    descriptions: DataFrame
    winds: DataFrame


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(
        get_input_path(data_dir, name)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the four dimension tables."""
    names = ("province_dim", "date_dim", "description_dim", "wind_direction_dim")
    return Dimensions(*read_inputs(spark, data_dir, *names))
