"""Staging queries: the full transform, individual cleaning steps and raw data quality checks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import is_digits
from skyledger.jobs.conform import update_description_dimension, quarantine_rows
from skyledger.plans import cleaning, dimensions, provinces, quality
from skyledger.queries.defaults import RULES, warehouse_after_stages
from skyledger.schemas import STAGING
from skyledger.session import new_scratch_path
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.stores import FolderStore, Store, read_table, replace_table
from skyledger.sources.warehouse import Warehouse


def transform_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean staging and return typed rows with dimension keys and imputed values."""
    return warehouse_after_stages(
        spark, data_dir, warehouse_dir, "transform"
    ).cleaned.read()


def transform_within_capture(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean staging, imputing only within each capture and resolving wind by longest match."""
    rules = replace(RULES, fill_scope=cleaning.CAPTURE_KEY, longest_wind_match=True)
    return warehouse_after_stages(
        spark, data_dir, warehouse_dir, "transform", rules=rules
    ).cleaned.read()


def resolve_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's province key by either of the province's names."""
    staging, province_dim = _read_staging_and_dimension(spark, data_dir, "province_dim")
    resolved = dimensions.with_province_id(cleaning.drop_missing(staging), province_dim)
    return resolved.select("id", "province", "province_id", "matched_by")


def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged row's capture time and date keys, falling back to `RULES.now`."""
    return cleaning.resolve_dates(
        *_read_staging_and_dimension(spark, data_dir, "date_dim"), RULES
    )


def resolve_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged row's wind key and speed, filling gaps from adjacent rows."""
    return cleaning.resolve_wind(
        *_read_staging_and_dimension(spark, data_dir, "wind_direction_dim"), RULES
    )


def grow_description_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new staged descriptions into the dimension and return it with an `is_new` flag."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    previous_max_id = (
        warehouse.descriptions.read().selectExpr("coalesce(max(id), 0)").scalar()
    )
    update_description_dimension(warehouse)
    return warehouse.descriptions.read().withColumn(
        "is_new", F.col("id") > previous_max_id
    )


def fill_measure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill single-row gaps in the six staged measures from adjacent rows."""
    return cleaning.fill_measures(_read_staging(spark, data_dir), RULES)


def fill_gaps_within_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the six staged measures using only rows of the same province and capture."""
    rules = replace(RULES, fill_scope=cleaning.CAPTURE_KEY)
    return cleaning.fill_measures(_read_staging(spark, data_dir), rules)


def fill_gaps_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of any length in the six staged measures, working inward from both ends."""
    filled = cleaning.fill_measures_until_stable(_read_staging(spark, data_dir))
    return filled.withColumnRenamed("passes", "last_round")


def fill_remaining_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of any length in the staged wind values using rows of the same province."""
    return cleaning.close_wind_gaps(_read_staging(spark, data_dir))


def staging_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine staged rows that cannot be loaded as facts and return the rejection reasons."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    update_description_dimension(warehouse)
    return quarantine_rows(warehouse, RULES).select("id", "reason", "bad_value")


def wind_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest-id and longest-name direction matches for each staged wind string."""
    staging, wind_dim = _read_staging_and_dimension(
        spark, data_dir, "wind_direction_dim"
    )
    return dimensions.wind_matches(
        staging.where(~is_digits("wind_direction")), wind_dim
    )


def suggest_province_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a province for each misspelt staged name so that its rows can be recovered."""
    return provinces.suggest_aliases(
        *_read_staging_and_dimension(spark, data_dir, "province_dim")
    )


def recover_misspelt_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the cleaned rows that accepting every suggested province alias would add to a load."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    update_description_dimension(warehouse)
    return provinces.recover_rows(
        warehouse.staging.read(), warehouse.dimensions(), RULES
    )


def frequent_new_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent staged descriptions with no local name, to prioritise translation."""
    return quality.frequent_untranslated(
        *_read_staging_and_dimension(spark, data_dir, "description_dim")
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column's nulls, blanks, distinct values, integer range and lengths."""
    return quality.staging_profile(_read_staging(spark, data_dir))


def replace_and_scan_table(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Smoke-test a store by writing staging to it, overwriting the table, and reading it back."""
    store = store or FolderStore(new_scratch_path(spark))
    staging = _read_staging(spark, data_dir)
    replace_table(staging, store, STAGING)
    replace_table(staging, store, STAGING)
    return read_table(spark, store, STAGING)


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "records_staging")


def _read_staging_and_dimension(
    spark: SparkSession, data_dir: str, dimension_name: str
) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "records_staging", dimension_name)
