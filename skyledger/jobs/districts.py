"""Blend district forecasts into province-level hourly forecasts."""

from pyspark.sql import DataFrame

from skyledger.jobs.conform import add_descriptions
from skyledger.plans import cleaning, districts, lines
from skyledger.rules import Rules
from skyledger.session import run_concurrently
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

_BATCH_ID = "districts"


def district_hours(warehouse: Warehouse) -> Table:
    """Return the table holding the latest forecast per district and hour."""
    return warehouse.table("district_hours", districts.DISTRICT_HOURS, "date_forecast")


def blended_hours(warehouse: Warehouse) -> Table:
    """Return the table of hourly province forecasts blended from `district_hours`."""
    return warehouse.table("blended_hours", districts.BLENDED_HOURS, "date_forecast")


def rebuild_district_tables(
    warehouse: Warehouse, files: DataFrame, rules: Rules
) -> None:
    """Rebuild both tables from landing files, applying the same cleaning as a regular load."""
    files = lines.filter_csv_files(files)
    district_table = district_hours(warehouse)
    staged_df = districts.build_staging_rows(files)
    add_descriptions(warehouse.descriptions, staged_df)
    dims = warehouse.dimensions()
    cleaned_df = cleaning.clean(staged_df, dims, rules, carry=["district"])
    rejected_lines = lines.rejected_lines(lines.parse_lines(files))
    run_concurrently(
        warehouse.spark,
        lambda: district_table.replace(
            districts.get_latest_captures(cleaned_df, dims.dates)
        ),
        lambda: warehouse.rejected_lines.append(rejected_lines, _BATCH_ID),
        lambda: warehouse.rejected_rows.append(
            cleaning.rejected_rows(staged_df, dims, rules), _BATCH_ID
        ),
    )
    blended_hours(warehouse).replace(districts.blend(district_table.read()))
