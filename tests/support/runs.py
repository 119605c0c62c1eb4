"""End-to-end reference pipeline in DuckDB. Each stage's SQL reads the previous stage's output."""

from skyledger.schemas import LANDING_FILES
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import Database, arrow, assert_same_rows


def run_reference_pipeline(database: Database, files: list[dict]) -> None:
    database.put("landing_files", arrow(files, LANDING_FILES))
    database.put("records_staging", database.expected("extract_to_staging"))
    descriptions = database.expected("grow_description_dim")
    database.put("forecast_records", database.expected("load_fact_history"))
    database.put("description_dim", descriptions)
    database.put("hourly_mart", database.expected("publish_hourly_mart"))
    database.put("daily_mart", database.expected("publish_daily_mart"))


def assert_same_tables(warehouse: Warehouse, database: Database) -> None:
    assert_same_rows(
        warehouse.descriptions.read(), database.sql("FROM description_dim")
    )
    assert_same_rows(warehouse.facts.read(), database.sql("FROM forecast_records"))
    assert_same_rows(warehouse.snapshot.read(), database.expected("build_snapshot"))
    assert_same_rows(warehouse.hourly_mart.read(), database.sql("FROM hourly_mart"))
    assert_same_rows(warehouse.daily_mart.read(), database.sql("FROM daily_mart"))
