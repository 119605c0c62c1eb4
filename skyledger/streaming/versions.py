"""Tables maintained from a stream of fact versions. A slot's latest version has the highest ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.plans.facts import HAS_SLOT
from skyledger.plans.series import with_forecast_date
from skyledger.schemas import DAILY_MEANS, FACTS_SCHEMA, SLOT_KEY
from skyledger.sources.upserts import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import for_each_change

_CURRENT_FORECAST_MEASURES = (
    "temperature",
    "description_id",
    "precipitation",
    "accumulation",
)
_DAILY_SUMMARY_MEASURES = (*DAILY_MEANS, "accumulation")
_DAY_KEY = ("date_forecast", "province_id")
_HOUR_KEY = (*_DAY_KEY, "time_forecast")

# Input columns required by each job.
CURRENT_FORECAST_INPUT = ("id", *SLOT_KEY, *_CURRENT_FORECAST_MEASURES)
DAILY_SUMMARY_INPUT = ("id", *SLOT_KEY, *_DAILY_SUMMARY_MEASURES)
REVISION_ALERT_INPUT = ("id", *SLOT_KEY, "temperature")


def current_forecasts(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each slot's latest version and version count."""
    schema = {
        **_select_fact_schema(*SLOT_KEY, "id"),
        "versions": "bigint",
        **_select_fact_schema(*_CURRENT_FORECAST_MEASURES),
    }
    return warehouse.upsert_table("current_forecasts", schema, _HOUR_KEY)


def keep_current_forecasts(
    versions: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `current_forecasts`."""
    by_slot = versions.where(HAS_SLOT).groupBy(*SLOT_KEY)
    latest_df = by_slot.agg(
        F.expr("max(id) AS id"),
        F.expr("count(*) AS versions"),
        *_latest_value_exprs(_CURRENT_FORECAST_MEASURES),
    )
    table = current_forecasts(warehouse)
    return for_each_change(latest_df, warehouse, "current_forecasts", table.upsert)


def daily_summaries(warehouse: Warehouse) -> UpsertTable:
    """Return the table of daily means and rainfall per province, using each hour's latest version."""
    schema = {
        "province_id": "bigint",
        "date_forecast": "date",
        "hours": "bigint",
        **dict.fromkeys(DAILY_MEANS, "double"),
        "accumulation": "decimal(20,2)",
    }
    return warehouse.upsert_table("daily_summaries", schema, _DAY_KEY)


def keep_daily_summaries(versions: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `daily_summaries`.

    A new version retracts the previous version's contribution, so the hourly rows are also stored,
    and each day with a changed hour is recomputed from them.
    """
    schema = _select_fact_schema(*SLOT_KEY, *_DAILY_SUMMARY_MEASURES) | {
        "date_forecast": "date"
    }
    hourly_table = warehouse.upsert_table("counted_hours", schema, _HOUR_KEY)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        affected_days_df = (
            hourly_table.upsert(changes_df, batch_id).select(*_DAY_KEY).distinct()
        )
        by_day = hourly_table.read_among(affected_days_df).groupBy(*_DAY_KEY)
        summaries_df = by_day.agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(accumulation) AS accumulation"),
            *(F.expr(f"avg({name}) AS {name}") for name in DAILY_MEANS),
        )
        daily_summaries(warehouse).upsert(summaries_df, batch_id)

    dated_df = with_forecast_date(versions.where(HAS_SLOT), warehouse.input("date_dim"))
    by_hour = dated_df.withColumn("date_forecast", F.col("forecast_date")).groupBy(
        *_HOUR_KEY
    )
    return for_each_change(
        by_hour.agg(*_latest_value_exprs(_DAILY_SUMMARY_MEASURES)),
        warehouse,
        "daily_summaries",
        process_batch,
    )


def revision_alerts(warehouse: Warehouse) -> UpsertTable:
    """Return the table of slots whose latest temperature is far from their first forecast."""
    schema = _select_fact_schema(*SLOT_KEY) | dict.fromkeys(
        ["first_id", "last_id", "shift"], "bigint"
    )
    return warehouse.upsert_table(
        "revision_alerts", schema, _HOUR_KEY, shown="shift IS NOT NULL"
    )


def keep_revision_alerts(
    versions: DataFrame, warehouse: Warehouse, degrees: int = 3
) -> DataStreamWriter:
    """Maintain `revision_alerts`. An alert is retracted when the absolute shift falls below `degrees`."""
    by_slot = versions.where(f"{HAS_SLOT} AND temperature IS NOT NULL").groupBy(
        *SLOT_KEY
    )
    slot_stats_df = by_slot.agg(
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
        F.expr("bigint(max_by(temperature, id)) - min_by(temperature, id) AS shift"),
        F.expr("bigint(max(temperature)) - min(temperature) AS spread"),
    )
    # A slot whose spread is below the threshold has never had an alert, so it needs no tombstone.
    alerts_df = slot_stats_df.where(f"spread >= {degrees}").withColumn(
        "shift", F.expr(f"if(abs(shift) >= {degrees}, shift, NULL)")
    )
    return for_each_change(
        alerts_df, warehouse, "revision_alerts", revision_alerts(warehouse).upsert
    )


def _select_fact_schema(*columns: str) -> dict[str, str]:
    return {name: FACTS_SCHEMA[name] for name in columns}


def _latest_value_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"max_by({name}, id) AS {name}") for name in columns]
