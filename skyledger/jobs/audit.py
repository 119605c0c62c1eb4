"""Audit logging and error alerts. Alerts are written as rows for a mailer; nothing is sent here."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.feeds import failure_alerts
from skyledger.schemas import LOG_SCHEMA, conform_with_missing_columns
from skyledger.sources.warehouse import Warehouse


def build_log_rows(
    events: DataFrame, counts: Mapping[str, int] | None = None, **values
) -> DataFrame:
    """Convert `events` to timestamped log rows, adding each of `values` as a literal column."""
    columns = {name: F.lit(value) for name, value in values.items()}
    if counts:
        columns["counts"] = F.create_map(
            *map(F.lit, chain.from_iterable(counts.items()))
        )
    return conform_with_missing_columns(
        events.withColumns({**columns, "logged_at": F.localtimestamp()}), LOG_SCHEMA
    )


def raise_alerts(warehouse: Warehouse, log_df: DataFrame, batch_id: str) -> None:
    """Append one alert, addressed to the feed's contact, per distinct error in `log_df`."""
    warehouse.alerts.append(failure_alerts(log_df, warehouse.feeds.read()), batch_id)
