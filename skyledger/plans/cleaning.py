"""Clean staging data: cast strings to typed columns, resolve dimension keys and fill gaps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import (
    as_amount,
    as_integer,
    is_missing,
    normalize_name,
    or_default,
)
from skyledger.operators import gapfill
from skyledger.plans import dimensions
from skyledger.rules import MAX_UV_INDEX, Rules
from skyledger.schemas import CLEANED_SCHEMA, MEASURES
from skyledger.session import materialize
from skyledger.sources.inputs import Dimensions

CAPTURE_KEY = ("province", "date_record", "time_record")

_REQUIRED_COLUMNS = ("province", "time_forecast", "date_forecast")
# Maps each rejection reason to (staging column, failure condition), in order of precedence.
_MISSING_VALUE_CHECKS = {
    f"missing_{name}": (name, f"coalesce({name}, '') = ''")
    for name in _REQUIRED_COLUMNS
}
_REJECTION_CHECKS = {
    **_MISSING_VALUE_CHECKS,
    "unresolved_province": ("province", "province_id IS NULL"),
    "unresolved_date_record": ("date_record", "record_key IS NULL"),
    "unresolved_date_forecast": ("date_forecast", "forecast_key IS NULL"),
    "unresolved_description": (
        "description",
        "description IS NOT NULL AND description_id IS NULL",
    ),
}
# Fill a missing wind direction from the previous row and a missing speed from the next row.
_WIND_FILLS = {
    "from_previous": {"wind_direction_id": "lacks_wind"},
    "from_next": ["wind_speed"],
}


def drop_missing(
    staging: DataFrame, columns: Sequence[str] = _REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null or empty value in any of `columns`. Ids are not renumbered."""
    return staging.where(" AND ".join(f"{name} <> ''" for name in columns))


def clean(
    staging: DataFrame, dims: Dimensions, rules: Rules, carry: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned rows that are valid for the fact table, passing through the `carry` columns.

    `dims.descriptions` must already include the batch's new descriptions. Keys are resolved
    during the scan, so the only shuffle, for gap filling, moves narrow typed rows. Rows with an
    unresolved key are dropped afterwards because their values are still used to fill adjacent rows.
    """
    filled = _filled(
        _with_dimension_keys(drop_missing(staging), dims, rules),
        dims.winds,
        rules,
        carry,
    )
    return filled.where("NOT is_rejected").drop("is_rejected")


def rejected_rows(staging: DataFrame, dims: Dimensions, rules: Rules) -> DataFrame:
    """Return the staging rows that `clean` rejects, with their `reason` and `bad_value`."""
    return _unpack_rejections(
        _with_dimension_keys(staging, dims, rules).select(
            _build_rejection(staging, _REJECTION_CHECKS)
        )
    )


def clean_with_rejects(
    staging: DataFrame, dims: Dimensions, rules: Rules, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `clean` (materialized) and `rejected_rows`, resolving keys only once.

    Rows with unresolved keys go through gap filling anyway, so their raw values are passed through.
    """
    keyed = _with_dimension_keys(drop_missing(staging), dims, rules)
    flagged = keyed.select("*", _build_rejection(staging, _REJECTION_CHECKS))
    filled = materialize(_filled(flagged, dims.winds, rules, [*carry, "rejection"]))
    rejections = staging.select(_build_rejection(staging, _MISSING_VALUE_CHECKS)).union(
        filled.select("rejection")
    )
    return filled.where("NOT is_rejected").drop(
        "is_rejected", "rejection"
    ), _unpack_rejections(rejections)


def resolve_dates(staging: DataFrame, dates: DataFrame, rules: Rules) -> DataFrame:
    """Return each row's capture time and the dimension keys of its capture and forecast dates."""
    return _with_dates(drop_missing(staging), dates, rules).selectExpr(
        "id",
        "capture_time AS time_record",
        "record_key AS date_record",
        "forecast_key AS date_forecast",
    )


def resolve_wind(staging: DataFrame, winds: DataFrame, rules: Rules) -> DataFrame:
    """Return each row's wind direction key and speed, filling gaps from adjacent rows."""
    df = _with_wind(drop_missing(staging), winds, rules)
    filled = gapfill.fill_from_neighbours(df, scope=rules.fill_scope, **_WIND_FILLS)
    return filled.select("id", "wind_direction_id", "wind_speed")


def fill_measures(staging: DataFrame, rules: Rules) -> DataFrame:
    """Cast the six measures to integers and fill gaps from adjacent rows."""
    filled = gapfill.fill_from_neighbours(
        _cast_measures(staging, rules.fill_scope),
        mean=MEASURES,
        scope=rules.fill_scope,
        half_up=rules.round_half_up,
    )
    return _cap_uv(filled).drop(*rules.fill_scope)


def fill_measures_until_stable(staging: DataFrame) -> DataFrame:
    """Iteratively fill gaps in the six measures from both ends, reporting the `passes` needed."""
    return _cap_uv(gapfill.fill_until_stable(_cast_measures(staging), MEASURES))


def close_wind_gaps(staging: DataFrame) -> DataFrame:
    """Fill gaps of any length in wind direction text and speed within each province."""
    df = drop_missing(staging).select(
        "id",
        normalize_name("province").alias("place"),
        F.expr("nullif(wind_direction, '') AS wind_direction"),
        as_integer("wind_speed").alias("wind_speed"),
    )
    return gapfill.fill_remaining(df, ["wind_direction", "wind_speed"], ["place"]).drop(
        "place"
    )


def _build_rejection(
    staging: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> Column:
    """Build a struct of the row and its first failure's `reason` and `bad_value`; null if valid."""
    column_list = ", ".join(staging.columns)
    cases = (
        f"WHEN {condition} THEN struct({column_list}, '{reason}' AS reason, {name} AS bad_value)"
        for reason, (name, condition) in checks.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END AS rejection")


def _unpack_rejections(rejections: DataFrame) -> DataFrame:
    return rejections.where("rejection IS NOT NULL").select(
        F.inline(F.array("rejection"))
    )


def _filled(
    keyed: DataFrame, winds: DataFrame, rules: Rules, carry: Sequence[str]
) -> DataFrame:
    """Cast and gap-fill all keyed rows, flagging invalid ones with `is_rejected`."""
    typed = _with_wind(keyed, winds, rules).withColumns(
        {
            "is_rejected": F.expr(
                " OR ".join(cond for _, cond in _REJECTION_CHECKS.values())
            ),
            "scope": F.struct(*rules.fill_scope),
            "place": normalize_name("province"),
            "time_record": F.col("capture_time"),
            "date_record": F.col("record_key"),
            "date_forecast": F.col("forecast_key"),
            "accumulation": as_amount(or_default("accumulation", "0")),
            **{name: as_integer(name) for name in MEASURES},
        }
    )
    filled = gapfill.fill_from_neighbours(
        typed.selectExpr(
            *CLEANED_SCHEMA, *carry, "is_rejected", "scope", "place", "lacks_wind"
        ),
        mean=MEASURES,
        scope=["scope"] if rules.fill_scope else [],
        half_up=rules.round_half_up,
        **_WIND_FILLS,
    )
    if rules.close_wind_gaps:
        filled = gapfill.fill_remaining(
            filled, ["wind_direction_id", "wind_speed"], ["place"]
        )
    return _cap_uv(filled).selectExpr(*CLEANED_SCHEMA, *carry, "is_rejected")


def _with_dimension_keys(
    staging: DataFrame, dims: Dimensions, rules: Rules
) -> DataFrame:
    df = dimensions.with_province_id(staging, dims.provinces)
    df = _with_dates(df, dims.dates, rules)
    return dimensions.with_description_id(df, dims.descriptions)


def _with_dates(staging: DataFrame, dates: DataFrame, rules: Rules) -> DataFrame:
    df = dimensions.with_capture_defaults(staging, rules.now)
    return dimensions.with_date_keys(
        df, dates, record_key="capture_date", forecast_key="date_forecast"
    )


def _with_wind(df: DataFrame, winds: DataFrame, rules: Rules) -> DataFrame:
    df = dimensions.with_wind_direction_id(df, winds, rules.longest_wind_match)
    return df.withColumns(
        {
            "lacks_wind": is_missing("wind_direction"),
            "wind_speed": as_integer("wind_speed"),
        }
    )


def _cast_measures(staging: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    measure_cols = (as_integer(name).alias(name) for name in MEASURES)
    return drop_missing(staging).select("id", *scope, *measure_cols)


def _cap_uv(df: DataFrame) -> DataFrame:
    """Cap the UV index. Apply after gap filling so that averages use the uncapped values."""
    return df.withColumn("uv_index", gapfill.cap_upper("uv_index", MAX_UV_INDEX))
