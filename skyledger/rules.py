"""Per-deployment settings for parsing, cleaning and publishing forecasts."""

from dataclasses import dataclass, field
from datetime import datetime

# Forecast hours per crawl. Also limits the cards kept per crawl and the lines loaded per file.
HORIZON_HOURS = 24
MAX_UV_INDEX = 11
# SQL predicate fragment. Temperatures outside this range are treated as invalid readings.
VALID_TEMPERATURE_RANGE = "BETWEEN -50 AND 60"


@dataclass(frozen=True)
class Rules:
    """Settings that affect results. The defaults preserve the legacy behaviour.

    Attributes:
        now: fallback for a missing capture time or date.
        twelve_hour_clock: format capture times with hours 01 to 12, matching older files.
        keep_signs: parse `-3°` as -3 and `1.5` as 1.5, instead of keeping only their digits.
        fill_scope: staging columns to group by when imputing missing values.
        round_half_up: round imputed means half away from zero instead of half to even.
        longest_wind_match: resolve a wind direction by longest substring match, not lowest id.
        close_wind_gaps: fill wind gaps of any length from the province's other rows.
        english_fallback: publish a dimension member's English name if it has no localized name.
        loaded_dates_only: publish only the forecast dates in the current batch, so the cost of a
            run does not grow with the history.
        own_daily_description: use the most frequent description per day, instead of the most
            frequent one in the whole snapshot.
    """

    now: datetime = field(default_factory=datetime.now)
    twelve_hour_clock: bool = False
    keep_signs: bool = False
    fill_scope: tuple[str, ...] = ()
    round_half_up: bool = False
    longest_wind_match: bool = False
    close_wind_gaps: bool = False
    english_fallback: bool = False
    loaded_dates_only: bool = False
    own_daily_description: bool = False
