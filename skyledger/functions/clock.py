"""Column expressions for dates and times of day.

Forecast times are local and timezone-naive. Spark's timestamp functions apply the session time zone
and its DST rules, so arithmetic is done on hours and seconds since the Unix epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import Text, column

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600

_WHOLE_HOURS = [f"{hour:02d}:00" for hour in range(HOURS_PER_DAY)]
# Day-month-year with and without zero padding; the first is the default output format.
_DATE_FORMATS = ("dd-MM-yyyy", "d-MM-yyyy", "dd-M-yyyy", "d-M-yyyy")


def is_whole_hour(text: Text) -> Column:
    """Check whether the text is a whole hour from `00:00` to `23:00`."""
    return column(text).isin(_WHOLE_HOURS)


def is_time_of_day(text: Text) -> Column:
    """Check whether the text is a valid 24-hour `HH:mm:ss` time."""
    return column(text).rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def epoch_hour(date: Text, time: Text) -> Column:
    """Convert a date and a time starting with `HH` to hours since the epoch."""
    return F.unix_date(date).cast("bigint") * HOURS_PER_DAY + _extract_time_field(
        time, 1
    )


def epoch_second(date: Text, time: Text) -> Column:
    """Convert a date and an `HH:mm:ss` time to seconds since the epoch."""
    minutes = epoch_hour(date, time) * 60 + _extract_time_field(time, 4)
    return minutes * 60 + _extract_time_field(time, 7)


def timestamp_from_epoch_seconds(seconds: Text) -> Column:
    """Convert seconds since the epoch to a `timestamp_ntz`."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def timestamp_from_epoch_hours(hours: Text) -> Column:
    """Convert hours since the epoch to a `timestamp_ntz`."""
    return timestamp_from_epoch_seconds(column(hours) * SECONDS_PER_HOUR)


def truncate_to_hour(timestamp: Text) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    midnight = column(timestamp).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(timestamp), midnight)


def format_time(timestamp: Text, twelve_hour: bool = False) -> Column:
    """Format a timestamp as `HH:mm:ss`. With `twelve_hour`, use hours 01 to 12 without AM/PM."""
    hour = (F.hour(timestamp) + 11) % 12 + 1 if twelve_hour else F.hour(timestamp)
    return F.concat_ws(
        ":", *map(two_digits, (hour, F.minute(timestamp), F.second(timestamp)))
    )


def two_digits(number: Column) -> Column:
    """Format a number below 100 as a zero-padded two-digit string."""
    return F.lpad(number.cast("string"), 2, "0")


def format_date(date: Text, pattern: str = _DATE_FORMATS[0]) -> Column:
    """Format a date, or the date part of a timestamp, as `dd-MM-yyyy` by default."""
    return F.date_format(column(date).cast("date"), pattern)


def date_format_variants(date: Text) -> Column:
    """Return an array of the date in every accepted day-month-year format, padded and unpadded."""
    return F.array(*(format_date(date, pattern) for pattern in _DATE_FORMATS))


def _extract_time_field(time: Text, position: int) -> Column:
    return F.substring(time, position, 2).try_cast("int")
