"""Column expressions that parse scraped forecast text into landing file fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import two_digits
from skyledger.functions.text import Text, column

# Maps each rainfall unit suffix to the power of ten that converts it to millimetres.
_MILLIMETRE_EXPONENTS = {"cm": 1, "dm": 2, " m": 3}


def extract_digits(text: Text, signed: bool = False) -> Column:
    """Concatenate all decimal digits in the text, or return null if there are none.

    This drops signs and decimal points. With `signed`, extract the first number and preserve both.
    """
    if signed:
        normalized = F.translate(text, "\N{MINUS SIGN}", "-")
        number = F.regexp_extract(normalized, r"-?[0-9]+(?:\.[0-9]+)?", 0)
    else:
        number = F.regexp_replace(text, r"\P{Nd}+", "")
    return F.nullif(number, F.lit(""))


def digits_to_number(text: Text) -> Column:
    """Concatenate the text's ASCII digits and cast to double; null if there are none."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("double")


def signed_value(text: Text) -> Column:
    """Parse the text's first number, including sign and decimals; null if there is none."""
    return extract_digits(text, signed=True).try_cast("double")


def hour_to_24h(text: Text) -> Column:
    """Convert an hour such as `1 PM` to `13:00`; null unless it matches `<1-12> <AM|PM>`."""
    text = column(text)
    hour = F.substring_index(text, " ", 1).try_cast("int") % 12
    hour += F.when(text.endswith("PM"), 12).otherwise(0)
    formatted = F.concat(two_digits(hour), F.lit(":00"))
    return F.when(text.rlike(r"^(?:0?[1-9]|1[0-2]) [AP]M\z"), formatted)


def split_wind(text: Text) -> tuple[Column, Column]:
    """Split a reading such as `NE 12 km/h` into direction and speed; missing parts are null."""
    tokens = F.split(F.nullif(column(text), F.lit("")), " ", 3)
    return F.get(tokens, 0), F.get(tokens, 1)


def to_millimetres(text: Text) -> Column:
    """Convert rainfall such as `0.5 cm` to millimetres and drop the unit.

    A non-numeric amount in cm, dm or m gives null. Values with unrecognized units are unchanged.
    """
    text = column(text)
    amount = F.substring_index(text, " ", 1)
    result = F.when(text.endswith("mm"), amount)
    for suffix, exponent in _MILLIMETRE_EXPONENTS.items():
        result = result.when(
            text.endswith(suffix), _shift_decimal_point(amount, exponent)
        )
    return result.otherwise(text)


def or_null_word(text: Text) -> Column:
    """Replace null with the string `null`, so later landing file fields keep their positions."""
    return F.coalesce(text, F.lit("null"))


def landing_file_name(heading: Text, time: Text, date: Text) -> Column:
    """Build the landing file name for a crawl."""
    name = F.concat_ws("_", F.lit("Crawl"), or_null_word(heading), time, date)
    return F.concat(F.replace(name, F.lit(":"), F.lit("_")), F.lit(".csv"))


def _shift_decimal_point(number: Column, places: int) -> Column:
    """Multiply by a power of ten using string operations, which is exact at any precision."""
    decimal_point = F.when(number.contains("."), "").otherwise(".")
    padded = F.concat(number, decimal_point, F.lit("0" * (places + 1)))
    shifted = F.regexp_replace(padded, rf"\.([0-9]{{{places}}})", "$1.")
    trimmed = F.regexp_replace(shifted, r"^0+(?=[0-9])|(?<=[0-9])0+\z", "")
    return F.when(number.rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), trimmed)
