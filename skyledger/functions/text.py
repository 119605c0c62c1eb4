"""Column expressions that parse keys, numbers and names from staged text.

Patterns end in `\\z` because `$` would also accept a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str


def column(text: Text) -> Column:
    """Resolve a column name to a Column; return a Column unchanged."""
    return F.col(text) if isinstance(text, str) else text


def is_missing(text: Text) -> Column:
    """Check whether the text is null or empty. Whitespace does not count as missing."""
    return F.coalesce(text, F.lit("")) == ""


def is_digits(text: Text) -> Column:
    """Check whether the text consists only of ASCII digits."""
    return column(text).rlike(r"^[0-9]+\z")


def is_key(text: Text) -> Column:
    """Check whether the text is an already resolved dimension key (1 to 18 digits)."""
    return column(text).rlike(r"^[0-9]{1,18}\z")


def as_key(text: Text) -> Column:
    """Parse the text as a bigint dimension key; null if invalid."""
    return F.when(is_key(text), column(text).try_cast("bigint"))


def as_integer(text: Text) -> Column:
    """Parse 1 to 9 digits with an optional minus sign as an integer; null if invalid."""
    text = column(text)
    return F.when(text.rlike(r"^-?[0-9]{1,9}\z"), text.try_cast("int"))


def as_amount(text: Text) -> Column:
    """Parse a plain decimal to two places, rounding half away from zero; null if invalid."""
    text = column(text)
    return F.when(
        text.rlike(r"^-?[0-9]{1,7}(\.[0-9]+)?\z"), text.try_cast("decimal(10,2)")
    )


def or_default(text: Text, default: str) -> Column:
    """Replace null or empty text with `default`."""
    return F.when(is_missing(text), default).otherwise(column(text))


def normalize_name(text: Text) -> Column:
    """Lowercase and trim a place name for comparison."""
    return F.trim(F.lower(text))


def extract_province(heading: Text) -> Column:
    """Extract the second part of a `District, Province` heading; null if it has only one part."""
    heading = column(heading)
    province = F.split_part(heading, F.lit(", "), F.lit(2))
    # An empty second part is kept only if a non-empty part follows it.
    return F.when((province != "") | heading.rlike(r"(?s)(?:, )++."), province)
