"""Fields derived from the position tracker and the position list.

The tracker, list and transactions join on ``position_text``, the exact position number string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffspan.settings import COUNTRY

# A position code is a two-character prefix followed by a number of up to 100 characters.
_CODE_PREFIX_LENGTH = 2
_MAX_NUMBER_LENGTH = 100


def transaction_position_number() -> Column:
    """Return a transaction's position number as a decimal string."""
    return F.col("position_no").cast("string")


def extract_position_number(code: Column | str = "position_code") -> Column:
    """Extract the position number from a position code."""
    return F.substring(code, _CODE_PREFIX_LENGTH + 1, _MAX_NUMBER_LENGTH)


def normalize_position_number(raw_number: Column | str) -> Column:
    """Extract the first digit sequence from free text, without leading zeros; null if absent."""
    return F.nullif(F.regexp_extract(raw_number, "0*([0-9]+)", 1), F.lit(""))


def full_address(country: str = COUNTRY) -> Column:
    return F.concat_ws(", ", "location_address", "city", F.lit(country))


def classification() -> Column:
    """Extract the occupational group, which is the ASCII letters of the class code."""
    return F.regexp_replace("class_code", "[^a-zA-Z]", "")


def creation_status() -> Column:
    """Return 'created' if the tracker row has a non-empty ``position_ref``, else 'planned'."""
    return F.when(F.length("position_ref") > 0, "created").otherwise("planned")


def staffing_status(is_staffed: Column) -> Column:
    return F.when(is_staffed, "staffed").otherwise("vacant")
