"""Date parsing and calendar arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches exactly M/d/yyyy in ASCII digits. Year zero is rejected.
_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# A fiscal year starts on April 1 and is identified by its starting calendar year.
_FISCAL_START_MONTH = 4


def day(value: date) -> Column:
    """Build a date literal from an ISO string, independent of the JVM's time zone and calendar."""
    return F.expr(f"DATE '{value.isoformat()}'")


def parse_date(column: str) -> Column:
    """Parse ``column`` as ``M/d/yyyy``, returning null for other formats or invalid dates.

    Reordering the parts for a cast is faster than a date formatter, and does not depend on the
    session's time parser policy.
    """
    iso_text = f"right({column}, 4) || '-' || replace(substring_index({column}, '/', 2), '/', '-')"
    return F.expr(
        f"if({column} RLIKE r'{_MONTH_DAY_YEAR}', try_cast({iso_text} AS date), NULL)"
    )


def quarter_end(value: Column | str) -> Column:
    """Return the last day of the calendar quarter containing ``value``."""
    return F.last_day(F.add_months(F.trunc(value, "quarter"), 2))


def fiscal_year(value: Column | str) -> Column:
    """Return the fiscal year containing ``value``."""
    return F.year(F.add_months(value, 1 - _FISCAL_START_MONTH))


def fiscal_year_start(year: Column) -> Column:
    """Return the first day of the given fiscal year."""
    return F.make_date(year, F.lit(_FISCAL_START_MONTH), F.lit(1))
