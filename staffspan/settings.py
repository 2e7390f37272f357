"""Reporting periods and default job parameters."""

from dataclasses import dataclass
from datetime import date, timedelta


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month ``offset`` months after ``day``."""
    return month_start(day, offset + 1) - timedelta(days=1)


def latest_month_end(day: date) -> date:
    """Return the latest month end on or before ``day``."""
    return day if day == month_end(day) else month_end(day, -1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range, which is empty if ``end`` is before ``start``."""

    start: date
    end: date

    @classmethod
    def until(cls, end: date) -> "Period":
        return cls(date.min, end)

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        if self.end < self.start:
            return []
        num_months = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [month_start(self.start, offset) for offset in range(num_months)]


ALL_TIME = Period(date.min, date.max)

# The program's date range, which the daily table covers.
CALENDAR = Period(date(2021, 1, 1), date(2027, 12, 31))

# Cutoff date for accumulating months of term service.
ACCUMULATION_CUTOFF = date(2024, 2, 26)

# Maximum gap for term service to still count as continuous.
ALLOWED_GAP_DAYS = 60

# Country suffix of every work address.
COUNTRY = "Canada"
