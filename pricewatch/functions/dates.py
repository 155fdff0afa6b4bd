"""Date helpers for the day-first format used by the feed and ledgers."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    lit,
    rlike,
    substring_index,
    trunc,
    weekday,
    when,
)

from pricewatch.functions import ColumnOrName

_DAY_FIRST = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_SATURDAY = 5


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a ``d/M/yyyy`` date, returning null unless the entire string is a valid date.

    The parts are reordered and cast rather than parsed by pattern, so that the result does not
    depend on the session's parser policy or time zone.
    """
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    day = substring_index(text, "/", 1)
    year_first = concat_ws("-", year, month, day)
    return when(rlike(text, lit(_DAY_FIRST)), year_first.try_cast("date"))


def format_day_first(day: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy``."""
    return date_format(day, "dd/MM/yyyy")


def day_first_variants(day: date) -> list[str]:
    """Return all day-first strings for ``day``, so rows can be filtered without parsing dates."""
    days = {str(day.day), f"{day.day:02}"}
    months = {str(day.month), f"{day.month:02}"}
    return sorted(f"{d}/{m}/{day.year:04}" for d in days for m in months)


def date_literals(days: Iterable[date]) -> str:
    """Format dates as a list of SQL literals.

    Dates with a mistyped, very early year may shift if passed as Python date objects.
    """
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days) or "NULL"


def run_date(as_of: date | None = None) -> date:
    """Return ``as_of`` or today. Resolving it once keeps a run consistent across midnight."""
    return as_of or date.today()


def month_start(day: ColumnOrName = "snapshot_date") -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def week_start(day: ColumnOrName = "snapshot_date") -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def is_weekend(day: ColumnOrName = "snapshot_date") -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= _SATURDAY
