"""Date arithmetic. Timestamps are timezone-naive, so the session time zone has no effect."""

import calendar
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def month_ends(start: date, end: date) -> tuple[date, ...]:
    """Return the last day of each month from ``start``'s month to ``end``'s, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return tuple(month_end(add_months(start, offset)) for offset in range(num_months))


def noon(day: date) -> datetime:
    """Return noon on ``day``, which is used as the run time for a scoring date."""
    return datetime.combine(day, time(12))


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_day(column: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return F.col(column).cast("date")


def start_of_day(day: Column) -> Column:
    """Cast a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def is_in_prior_year(column: str, as_of: date) -> Column:
    """Check whether a date is in the twelve calendar months before ``as_of`` (exclusive)."""
    return (to_day(column) >= add_months(as_of, -12)) & (to_day(column) < as_of)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, with six fractional digits if non-zero."""
    text = timestamp.cast("string")
    padded = F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    return F.when(text.contains("."), padded).otherwise(text)
