"""Helpers for month keys used as job parameters. A month key is the first day of the month."""

from calendar import monthrange
from datetime import date, timedelta

# Monthly landing files are named movies_<first day>_<last day>.json, with dates as YYYY-MM-DD.
LANDING_PREFIX = "movies_"
LANDING_SUFFIX = ".json"


def month_key(value: date | str) -> date:
    """Parse ``value`` as a month key, raising ``ValueError`` unless it is the first day of a month."""
    month = date.fromisoformat(value) if isinstance(value, str) else value
    if month.day != 1:
        raise ValueError(f"a month is named by its first day, not by {month}")
    return month


def previous_month(day: date) -> date:
    """Return the last complete month before ``day``."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def month_range(first: date | str, last: date | str) -> list[date]:
    """Return every month from ``first`` to ``last``, inclusive."""
    start, end = (
        month.year * 12 + month.month - 1
        for month in (month_key(first), month_key(last))
    )
    if start > end:
        raise ValueError(f"the first month {first} lies after the last month {last}")
    return [date(index // 12, index % 12 + 1, 1) for index in range(start, end + 1)]


def file_name(month: date) -> str:
    """Return the landing file name for ``month``."""
    _, last_day = monthrange(month.year, month.month)
    return f"{LANDING_PREFIX}{month}_{month.replace(day=last_day)}{LANDING_SUFFIX}"
