"""Date and time expressions that do not depend on the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_from_unix_date,
    date_sub,
    floor,
    next_day,
    sin,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
_DAYS_PER_CYCLE = 365.25
_FRIDAY, _SATURDAY = 4, 5


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_start(date: Column, first_day: str = "Monday") -> Column:
    """Return the latest ``first_day`` on or before the date."""
    return next_day(date_sub(date, 7), first_day)


def is_weekend_night(date: Column) -> Column:
    """Return whether the date is a Friday or Saturday night."""
    return weekday(date).isin(_FRIDAY, _SATURDAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def annual_fourier_terms(date: Column) -> dict[str, Column]:
    """Return sine and cosine features that together model annual seasonality of any phase."""
    angle = unix_date(date) * (2 * math.pi / _DAYS_PER_CYCLE)
    return {"season_sin": sin(angle), "season_cos": cos(angle)}
