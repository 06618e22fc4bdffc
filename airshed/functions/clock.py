"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.columns import as_column

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_FIRST_MONDAY = 4 * DAY


def period_start(seconds: Column | str, period_seconds: int) -> Column:
    """Truncate `seconds` to the start of its epoch-aligned period of length `period_seconds`."""
    return as_column(seconds) - F.pmod(seconds, F.lit(period_seconds))


def week_start(seconds: Column | str) -> Column:
    """Truncate `seconds` to the start of the week (Monday 00:00 UTC)."""
    return period_start(as_column(seconds) - _FIRST_MONDAY, WEEK) + _FIRST_MONDAY


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / DAY).cast("int"))


def date_start(date: Column | str) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return F.unix_date(date).cast("bigint") * DAY


def hour_of_day(seconds: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def day_of_week(seconds: Column | str) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.pmod(as_column(seconds) - _FIRST_MONDAY, F.lit(WEEK)) / DAY).cast(
        "int"
    ) + 1
