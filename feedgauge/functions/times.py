"""Column expressions for UTC dates, 15-minute slots and their display labels."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT = timedelta(minutes=15)
SLOT_SECONDS = int(SLOT.total_seconds())
DAY_SECONDS = 86_400


def utc_date(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Test whether `day` is in `dates`, using ISO strings as PySpark cannot convert early years."""
    return day.isin([d.isoformat() for d in dates])


def day_start(day: Column | str, days_later: int = 0) -> Column:
    """Return the timestamp of UTC midnight on `day`, offset by `days_later` days."""
    return F.timestamp_seconds(
        (F.unix_date(day).cast("long") + days_later) * DAY_SECONDS
    )


def slot_start(
    timestamp: Column | str = "event_time", width: timedelta = SLOT
) -> Column:
    """Truncate a timestamp to the start of its slot. Slots are half-open: [start, end)."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(int(width.total_seconds())))
    )


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS))


def time_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC time of day, e.g. `08:15`."""
    minute_of_day = F.floor(second_of_day(timestamp) / 60)
    return F.format_string("%02d:%02d", F.floor(minute_of_day / 60), minute_of_day % 60)


def slot_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC date and time, e.g. `2022-10-02 08:15`."""
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit(" "), time_label(timestamp)
    )


def weekday_label(day: Column | str) -> Column:
    """Format a date as a chart label, e.g. `Sat 01/10`."""
    return F.date_format(day, "EEE dd/MM")


def date_label(day: Column | str) -> Column:
    """Format a date for a report heading, e.g. `01/10/2022`."""
    return F.date_format(day, "dd/MM/yyyy")
