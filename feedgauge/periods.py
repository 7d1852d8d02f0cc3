"""Date range and timestamp helpers. All dates and times in the library are in UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates, empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def day(cls, day: date) -> Period:
        """Create a single-day period."""
        return cls(day, day)

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Create a period of `days` days ending on `last`, inclusive."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read `2022-09-21..2022-09-27`, or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def before(self, days: int) -> Period:
        """Return the period of `days` days immediately preceding this one."""
        return Period.ending(self.first - timedelta(days=1), days)

    def dates(self) -> list[date]:
        """Return all dates in the period, in ascending order."""
        return [
            self.first + timedelta(days=i)
            for i in range((self.last - self.first).days + 1)
        ]

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


def clock_time(value: datetime | str) -> datetime:
    """Normalize a datetime or ISO 8601 string to UTC. Naive values are assumed to be in UTC."""
    timestamp = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), UTC)


def yesterday(clock: datetime) -> date:
    """Return the last complete UTC day as of `clock`."""
    return clock_time(clock).date() - timedelta(days=1)
