"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from dataclasses import dataclass
from datetime import MAXYEAR, UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def _floor_micros(ts: str, step: timedelta) -> str:
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(step)}))"


def floor_time(ts: str, step: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``step`` since the epoch."""
    return F.expr(f"timestamp_micros({_floor_micros(ts, step)})")


def ceil_time(ts: str, step: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``step`` since the epoch."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {to_micros(step)}))"
    )


def shift_time(ts: str, offset: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, regardless of daylight saving time."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) + {to_micros(offset)})")


def time_between(start: str, end: str, unit: timedelta) -> Column:
    """Return ``end`` minus ``start`` as a fractional number of units."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {to_micros(unit)}")


def time_steps(start: str, end_excl: str, step: timedelta) -> Column:
    """Generate an array of timestamps in ``[start, end_excl)`` at intervals of ``step``."""
    epoch_micros = f"sequence(unix_micros({start}), unix_micros({end_excl}) - 1, {to_micros(step)})"
    return F.expr(
        f"IF({start} < {end_excl}, transform({epoch_micros}, t -> timestamp_micros(t)), array())"
    )


def utc_date(ts: str) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(ts, DAY)} div {to_micros(DAY)}))"
    )


def utc_hour(ts: str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return F.expr(f"pmod(unix_micros({ts}), {to_micros(DAY)}) div {to_micros(HOUR)}")


@dataclass(frozen=True)
class Period:
    """A range of UTC dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("a period needs both a start and an end date")
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def since(cls, start: date) -> Self:
        """Create an open-ended period beginning on ``start``."""
        return cls(start, date(MAXYEAR, 1, 1))

    def spanning(self, other: Self) -> Self:
        """Return the shortest period that covers both this period and ``other``."""
        return type(self)(min(self.start, other.start), max(self.end, other.end))

    def contains(self, ts: str) -> Column:
        """Build a simple timestamp range predicate that Spark can push down to the scan."""
        return (F.col(ts) >= midnight(self.start)) & (
            F.col(ts) < midnight(self.end + DAY)
        )

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [self.start + n * DAY for n in range((self.end - self.start).days + 1)]


# Default periods: the full study range, and the major 2023 depeg used for replays.
STUDY_PERIOD = Period(date(2023, 1, 1), date(2025, 12, 31))
DEPEG_MONTH = Period(date(2023, 3, 1), date(2023, 3, 31))
DEPEG_DAYS = Period(date(2023, 3, 10), date(2023, 3, 14))
