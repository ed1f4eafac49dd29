"""Date and time arithmetic in UTC, independent of the session time zone. Timestamp arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS = 1_000_000


def _floor_to_periods(micros: str, period_seconds: int) -> Column:
    period_micros = period_seconds * _MICROS
    return F.expr(f"({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L")


def period_index(timestamp: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return _floor_to_periods(f"unix_micros({timestamp})", period_seconds)


def minutes_between(start: str, end: str) -> Column:
    """Return the whole minutes from `start` to `end`, rounded toward negative infinity."""
    return _floor_to_periods(f"(unix_micros({end}) - unix_micros({start}))", MINUTE)


def add_seconds(timestamp: str, seconds: int) -> Column:
    """Add elapsed seconds to the timestamp."""
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) + {seconds * _MICROS}L)")


def minute_start(timestamp: str) -> Column:
    """Truncate the timestamp to the minute."""
    return F.timestamp_seconds(period_index(timestamp, MINUTE) * MINUTE)


def date_of(timestamp: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(timestamp: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(date_of(timestamp), "week")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(timestamp), "month")
