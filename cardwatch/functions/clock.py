"""Date and ``timestamp_ntz`` helpers. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, when

# Sentinel end date for the current version of a record.
OPEN_END_DATE = date(5999, 12, 31)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would depend on the session time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return _to_column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return trunc(to_calendar_date(time), "week")


def timedelta_to_micros(interval: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return interval // _MICROSECOND


def epoch_micros(time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00:00."""
    seconds = (_to_column(time) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`epoch_micros`."""
    return timestamp_ntz_literal(_EPOCH) + lit(_MICROSECOND) * micros


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of whole seconds from ``earlier`` to ``later``."""
    return (_to_column(later) - _to_column(earlier)).cast("long")


def is_within_interval(
    earlier: Column | str, later: Column | str, interval: timedelta
) -> Column:
    """Check whether ``later - earlier`` is strictly less than ``interval``."""
    return _to_column(later) - _to_column(earlier) < lit(interval)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid. A plain cast would also accept ``2024-3``."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an optionally space-padded ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    pattern = rf"\A *{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} *\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
