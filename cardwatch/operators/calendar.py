"""Date list and range helpers. List sizes are bounded by the date span, not the row count."""

from collections.abc import Collection, Iterable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from cardwatch.functions.clock import to_calendar_date, timestamp_ntz_literal


def distinct_days(df: DataFrame, column: str) -> list[date | None]:
    """Collect the distinct dates in a date or timestamp column, sorted ascending with None last."""
    days = [day for (day,) in df.select(to_calendar_date(column)).distinct().collect()]
    return sorted(days, key=lambda day: (day is None, day))


def consecutive_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Group consecutive integers into inclusive ``(start, end)`` ranges, sorted ascending."""
    unique = set(numbers)
    starts = sorted(number for number in unique if number - 1 not in unique)
    ends = sorted(number for number in unique if number + 1 not in unique)
    return list(zip(starts, ends, strict=True))


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def on_days(column: str, days: Collection[date | None]) -> Column:
    """Match timestamps on any of ``days``, using range predicates to enable file skipping."""

    def to_timestamp(ordinal: int, time_of_day: time) -> Column:
        return timestamp_ntz_literal(
            datetime.combine(date.fromordinal(ordinal), time_of_day)
        )

    predicates = [
        col(column).between(to_timestamp(start, time.min), to_timestamp(end, time.max))
        for start, end in consecutive_ranges(day.toordinal() for day in days if day)
    ]
    return _any_of([*predicates, isnull(column)] if None in days else predicates)
