"""Time-bounded lookback over each key's events, partitioned by calendar day.

Each day is a separate group that includes overlap rows from the end of the previous day, so a hot
key is spread across as many tasks as it has days. Only days that are still too large are sliced by
:mod:`cardwatch.operators.groups`. For other keys, all days are co-located in one task, which
improves shuffle compression.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    unix_date,
    when,
)

from cardwatch.functions.clock import to_calendar_date
from cardwatch.operators.groups import (
    Sampler,
    find_hot_keys,
    lag_name,
    split_large_groups,
    with_lags,
    with_lags_in_slices,
)
from cardwatch.operators.sizes import partition_count

DAY = "_day"
# Shuffle partitioning column, used together with the key. Null if one task has all the key's events.
HOT_DAY = "_busy_day"
_DAY_OFFSET = "_days_ahead"


def days_in_horizon(time: str, horizon: timedelta, period_days: int = 1) -> Column:
    """Return the epoch days an event affects: its own day, then later days within ``horizon``.

    With ``period_days``, days are bucketed into periods of that length, identified by first day.
    """
    event_day = unix_date(to_calendar_date(time))
    horizon_end = col(time) + lit(horizon)
    first_day = event_day - pmod(event_day, period_days)
    return sequence(
        first_day, unix_date(to_calendar_date(horizon_end)), lit(period_days)
    )


def _explode_days(rows: DataFrame, days: Column) -> DataFrame:
    return rows.select("*", posexplode(days).alias(_DAY_OFFSET, DAY))


def separate_large_days(
    rows: DataFrame, key: str, days: Column, sampler: Sampler | None
) -> tuple[DataFrame, DataFrame | None]:
    """Explode rows over ``days`` (own day first) and split into small and large key-day groups."""
    day_sampler = sampler and (lambda fraction: _explode_days(sampler(fraction), days))
    return split_large_groups(_explode_days(rows, days), [key, DAY], day_sampler)


def drop_overlap_rows(rows: DataFrame) -> DataFrame:
    """Drop the overlap rows that :func:`separate_large_days` copied into later days."""
    return rows.where(col(_DAY_OFFSET) == 0).drop(_DAY_OFFSET, DAY)


def previous(field: str, steps: int = 1) -> Column:
    """Return the column added by :func:`with_previous` for ``field`` lagged by ``steps``."""
    return col(lag_name(field, steps))


def with_previous(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    depth: int,
    horizon: timedelta,
    sampler: Sampler | None = None,
    sorts: int = 1,
    key_sampler: Sampler | None = None,
) -> DataFrame:
    """Add lag columns with the ``fields`` of the previous ``depth`` events for the same key.

    ``order`` is the timestamp column followed by tie-breakers. Previous events within ``horizon``
    are always found; older ones may be null. Rows with a null key or timestamp pass through with
    null lags. A downstream window partitioned by ``key`` and ``HOT_DAY`` can reuse the shuffle;
    ``sorts`` counts all windows that share it, so that partitions are sized to fit in memory.
    With a ``key_sampler``, which only needs to return the key column, full rows are sampled only
    if some key is too large for one task.
    """
    time = order[0]
    has_key_and_time = isnotnull(key) & isnotnull(time)
    # Distribute rows with a null key or timestamp by hash so they do not form one large group.
    days = when(has_key_and_time, days_in_horizon(time, horizon)).otherwise(
        array(F.hash(*order))
    )
    is_hot, tasks = find_hot_keys(rows, key, key_sampler or sampler)
    if tasks > 1:
        small, large = separate_large_days(rows, key, days, sampler)
    else:
        small, large = _explode_days(rows, days), None
    keyed = small.withColumn(HOT_DAY, when(is_hot | ~has_key_and_time, col(DAY)))
    shuffled = keyed.repartition(partition_count(rows, sorts), key, HOT_DAY)
    lagged = with_lags(shuffled, [key, DAY, HOT_DAY], order, fields, depth)
    if large is not None:
        sliced = with_lags_in_slices(large, [key, DAY], order, fields, depth)
        salt = when(is_hot | ~has_key_and_time, F.hash(*order))
        lagged = lagged.unionByName(sliced.withColumn(HOT_DAY, salt))
    lag_names = [
        lag_name(field, steps) for field in fields for steps in range(1, depth + 1)
    ]
    masked_lags = {name: when(has_key_and_time, col(name)) for name in lag_names}
    return drop_overlap_rows(lagged).withColumns(masked_lags)
