"""Exact aggregates over a trailing time window for each event.

For an event at time ``t``, the window holds the events with the same key in ``(t - span, t]``.
Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, each
measure adds marker columns to the events and derives its value from running aggregates of those
markers, so the cost is independent of the number of events per window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from cardwatch.functions.clock import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from cardwatch.operators.groups import Sampler
from cardwatch.operators.joins import skewed_lookup
from cardwatch.operators.timeline import (
    DAY,
    days_in_horizon,
    drop_overlap_rows,
    separate_large_days,
)

_CLOCK = "_clock"
# Each period overlaps the previous one by one horizon, so it should be several horizons long. The
# longest period has 691,200 seconds, few enough for one task to process however hot the key is.
_HORIZONS_PER_PERIOD, _MAX_PERIOD_DAYS = 8, 8


def _until(
    aggregate: Column, group_keys: Sequence[str], offset: timedelta = timedelta(0)
) -> Column:
    """Return a running aggregate from the start of the group up to ``offset`` before each event."""
    window = Window.partitionBy(*group_keys).orderBy(_CLOCK)
    return aggregate.over(
        window.rangeBetween(Window.unboundedPreceding, -timedelta_to_micros(offset))
    )


def _net_running_total(
    entry_col: str, exit_col: str, group_keys: Sequence[str], span: timedelta
) -> Column:
    """Return the running total that has entered the window minus the total that has exited."""
    entered = _until(F.sum(entry_col), group_keys)
    exited = _until(F.sum(exit_col), group_keys, span)
    return coalesce(entered, lit(0)) - coalesce(exited, lit(0))


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``column`` over the trailing ``span``, output as the column ``name``."""

    name: str
    column: str
    span: timedelta

    def marks(self, group_keys: Sequence[str]) -> dict[str, Column]:
        """Return the marker columns that hold each event's contribution."""
        raise NotImplementedError

    def value(self, group_keys: Sequence[str]) -> Column:
        """Return the expression that computes the measure from its marker columns."""
        raise NotImplementedError

    def condense(self, rows: DataFrame, timestamp_keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate events per group and timestamp, preserving the combined marker values."""
        raise NotImplementedError

    def combine(self, marker: str) -> Column:
        """Return the aggregate that combines a marker's values at the same timestamp."""
        return F.sum(marker)


class Total(Measure):
    """The sum of non-null values, or 0 if there are none."""

    def marks(self, group_keys):
        return {f"_{self.name}_part": col(self.column)}

    def value(self, group_keys):
        return _net_running_total(
            f"_{self.name}_part", f"_{self.name}_part", group_keys, self.span
        )

    def condense(self, rows, timestamp_keys):
        return rows.groupBy(*timestamp_keys).agg(F.sum(self.column).alias(self.column))


class DistinctCount(Measure):
    """The number of distinct non-null values.

    A value enters the window at an event if it did not occur in the preceding span, and exits one
    span after an event if it does not recur within that span.
    """

    def marks(self, group_keys):
        value_window = Window.partitionBy(*group_keys, self.column).orderBy(_CLOCK)

        def flag_gap(neighbour_time: Column) -> Column:
            within_span = F.abs(
                neighbour_time.over(value_window) - col(_CLOCK)
            ) < timedelta_to_micros(self.span)
            return when(isnull(self.column) | within_span, 0).otherwise(1)

        return {
            f"_{self.name}_enters": flag_gap(lag(_CLOCK)),
            f"_{self.name}_leaves": flag_gap(lead(_CLOCK)),
        }

    def value(self, group_keys):
        return _net_running_total(
            f"_{self.name}_enters", f"_{self.name}_leaves", group_keys, self.span
        )

    def condense(self, rows, timestamp_keys):
        return rows.select(*timestamp_keys, self.column).distinct()


class LastDifferentTime(Measure):
    """The latest timestamp in the window with a value different from the current event's, if any.

    Values must not be null.
    """

    def marks(self, group_keys):
        window = Window.partitionBy(*group_keys).orderBy(_CLOCK)
        changed = lag(self.column).over(window) != col(self.column)
        return {f"_{self.name}_seen": when(changed, lag(_CLOCK).over(window))}

    def value(self, group_keys):
        last_seen = _until(F.max(f"_{self.name}_seen"), group_keys)
        return when(
            col(_CLOCK) - last_seen < timedelta_to_micros(self.span),
            from_epoch_micros(last_seen),
        )

    def condense(self, rows, timestamp_keys):
        extremes = array(F.min(self.column), F.max(self.column)).alias("_extremes")
        pairs = rows.groupBy(*timestamp_keys).agg(extremes)
        return pairs.select(*timestamp_keys, explode("_extremes").alias(self.column))

    def combine(self, marker):
        return F.max(marker)


def _aggregate_markers_by_time(
    rows: DataFrame, group_keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Return one marker row per group and timestamp: at most 86,400 a day at second precision."""
    timestamp_keys = [*group_keys, _CLOCK]
    marker_dfs, aggregates = [], []
    for measure in measures:
        markers = measure.marks(group_keys)
        marker_dfs.append(
            measure.condense(rows, timestamp_keys)
            .withColumns(markers)
            .select(*timestamp_keys, *markers)
        )
        aggregates += [measure.combine(marker).alias(marker) for marker in markers]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), marker_dfs
    )
    return unioned.groupBy(*timestamp_keys).agg(*aggregates)


def with_trailing_measures(
    rows: DataFrame,
    key: str,
    time: str,
    measures: Sequence[Measure],
    sampler: Sampler | None = None,
) -> DataFrame:
    """Add the ``measures`` to every event. ``key`` and ``time`` must not be null.

    Each key's events are processed in periods of whole days, with overlap rows copied from just
    before each period; for spans of up to a day, at most about one event in eight is copied. A
    normal period needs one shuffle. A period too large for one task is pre-aggregated by
    timestamp, and the measures are computed on those rows and joined back.
    """
    group_keys = [key, DAY]
    horizon = max(measure.span for measure in measures)
    markers = {
        name: marker
        for measure in measures
        for name, marker in measure.marks(group_keys).items()
    }
    values = {measure.name: measure.value(group_keys) for measure in measures}

    target_days = math.ceil(_HORIZONS_PER_PERIOD * horizon / timedelta(days=1))
    periods = days_in_horizon(time, horizon, min(max(target_days, 1), _MAX_PERIOD_DAYS))
    with_micros = rows.withColumn(_CLOCK, epoch_micros(time))
    small, large = separate_large_days(with_micros, key, periods, sampler)
    result = (
        small.repartition(*group_keys)
        .withColumns(markers)
        .withColumns(values)
        .drop(*markers)
    )
    if large is not None:
        per_timestamp = (
            _aggregate_markers_by_time(large, group_keys, measures)
            .withColumns(values)
            .drop(*markers)
        )
        result = result.unionByName(
            skewed_lookup(large, per_timestamp, [*group_keys, _CLOCK])
        )
    return drop_overlap_rows(result).drop(_CLOCK)
