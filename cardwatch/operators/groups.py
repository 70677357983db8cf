"""Ordered calculations within groups of any size.

A window processes each group in a single task. These operators use a plain window for groups that
fit, and range-partition larger groups into slices along the sort order. Slices are processed in
parallel and exchange only a few boundary rows or subtotals.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cardwatch.operators.joins import lookup
from cardwatch.operators.sizes import partition_count, shuffle_partitions, task_count
from cardwatch.sources.scratch import materialize

# Session config key for the maximum number of rows from one group in a single task.
MAX_GROUP_ROWS = "spark.cardwatch.groups.maxRows"
SAMPLE_SEED = 1

# Samples the given fraction of a DataFrame, possibly without computing all of its rows.
Sampler = Callable[[float], DataFrame]

_DEFAULT_MAX_ROWS = 2_000_000
# Expected sample count for a group at the row limit, enough to estimate its size within 10%.
_SAMPLED_AT_LIMIT = 1_000
# A key is considered hot once it reaches 1% of the row limit.
_SAMPLED_IF_BUSY = 10
_MAX_SALTED_KEYS = _MAX_BUSY_KEYS = 1_000
_GROUP = "_group"
_LARGE = "_large"
_SLICE = "_slice"
_RANK = "_rank"
_BORROWED = "_borrowed"


def _max_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_ROWS)))


def _estimate_group_sizes(
    rows: DataFrame, group: Column, sampler: Sampler | None
) -> DataFrame:
    """Return each sampled group's ``sampled`` row count and the estimated ``tasks`` it needs."""
    limit = _max_rows(rows)
    fraction = min(1.0, _SAMPLED_AT_LIMIT / limit)
    sample = sampler(fraction) if sampler else rows.sample(fraction, SAMPLE_SEED)
    tasks = ceil(count("*") / (fraction * limit)).cast("int").alias("tasks")
    return sample.groupBy(group.alias(_GROUP)).agg(count("*").alias("sampled"), tasks)


def _find_large_groups(
    rows: DataFrame, group: Column, sampler: Sampler | None = None
) -> DataFrame:
    """Return the groups estimated to exceed the row limit, with the ``tasks`` each needs."""
    return (
        _estimate_group_sizes(rows, group, sampler).where("tasks > 1").drop("sampled")
    )


class HotKeys(NamedTuple):
    """A hot-key predicate (``is_busy``) and the ``tasks`` the hottest key needs (0 if none)."""

    is_busy: Column
    tasks: int


def find_hot_keys(rows: DataFrame, key: str, sampler: Sampler | None = None) -> HotKeys:
    """Use a sample to detect keys frequent enough to distribute across several tasks.

    If there are too many to list, every key is treated as hot.
    """
    key_hash = xxhash64(key)
    group_sizes = _estimate_group_sizes(rows, key_hash, sampler)
    frequent = group_sizes.where(
        (col("sampled") >= _SAMPLED_IF_BUSY) | (col("tasks") > 1)
    )
    hot_keys = frequent.orderBy(desc("sampled")).limit(_MAX_BUSY_KEYS + 1).collect()
    if not hot_keys:
        return HotKeys(lit(False), 0)
    if len(hot_keys) > _MAX_BUSY_KEYS:
        return HotKeys(lit(True), hot_keys[0].tasks)
    return HotKeys(key_hash.isin([row[_GROUP] for row in hot_keys]), hot_keys[0].tasks)


def aggregate_by_id(
    rows: DataFrame, key: str, *aggregates: Column, sampler: Sampler | None = None
) -> DataFrame:
    """Run ``groupBy(key).agg(...)``, optimized for a key whose values are mostly unique.

    Map-side aggregation saves nothing for such keys, yet makes each task buffer its whole input.
    The rows are instead shuffled first, with a partition count based on input size. Only hot keys
    are partially aggregated before the shuffle.
    """

    def repartition_and_aggregate(subset: DataFrame) -> DataFrame:
        return (
            subset.repartition(partition_count(rows), key).groupBy(key).agg(*aggregates)
        )

    is_hot, tasks = find_hot_keys(rows, key, sampler)
    if not tasks:
        return repartition_and_aggregate(rows)
    return repartition_and_aggregate(rows.where(~is_hot)).union(
        rows.where(is_hot).groupBy(key).agg(*aggregates)
    )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], sampler: Sampler | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    Group sizes are estimated from a sample regardless of input size. The estimate only affects how
    a group is processed; every row is in exactly one result. If there are two results, both read
    from one materialized copy, so the input is computed only once.
    """
    # A hash is compact and null-safe; a collision only causes a small group to be treated as large.
    key_hash = xxhash64(*keys)
    large = materialize(
        _find_large_groups(rows, key_hash, sampler).select(_GROUP, lit(1).alias(_LARGE))
    )
    if large.isEmpty():
        return rows, None
    flagged = lookup(rows.withColumn(_GROUP, key_hash), large, _GROUP).fillna(
        0, [_LARGE]
    )
    materialized = materialize(flagged.drop(_GROUP), divided_by=_LARGE)
    small, large = (
        materialized.where(col(_LARGE) == flag).drop(_LARGE) for flag in (0, 1)
    )
    return small, large


def _repartitioned_lookup(
    rows: DataFrame, dimension: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a lookup, raising the partition count if sorting with the session default would spill."""
    num_partitions = partition_count(rows, sorts=2)
    if num_partitions > max(task_count(rows), shuffle_partitions(rows.sparkSession)):
        # The rows adopt the dimension's partitioning, but still avoid a shuffle if it is broadcast.
        dimension = dimension.repartition(num_partitions, *keys)
    return lookup(rows, dimension, keys, how)


def salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    sampler: Sampler | None = None,
) -> DataFrame:
    """Run a shuffled :func:`~cardwatch.operators.joins.lookup`, salting hot keys to reduce skew.

    The dimension row of each hot key is replicated once per salt value. At most the 1,000 hottest
    keys are salted. If that cap is reached, partitioning is left to adaptive query execution;
    otherwise the partition count scales with the input.
    """
    large_groups = _find_large_groups(rows.select(key), struct(key), sampler)
    hot_keys = large_groups.orderBy(desc("tasks")).limit(_MAX_SALTED_KEYS).collect()
    if not hot_keys:
        return _repartitioned_lookup(rows, dimension, [key], how)
    is_hot = isnull(key) | col(key).isin([row[_GROUP][key] for row in hot_keys])
    num_salts = when(is_hot, hot_keys[0].tasks).otherwise(1)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    join = _repartitioned_lookup if len(hot_keys) < _MAX_SALTED_KEYS else lookup
    return join(salted, replicated, [key, "_salt"], how).drop("_salt")


def _ascending(names: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in names]


def _window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Lead with a hash of the keys: sorting is faster when the first column decides a comparison.
    return Window.partitionBy(xxhash64(*keys), *keys).orderBy(*_ascending(order))


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a slice ID and a rank to materialized rows, both increasing in sort order."""
    # An arbitrary initial rank breaks ties, so even exact duplicates can be split across slices.
    numbered = rows.withColumn(_RANK, monotonically_increasing_id())
    # Range boundaries are estimated from a sample, so target half the row limit per slice.
    num_slices = max(1, math.ceil(2 * rows.count() / _max_rows(rows)))
    strict_order = _ascending([*keys, *order, _RANK])
    sorted_rows = numbered.repartitionByRange(
        num_slices, *strict_order
    ).sortWithinPartitions(strict_order)
    position_cols = {_SLICE: spark_partition_id(), _RANK: monotonically_increasing_id()}
    return materialize(sorted_rows.withColumns(position_cols))


def lag_name(field: str, steps: int = 1) -> str:
    """Return the column name that :func:`with_lags` uses for ``field`` lagged by ``steps``."""
    return f"_{field}_back_{steps}"


def with_lags(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    depth: int,
) -> DataFrame:
    """Add lags 1 through ``depth`` of ``fields``, for groups that fit in one task.

    ``order`` is ascending with nulls last. See :func:`lag_name` for the new column names.
    """
    window = _window(keys, order)
    steps = range(1, depth + 1)
    return rows.withColumns(
        {
            lag_name(field, n): lag(field, n).over(window)
            for field in fields
            for n in steps
        }
    )


def _rows_before_slices(
    sliced: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Return the ``depth`` rows preceding each slice, labelled with that slice's ID."""
    descending_window = Window.partitionBy(*keys, _SLICE).orderBy(desc(_RANK))
    ranked = sliced.withColumn("_from_end", row_number().over(descending_window))
    tails = ranked.where(col("_from_end") <= depth).drop("_from_end")
    lead_slices = [
        lead(_SLICE, n).over(_window(keys, [_RANK])) for n in range(1, depth + 1)
    ]
    later_slices = F.filter(
        array_distinct("_ahead"), lambda slice_id: slice_id > col(_SLICE)
    )
    overlap = tails.withColumn("_ahead", array(*lead_slices)).withColumn(
        "_borrower", explode(later_slices)
    )
    return overlap.drop(_SLICE, "_ahead").withColumnRenamed("_borrower", _SLICE)


def with_lags_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    depth: int,
) -> DataFrame:
    """Apply :func:`with_lags` per slice to the oversized groups from :func:`split_large_groups`."""
    sliced = _assign_slices(rows, keys, order)
    overlap = _rows_before_slices(sliced, keys, depth).withColumn(_BORROWED, lit(True))
    extended = sliced.withColumn(_BORROWED, lit(False)).unionByName(overlap)
    lagged = with_lags(extended, [*keys, _SLICE], [_RANK], fields, depth)
    return lagged.where(~col(_BORROWED)).drop(_SLICE, _RANK, _BORROWED)


def _with_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str
) -> DataFrame:
    window = _window(keys, order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "running_total": F.sum(weight).over(running_frame),
            "group_total": F.sum(weight).over(full_frame),
        }
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``weight`` per group.

    Keys and weights must not be null.
    """
    small, large = split_large_groups(rows, keys)
    result = _with_totals(small, keys, order, weight)
    if large is None:
        return result
    sliced = _assign_slices(large, keys, order)
    subtotals = sliced.groupBy(*keys, _SLICE).agg(F.sum(weight).alias(weight))
    offsets = _with_totals(subtotals, keys, [_SLICE], weight).select(
        *keys,
        _SLICE,
        (col("running_total") - col(weight)).alias("_before"),
        "group_total",
    )
    within_slices = _with_totals(sliced, [*keys, _SLICE], [_RANK], weight)
    return result.unionByName(
        lookup(within_slices.drop("group_total"), offsets, [*keys, _SLICE])
        .withColumn("running_total", col("running_total") + col("_before"))
        .drop(_SLICE, _RANK, "_before")
    )


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return each group's exact median ``value`` and its ``group_total``.

    For an even count, the lower of the two middle values is used. ``histogram`` gives the
    frequency of each value in a group as a positive ``weight``.
    """
    median_rank = expr("(group_total + 1) div 2")
    running_total = col("running_total")
    contains_median = median_rank.between(
        running_total - col(weight) + 1, running_total
    )
    ranked = with_running_total(histogram, keys, [value], weight)
    return ranked.where(contains_median).select(*keys, value, "group_total")
