"""Build a gapless terminal version history (SCD Type 2) and its change feed.

State is only observed on snapshot days, when a terminal either has one state or is absent. All
windows here run over at most one row per terminal and day, and the two broadcast tables have one
row per day, so their sizes are bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date
from itertools import groupby, zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from cardwatch.functions.clock import OPEN_END_DATE
from cardwatch.functions.ordering import struct_field_paths
from cardwatch.operators.calendar import distinct_days
from cardwatch.session import create_small_df
from cardwatch.tables import TERMINAL_STATE_COLUMNS

# Among duplicate rows for a terminal and day, keep the one that sorts highest by these columns.
_TIEBREAK_COLUMNS = ("terminal_address", "terminal_city", "terminal_type")


def snapshot_days(snapshots: DataFrame) -> list[date]:
    """Return the days that have a terminal snapshot, in ascending order."""
    return distinct_days(snapshots.where(isnotnull("terminal_id")), "effective_from")


def _daily_spans(snapshots: DataFrame) -> DataFrame:
    """Return each terminal's ``state`` per snapshot as a one-day span (``first_day``, ``last_day``)."""
    return (
        snapshots.where(isnotnull("terminal_id"))
        .groupBy("terminal_id", col("effective_from").alias("first_day"))
        .agg(F.max(struct(*_TIEBREAK_COLUMNS)).alias("state"))
        .withColumn("last_day", col("first_day"))
    )


def _versions_from_spans(spans: DataFrame, days: Sequence[date]) -> DataFrame:
    day_pairs = zip_longest(days, days[1:])
    calendar = create_small_df(
        spans.sparkSession, day_pairs, "last_day date, next_list date"
    )
    span_window = Window.partitionBy("terminal_id").orderBy("first_day")
    continues_previous = (lag("next_list").over(span_window) == col("first_day")) & (
        lag("state").over(span_window) == col("state")
    )
    flagged_spans = spans.join(broadcast(calendar), "last_day").withColumns(
        {
            "opens": ~coalesce(continues_previous, lit(False)),
            "vanishes": ~lead("first_day")
            .over(span_window)
            .eqNullSafe(col("next_list")),
        }
    )

    def build_version_start(flag_column: str, day_column: str, deleted_flag: int):
        start_struct = struct(
            col(day_column).alias("effective_from"),
            lit(deleted_flag).alias("deleted_flg"),
        )
        return when(col(flag_column), start_struct)

    active_start = build_version_start("opens", "first_day", 0)
    deleted_start = build_version_start("vanishes", "next_list", 1)
    version_starts = array_compact(array(active_start, deleted_start))
    versions = flagged_spans.where("opens OR vanishes").select(
        "terminal_id", "state", inline(version_starts)
    )
    version_window = Window.partitionBy("terminal_id").orderBy("effective_from")
    end_date = date_sub(lead("effective_from").over(version_window), 1)
    return versions.select(
        "terminal_id",
        *struct_field_paths("state", TERMINAL_STATE_COLUMNS),
        "effective_from",
        coalesce(end_date, lit(OPEN_END_DATE)).alias("effective_to"),
        "deleted_flg",
    )


def build_versions(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per terminal and contiguous period of one state or absence (``deleted_flg`` 1).

    ``days`` must be the result of :func:`snapshot_days`.
    """
    return _versions_from_spans(_daily_spans(snapshots), days)


def merge_versions(
    versions: DataFrame,
    known_days: Sequence[date],
    snapshots: DataFrame,
    new_days: Sequence[date],
) -> DataFrame:
    """Merge the full snapshots of ``new_days``, which may be backfills, into the version history.

    The stored versions fully capture the snapshots of ``known_days``, so those are not reread:
    each version is split at any new snapshot day within it and then merged with the new rows. A
    new snapshot for a known day replaces the old one.
    """
    new_day_set = set(new_days)
    all_days = sorted(new_day_set.union(known_days))
    known_day_runs = [
        list(run)
        for is_new, run in groupby(all_days, new_day_set.__contains__)
        if not is_new
    ]
    spans = _daily_spans(snapshots)
    if known_day_runs:
        end_dates = [
            date.fromordinal(day.toordinal() - 1) for day in known_days[1:]
        ] + [OPEN_END_DATE]
        last_snapshot_days = create_small_df(
            versions.sparkSession,
            zip(end_dates, known_days),
            "effective_to date, last_list date",
        )
        run_bounds = lit([[run[0], run[-1]] for run in known_day_runs])
        existing_spans = (
            versions.where(col("deleted_flg") == 0)
            .join(broadcast(last_snapshot_days), "effective_to")
            .withColumn("run", explode(run_bounds))
            .select(
                "terminal_id",
                greatest("effective_from", col("run")[0]).alias("first_day"),
                struct(*_TIEBREAK_COLUMNS).alias("state"),
                least("last_list", col("run")[1]).alias("last_day"),
            )
        )
        spans = spans.unionByName(
            existing_spans.where(col("first_day") <= col("last_day"))
        )
    return _versions_from_spans(spans, all_days)


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return terminal changes between snapshots: ``added``, ``removed``, ``moved`` or ``retyped``."""
    days = snapshot_days(snapshots)
    state = when(col("deleted_flg") == 0, struct(*TERMINAL_STATE_COLUMNS))
    version_window = Window.partitionBy("terminal_id").orderBy("effective_from")
    transitions = build_versions(snapshots, days).withColumns(
        {"old": lag(state).over(version_window), "new": state}
    )

    def get_location(state_column: str):
        return struct(
            *struct_field_paths(state_column, ["terminal_city", "terminal_address"])
        )

    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(get_location("old") != get_location("new"), "moved")
        .otherwise("retyped")
    )
    value_columns = [
        col(f"{side}.terminal_{field}").alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("type", "city", "address")
    ]
    change_date = col("effective_from")
    return transitions.where(~change_date.isin(days[:1])).select(
        "terminal_id",
        change_date.alias("change_dt"),
        change_kind.alias("change_kind"),
        *value_columns,
    )
