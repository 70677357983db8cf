"""Terminal address history, current state and point-in-time lookups from daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from cardwatch.functions.clock import OPEN_END_DATE, to_calendar_date
from cardwatch.functions.ordering import struct_field_paths, nulls_last_sort_fields
from cardwatch.loading.upsert import KEPT, upsert
from cardwatch.loading.workbooks import STAGED_TERMINALS, TERMINAL_FEED
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.operators.sizes import materialize_dimension
from cardwatch.sources.warehouse import Warehouse, append, overwrite, truncate
from cardwatch.tables import (
    TERMINAL_HISTORY,
    TERMINAL_SNAPSHOTS,
    TERMINAL_STATE_COLUMNS,
    Table,
)

CURRENT_TERMINALS = Table(
    "current_terminals",
    {"terminal_id": "string", **TERMINAL_STATE_COLUMNS, "last_seen": "date"},
)


def drop_unchanged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep only the first snapshot date for terminals whose attributes never change.

    Most terminals never change, so the result is much cheaper to sort while preserving every
    change of type, city and address.
    """
    by_state = snapshots.groupBy("terminal_id", *TERMINAL_STATE_COLUMNS)
    by_terminal = by_state.agg(F.min("effective_from").alias("_since")).groupBy(
        "terminal_id"
    )
    terminals = by_terminal.agg(
        F.min("_since").alias("_since"), count("*").alias("_states")
    )
    unchanged = materialize_dimension(terminals.where("_states = 1"))
    is_later = col("effective_from") > col("_since")
    return skewed_lookup(snapshots, unchanged, "terminal_id", "left_anti", is_later)


def build_address_history(snapshots: DataFrame) -> DataFrame:
    """Build the terminal dimension, which tracks address changes only.

    Each terminal's rows are ordered by day, address, city and type. A row followed by a different
    non-null address is closed on its own date (``deleted_flg`` 1). The remaining open rows are
    deduplicated to the first per address. Rows with a null id are treated as one terminal.

    Within an address and day, only the last row can be closed and only the first can be the
    earliest open row. Aggregating to those two lets the single window run over one row per day.
    """
    sort_key = struct(*nulls_last_sort_fields(["terminal_city", "terminal_type"]))
    address = col("terminal_address")
    # Wrap the id in a struct to make the join key null-safe.
    keyed = drop_unchanged_snapshots(snapshots).withColumn(
        "terminal", struct("terminal_id")
    )
    day_keys = ["terminal", "effective_from"]
    daily_addresses = keyed.groupBy(*day_keys, address).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count("*").alias("rows"),
    )
    window = Window.partitionBy("terminal").orderBy("effective_from")
    daily_summary = keyed.groupBy(*day_keys).agg(
        F.max(address).alias("final_address"),
        bool_or(address.isNull()).alias("ends_unknown"),
        lead(F.min(address)).over(window).alias("next_address"),
    )
    ends_day = address.isNull() | ~col("ends_unknown")
    next_differs = isnotnull("next_address") & ~address.eqNullSafe(col("next_address"))
    is_closed = when(address < col("final_address"), True).otherwise(
        ends_day & next_differs
    )
    flagged = lookup(daily_addresses, daily_summary, day_keys).withColumn(
        "closed", is_closed
    )

    has_open_row = ~col("closed") | (col("rows") > 1)
    row_date = col("effective_from")

    def version(struct_name: str, effective_to, deleted_flag: int):
        return struct(
            row_date,
            *struct_field_paths(struct_name, ["terminal_type", "terminal_city"]),
            effective_to.alias("effective_to"),
            lit(deleted_flag).alias("deleted_flg"),
        )

    # An address is closed at most once per day, which bounds the size of the collected list.
    per_address = flagged.groupBy("terminal", address).agg(
        collect_list(when(col("closed"), version("last", row_date, 1))).alias(
            "closings"
        ),
        F.min(when(has_open_row, version("first", lit(OPEN_END_DATE), 0))).alias(
            "opening"
        ),
    )
    versions = array_compact(array_append("closings", col("opening")))
    history = per_address.select("terminal.terminal_id", address, inline(versions))
    return history.select(*TERMINAL_HISTORY.columns)


def load_staged_snapshots(warehouse: Warehouse) -> None:
    """Move staged snapshots into the snapshot table and rebuild the full terminal history."""
    if warehouse.exists(TERMINAL_HISTORY) and not warehouse.parts(STAGED_TERMINALS):
        return
    staged = warehouse.read(STAGED_TERMINALS).select(*TERMINAL_SNAPSHOTS.columns)
    all_snapshots = warehouse.read(TERMINAL_SNAPSHOTS).union(staged)
    warehouse.commit(
        append(TERMINAL_SNAPSHOTS, staged),
        overwrite(TERMINAL_HISTORY, build_address_history(all_snapshots)),
        truncate(STAGED_TERMINALS),
    )


def _get_latest_per_terminal(snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each terminal's latest row, deduplicating repeated states first to shrink the sort."""
    return (
        snapshots.where(isnotnull("terminal_id"))
        .groupBy("terminal_id", *fields)
        .agg(F.max("effective_from").alias("effective_from"))
        .groupBy("terminal_id")
        .agg(F.max(struct("effective_from", *fields)).alias("latest"))
        .select("terminal_id", "latest.*")
    )


def get_current_cities(snapshots: DataFrame) -> DataFrame:
    """Return the latest ``city`` for each ``terminal``, breaking ties by the greatest value."""
    latest = _get_latest_per_terminal(snapshots, ["terminal_city"])
    return materialize_dimension(
        latest.select("terminal_id", "terminal_city").toDF("terminal", "city")
    )


def get_current_terminals(snapshots: DataFrame) -> DataFrame:
    """Return each terminal's latest snapshot row, with the snapshot date as ``last_seen``."""
    latest = _get_latest_per_terminal(
        snapshots, ["terminal_city", "terminal_address", "terminal_type"]
    )
    return latest.withColumnRenamed("effective_from", "last_seen")


def merge_terminal_workbooks(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert ``current_terminals`` from workbooks; older snapshots never overwrite newer ones.

    Returns the merged table with the action taken: ``inserted``, ``updated`` or ``kept``.
    """
    read_result = TERMINAL_FEED.read(files)
    precedence = ["last_seen", "terminal_city", "terminal_address", "terminal_type"]

    def project(struct_name: str, fields):
        return struct(*struct_field_paths(struct_name, fields))

    is_newer = project("new", precedence) > project("old", precedence)
    has_changed = project("new", TERMINAL_STATE_COLUMNS) != project(
        "old", TERMINAL_STATE_COLUMNS
    )
    return upsert(
        warehouse,
        CURRENT_TERMINALS,
        get_current_terminals(read_result.rows),
        "terminal_id",
        replace_if=is_newer,
        matched_action=when(is_newer & has_changed, "updated").otherwise(KEPT),
        along_with=[read_result.refusals],
    )


def _daily_states(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one ``_state`` per ``terminal`` and ``_day``, keeping the greatest."""
    state = struct(
        "terminal_city", "terminal_type", col("effective_from").alias("snapshot_dt")
    )
    with_id = snapshots.where(isnotnull("terminal_id"))
    states = with_id.groupBy("terminal_id", "effective_from").agg(F.max(state))
    return states.toDF("terminal", "_day", "_state")


def with_terminal_as_of(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``terminal_type``, ``terminal_city`` and ``snapshot_dt`` as of each transaction's date.

    The latest snapshot is forward-filled to each day a terminal was used. This turns the lookup
    into an equi-join with one match per row, regardless of gaps between snapshots.
    """
    join_keys = ["terminal", "_day"]
    dated = transactions.withColumn("_day", to_calendar_date("transaction_date"))
    active_days = (
        dated.select(join_keys).dropna().distinct().withColumn("_used", lit(True))
    )
    latest = last("_state", ignorenulls=True).over(
        Window.partitionBy("terminal").orderBy("_day")
    )
    timeline = active_days.unionByName(
        _daily_states(snapshots), allowMissingColumns=True
    )
    states = (
        timeline.withColumn("_state", latest)
        .where("_used")
        .select(*join_keys, "_state.*")
    )
    return lookup(dated, states, join_keys).drop("_day")


def with_city_as_of(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the terminal's ``city`` as of each transaction's date.

    The range join compares each row with one validity period per change of its terminal's city.
    The last period is open-ended.
    """
    window = Window.partitionBy("terminal").orderBy("_day")
    city = col("_state.terminal_city")
    periods = (
        _daily_states(drop_unchanged_snapshots(snapshots))
        .select(
            "terminal",
            "_day",
            city.alias("city"),
            lag(city).over(window).alias("_before"),
        )
        .where("NOT city <=> _before")
        .select("terminal", "city", "_day", lead("_day").over(window).alias("_until"))
    )
    day = to_calendar_date("transaction_date")
    in_period = (day >= col("_day")) & (isnull("_until") | (day < col("_until")))
    with_city = skewed_lookup(
        transactions, materialize_dimension(periods), "terminal", where=in_period
    )
    return with_city.drop("_day", "_until")
