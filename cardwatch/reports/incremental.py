"""Incremental updates of fraud events, with a change log.

An event depends only on its passport's transactions on that day and in the rules' lookback window.
Each run therefore finds the passport-days affected by new or changed data, re-evaluates the rules
for those only, and diffs the result against their stored events.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    lit,
    posexplode,
    struct,
    unix_date,
)

from cardwatch.functions.clock import to_calendar_date
from cardwatch.operators.calendar import distinct_days, on_days
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.operators.sieve import key_hashes, split_by_key_hashes
from cardwatch.operators.sizes import fits_broadcast
from cardwatch.operators.timeline import days_in_horizon
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS
from cardwatch.rules.detection import flag_transactions, explode_rule_hits
from cardwatch.session import run_concurrently
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import (
    Days,
    Warehouse,
    append,
    overwrite,
    overwrite_days,
)
from cardwatch.tables import TIMESTAMP, Table, string_columns

_EVENT_COLUMNS = {"event_dt": TIMESTAMP, **string_columns("passport", "event_type")}
CURRENT_EVENTS = Table(
    "current_events", {**_EVENT_COLUMNS, "event_count": "bigint"}, "event_dt"
)
EVENT_CHANGES = Table(
    "event_changes", {"run_no": "int", **_EVENT_COLUMNS, "count_change": "bigint"}
)

# Dimension snapshots as of the last run.
_HOLDERS_SNAPSHOT = Table(
    "holders_seen",
    {
        **string_columns("card_num", "client_id", "passport"),
        **dict.fromkeys(["valid_to", "passport_valid_to", "blocked_on"], "date"),
    },
)
_CITIES_SNAPSHOT = Table("cities_seen", string_columns("terminal", "city"))

_JOB_NAME = "incremental_report"
_PERSON_DAY_KEYS = ["person", "day"]
_CARD_DAY_KEYS = ["card_num", "day"]


def _person_key() -> Column:
    """Wrap the passport in a struct to get a null-safe join key."""
    return struct("passport").alias("person")


def _find_changed_keys(old: DataFrame, new: DataFrame) -> DataFrame | None:
    """Return the keys (first column) whose rows differ between snapshots, or None if none do."""
    changed = old.union(new).groupBy(old.columns).count().where(col("count") == 1)
    keys = materialize(changed.select(old.columns[0]).distinct())
    return None if keys.isEmpty() else keys


def _find_affected_person_days(
    transactions: DataFrame,
    is_new: Column,
    changed_keys: list[DataFrame],
    holders: DataFrame,
) -> DataFrame:
    """Find the passport-days affected by transactions that are new or match ``changed_keys``.

    The fact table is scanned once, and only the new loads are read if no key has changed.
    """
    is_affected = is_new
    for keys in changed_keys:
        [key] = keys.columns
        transactions = lookup(
            transactions, keys.withColumn(f"{key}_changed", lit(True)), key
        )
        is_affected |= col(f"{key}_changed")
    days = explode(
        days_in_horizon("transaction_date", DEFAULT_THRESHOLDS.horizon)
    ).alias("day")
    card_days = transactions.where(is_affected).select("card_num", days).distinct()
    person_days = card_days.join(holders.select("card_num", _person_key()), "card_num")
    return person_days.select(_PERSON_DAY_KEYS).distinct()


def _prefilter_by_card_days(transactions: DataFrame, card_days: DataFrame) -> DataFrame:
    """Keep the transactions that may match the materialized ``card_days``, without shuffling them.

    A load affects most cards on the days it covers, so these dense days are kept in full. The
    other days are sparse enough to broadcast their keys even when ``card_days`` is too large.
    """
    if fits_broadcast(card_days):
        return transactions
    day_counts = dict(card_days.groupBy("day").count().collect())
    total = sum(day_counts.values())
    is_dense_day = col("day").isin(
        [day for day, count in day_counts.items() if count * len(day_counts) > total]
    )
    sparse_hashes = key_hashes(card_days.where(~is_dense_day), _CARD_DAY_KEYS)
    candidates, _ = split_by_key_hashes(
        transactions.where(~is_dense_day), _CARD_DAY_KEYS, sparse_hashes
    )
    return transactions.where(is_dense_day).union(candidates)


def _operations_with_lookback(
    transactions: DataFrame, holders: DataFrame, person_days: DataFrame
) -> DataFrame:
    """Return the transactions in ``person_days`` and in the lookback window before each day."""
    day_and_previous = posexplode(array(col("day"), col("day") - 1)).alias(
        "is_eve", "day"
    )
    required_days = (
        person_days.select("person", day_and_previous)
        .groupBy(_PERSON_DAY_KEYS)
        .agg((F.min("is_eve") == 0).alias("whole_day"))
    )
    cards = holders.select("card_num", _person_key())
    # Materialize so Spark knows whether it can broadcast the keys and avoid shuffling the facts.
    card_days = materialize(
        skewed_lookup(cards, required_days, "person", "inner").drop("person")
    )
    timestamp = col("transaction_date")
    affects_next_day = to_calendar_date(
        timestamp + lit(DEFAULT_THRESHOLDS.horizon)
    ) > to_calendar_date(timestamp)
    with_day = transactions.withColumn("day", unix_date(to_calendar_date(timestamp)))
    is_required = col("whole_day") | affects_next_day
    return lookup(
        _prefilter_by_card_days(with_day, card_days),
        card_days,
        _CARD_DAY_KEYS,
        "left_semi",
        is_required,
    ).drop("day")


def _filter_to_person_days(events: DataFrame, person_days: DataFrame) -> DataFrame:
    keyed_events = events.select(
        "*", _person_key(), unix_date(to_calendar_date("event_dt")).alias("day")
    )
    return lookup(keyed_events, person_days, _PERSON_DAY_KEYS, "left_semi").drop(
        *_PERSON_DAY_KEYS
    )


def _compute_event_counts(
    transactions: DataFrame, holders: DataFrame, cities: DataFrame
) -> DataFrame:
    hits = explode_rule_hits(flag_transactions(transactions, holders, cities))
    event_count = lit(1).cast("long")
    counts = hits.select("transaction_date", "passport", "event_type", event_count)
    return counts.toDF(*CURRENT_EVENTS.columns)


def _net_event_counts(counts: DataFrame) -> DataFrame:
    net_counts = counts.groupBy(*_EVENT_COLUMNS).agg(
        F.sum("event_count").alias("event_count")
    )
    return net_counts.where(col("event_count") != 0)


def _compute_event_deltas(
    person_days: DataFrame,
    warehouse: Warehouse,
    read_days: Callable[[Days], DataFrame],
    holders: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Return recomputed events for ``person_days``, plus their stored events with negated counts."""
    days = distinct_days(
        person_days.select(date_from_unix_date("day").alias("day")), "day"
    )
    previous_days = [day - timedelta(days=1) for day in days if day > date.min]
    transactions = _operations_with_lookback(
        read_days({*days, *previous_days}), holders, person_days
    )
    stored = warehouse.read(CURRENT_EVENTS, days=days)
    retractions = stored.withColumn("event_count", -col("event_count"))
    return _filter_to_person_days(
        _compute_event_counts(materialize(transactions), holders, cities).union(
            retractions
        ),
        person_days,
    )


def last_run_number(warehouse: Warehouse) -> int:
    """Return the last update's run number, or 0 before the first run."""
    return warehouse.progress(_JOB_NAME, {}).get("run_no", 0)


def update_events(
    warehouse: Warehouse,
    transactions: DataFrame,
    holders: DataFrame,
    cities: DataFrame,
    read_days: Callable[[Days], DataFrame] | None = None,
) -> None:
    """Update ``current_events`` incrementally and log the changes under the next run number.

    ``transactions`` must hold all rows loaded so far, and rows added between runs must have a load
    date on or after the previous latest one. Holders and cities may change in any way. A run with
    no changes logs nothing. Only the affected days of the fact table are re-read, via ``read_days``
    if given, and only the days whose stored events change are rewritten.
    """
    last_run = warehouse.progress(_JOB_NAME, {})
    last_load, last_load_count = last_run.get("newest_load") or (str(date.min), 0)
    watermark = lit(last_load).cast("date")
    recent = (
        transactions.where(col("load_dt") >= watermark) if last_run else transactions
    )
    holders, cities, load_counts = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(holders.select(*_HOLDERS_SNAPSHOT.columns)),
            lambda: materialize(cities.select(*_CITIES_SNAPSHOT.columns)),
            lambda: {
                str(day): count
                for day, count in recent.groupBy("load_dt").count().collect()
            },
        ],
    )
    dimensions = [(_HOLDERS_SNAPSHOT, holders), (_CITIES_SNAPSHOT, cities)]
    if last_run:
        diff_tasks = [
            partial(_find_changed_keys, warehouse.read(table), df)
            for table, df in dimensions
        ]
        changed_keys = run_concurrently(warehouse.spark, diff_tasks)
        dimensions = list(compress(dimensions, changed_keys))
        last_load_changed = load_counts.get(last_load, 0) != last_load_count
        is_new = (
            col("load_dt") >= watermark
            if last_load_changed
            else col("load_dt") > watermark
        )
        holder_versions = warehouse.read(_HOLDERS_SNAPSHOT).union(holders)
        person_days = _find_affected_person_days(
            transactions, is_new, list(filter(None, changed_keys)), holder_versions
        )
        read_transactions = read_days or (
            lambda days: transactions.where(on_days("transaction_date", days))
        )
        deltas = _compute_event_deltas(
            materialize(person_days), warehouse, read_transactions, holders, cities
        )
    else:
        deltas = _compute_event_counts(transactions, holders, cities)

    changes = materialize(_net_event_counts(deltas))
    run_no = last_run_number(warehouse) + 1
    days = distinct_days(changes, "event_dt")
    change_log = changes.withColumns(
        {"run_no": lit(run_no), "count_change": col("event_count")}
    )
    events = _net_event_counts(warehouse.read(CURRENT_EVENTS, days=days).union(changes))
    warehouse.commit(
        append(EVENT_CHANGES, change_log),
        overwrite_days(CURRENT_EVENTS, events, days),
        *(overwrite(table, df) for table, df in dimensions),
        progress={
            _JOB_NAME: {
                "run_no": run_no,
                "newest_load": max(load_counts.items(), default=None),
            }
        },
    )
