"""Audit stored tables for issues that would make the rules miss or double-count transactions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    upper,
    when,
)

from cardwatch.functions.clock import to_calendar_date
from cardwatch.functions.money import sum_successful_amount, total
from cardwatch.loading.terminal_versions import build_versions, snapshot_days
from cardwatch.operators.groups import aggregate_by_id
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.tables import OPERATION_COLUMNS, TERMINAL_STATE_COLUMNS


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("key_value")).agg(count("*").alias("row_count"))


def _find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    parent_keys = parent_df.select(col(key).alias("key_value")).distinct()
    # Avoid an anti-join: the optimizer may push it below the aggregation, leaving one task to sort
    # all rows of a hot key.
    flagged_keys = parent_keys.withColumn("is_known", lit(True))
    counts = _key_counts(child_df, foreign_key).join(flagged_keys, "key_value", "left")
    return counts.where(isnull("is_known")).drop("is_known")


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    key_values = df.select(col(key).alias("key_value")).dropna()
    counts = aggregate_by_id(key_values, "key_value", count("*").alias("row_count"))
    return counts.where(col("row_count") > 1)


def find_key_violations(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Return keys that violate referential integrity or uniqueness, with their row counts."""
    checks = {
        "unknown_card": _find_orphan_keys(transactions, "card_num", cards, "card_num"),
        "unknown_terminal": _find_orphan_keys(
            transactions, "terminal", snapshots, "terminal_id"
        ),
        "unknown_account": _find_orphan_keys(cards, "account", accounts, "account"),
        "unknown_client": _find_orphan_keys(accounts, "client", clients, "client_id"),
        "repeated_transaction_id": _find_duplicate_keys(transactions, "transaction_id"),
        "shared_passport": _find_duplicate_keys(clients, "passport_num"),
    }
    violations = [
        df.select(lit(name).alias("check_name"), "*") for name, df in checks.items()
    ]
    return reduce(DataFrame.union, violations)


def find_misspelled_keys(
    transactions: DataFrame, cards: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find unknown cards and terminals matching exactly one known key, ignoring case and separators.

    The rules join on exact keys, so they miss these transactions until the feed is corrected.
    """

    def normalize_key(column: str) -> Column:
        return upper(regexp_replace(column, r"[^\p{L}0-9]", "")).alias("bare")

    def find_corrections(foreign_key: str, parent_df: DataFrame, key: str) -> DataFrame:
        unique_key = when(F.min(key) == F.max(key), F.min(key)).alias("known_as")
        parent_keys = (
            parent_df.select(key)
            .distinct()
            .groupBy(normalize_key(key))
            .agg(unique_key)
            .dropna()
        )
        orphans = _find_orphan_keys(transactions, foreign_key, parent_df, key).select(
            "*", normalize_key("key_value")
        )
        return lookup(
            orphans.where(col("bare") != ""), parent_keys, "bare", "inner"
        ).select(
            lit(foreign_key).alias("column_name"),
            col("key_value").alias("written_as"),
            "known_as",
            col("row_count").alias("operations"),
        )

    misspelled_cards = find_corrections("card_num", cards, "card_num")
    return misspelled_cards.union(
        find_corrections("terminal", snapshots, "terminal_id")
    )


def find_unlisted_terminal_usage(
    transactions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Summarize transactions at terminals missing from the snapshot in effect at the time.

    Results are grouped by terminal and ``situation``: ``removed``, ``not_yet_listed`` or
    ``never_listed``. Days before the first snapshot cannot be checked and are excluded.
    """
    snapshot_dates = snapshot_days(snapshots)
    presence_only = snapshots.withColumns(
        dict.fromkeys(TERMINAL_STATE_COLUMNS, lit(""))
    )
    # A terminal is added or removed at most once a day, which bounds the array size.
    transitions = sort_array(
        collect_list(struct("effective_from", "deleted_flg")), asc=False
    )
    grouped_versions = build_versions(presence_only, snapshot_dates).groupBy(
        col("terminal_id").alias("terminal")
    )
    daily_usage = (
        transactions.withColumn("day", to_calendar_date("transaction_date"))
        .where(
            isnotnull("terminal")
            & (col("day") >= lit(min(snapshot_dates, default=None)))
        )
        .groupBy("terminal", "day")
        .agg(
            count("*").alias("operations"),
            sum_successful_amount(),
            F.min("transaction_date").alias("first_used"),
            F.max("transaction_date").alias("last_used"),
        )
    )
    effective_version = get(
        F.filter("turns", lambda x: x["effective_from"] <= col("day")), 0
    )
    listing_status = (
        when(isnull("turns"), "never_listed")
        .when(effective_version.isNull(), "not_yet_listed")
        .when(effective_version["deleted_flg"] == 1, "removed")
    )
    return (
        skewed_lookup(
            daily_usage, grouped_versions.agg(transitions.alias("turns")), "terminal"
        )
        .withColumn("situation", listing_status)
        .where(isnotnull("situation"))
        .groupBy("terminal", "situation")
        .agg(
            F.sum("operations").alias("operations"),
            total("success_amount").alias("success_amount"),
            F.min("first_used").alias("first_used"),
            F.max("last_used").alias("last_used"),
        )
    )


def profile_columns(transactions: DataFrame) -> DataFrame:
    """Compute exact null, distinct and top-value counts per load date and column in one scan."""
    # Use one value column per data type so that values are compared without casting to string.
    value_cols = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(dict.fromkeys(OPERATION_COLUMNS.values()))
    }

    def build_unpivot_struct(name: str):
        values = [
            (
                col(name) if dtype == OPERATION_COLUMNS[name] else lit(None).cast(dtype)
            ).alias(value_col)
            for dtype, value_col in value_cols.items()
        ]
        return struct(
            lit(name).alias("column_name"), isnull(name).alias("missing"), *values
        )

    frequency = col("count")
    return (
        transactions.select(
            "load_dt", inline(array(*map(build_unpivot_struct, OPERATION_COLUMNS)))
        )
        .groupBy("load_dt", "column_name", "missing", *value_cols.values())
        .count()
        .groupBy("load_dt", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(col("missing"), frequency).otherwise(0)).alias("null_count"),
            count_if(~col("missing")).alias("distinct_count"),
            F.max(when(col("missing"), 0).otherwise(frequency)).alias("top_count"),
            F.max(length(value_cols["string"])).alias("max_length"),
        )
    )


def compute_arrival_lags(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by event date and load lag in days, with cumulative completeness."""
    event_date = to_calendar_date("transaction_date")
    lags = (
        transactions.where(isnotnull("transaction_date"))
        .groupBy(
            event_date.alias("event_date"),
            datediff("load_dt", event_date).alias("lag_days"),
        )
        .agg(count("*").alias("operations"), total("amount").alias("total_amount"))
    )
    date_window = Window.partitionBy("event_date")
    running_count = F.sum("operations").over(date_window.orderBy("lag_days"))
    return lags.withColumn(
        "share_complete", running_count / F.sum("operations").over(date_window)
    )
