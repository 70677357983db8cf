"""Point-in-time numeric features for each operation.

To avoid leakage, no feature uses verdicts, the content of the transaction id or later operations.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hour,
    isnotnull,
    isnull,
    lit,
    log1p,
    struct,
    unix_date,
    when,
    xxhash64,
)

from cardwatch.functions.clock import is_within_interval, to_calendar_date
from cardwatch.functions.money import is_reject
from cardwatch.operators.groups import aggregate_by_id
from cardwatch.operators.joins import skewed_lookup
from cardwatch.operators.sieve import split_duplicate_candidates
from cardwatch.operators.timeline import HOT_DAY, previous
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS, RULES
from cardwatch.rules.detection import flag_transactions
from cardwatch.sources.scratch import materialize

FEATURES = (
    *RULES,
    "log_amount",
    "whole_hundreds",
    "is_withdrawal",
    "is_deposit",
    "is_rejected",
    "at_night",
    "recent_operations",
    "recent_rejects",
    "same_terminal_again",
    "less_after_reject",
    "amount_excess",
    "city_novelty",
)

_NIGHT_ENDS = 6
# Smoothing pseudo-count: history features reach half weight after this many prior operations.
_HABIT_WEIGHT = 3
_CELL = ["person", "place", "day"]


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, which is approximately normally distributed."""
    return log1p(F.abs(col("amount").cast("double")))


def at_night() -> Column:
    """Return whether an operation occurred between midnight and the ``_NIGHT_ENDS`` hour."""
    return hour("transaction_date") < _NIGHT_ENDS


def is_withdrawal() -> Column:
    """Return whether an operation is a cash withdrawal."""
    return col("oper_type") == "WITHDRAW"


def person() -> Column:
    """Return a hashed person key from the passport, falling back to the card number."""
    return xxhash64(coalesce("passport", "card_num"), isnull("passport"))


def _lag_features() -> dict[str, Column]:
    """Build lag features over a person's recent operations, reusing the rule evaluation sort."""
    thresholds = DEFAULT_THRESHOLDS
    offsets = range(1, thresholds.probing_rejects + 1)

    def is_recent(offset: int) -> Column:
        previous_time = previous("transaction_date", offset)
        return is_within_interval(
            previous_time, "transaction_date", thresholds.probing_time
        )

    def is_recent_reject(offset: int) -> Column:
        return is_recent(offset) & (previous("oper_result", offset) == "REJECT")

    return {
        "recent_operations": sum(
            when(is_recent(offset), 1).otherwise(0) for offset in offsets
        ),
        "recent_rejects": sum(
            when(is_recent_reject(offset), 1).otherwise(0) for offset in offsets
        ),
        "same_terminal_again": is_recent(1) & (previous("terminal") == col("terminal")),
        "less_after_reject": is_recent_reject(1) & (previous("amount") > col("amount")),
    }


def _history_window_features() -> dict[str, Column]:
    """Build window expressions equivalent to :func:`_daily_history_counts`.

    These apply to people whose rows rule evaluation has already shuffled into a single partition.
    """
    day = unix_date(to_calendar_date("transaction_date"))
    amount_count = count("amount")
    partition_keys = [xxhash64("passport", HOT_DAY), "passport", HOT_DAY]
    person_window = Window.partitionBy(*partition_keys).orderBy(day)
    city_window = Window.partitionBy(*partition_keys, "city").orderBy(day)

    def running_total(
        aggregate: Column, window: WindowSpec, frame_end: int = -1
    ) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, frame_end)
        return coalesce(aggregate.over(frame), lit(0))

    history_cols = {
        "past_operations": running_total(amount_count, person_window),
        "past_log_total": running_total(F.sum(log_amount()), person_window),
        "past_here": running_total(amount_count, city_window),
    }
    has_daily_amount = (
        running_total(amount_count, city_window, Window.currentRow)
        > history_cols["past_here"]
    )
    return {name: when(has_daily_amount, expr) for name, expr in history_cols.items()}


def _daily_history_counts(operations: DataFrame) -> DataFrame:
    """Return totals over earlier days for each person, city and day, overall and in that city.

    Rows are pre-aggregated so that each window runs over one row per day.
    """

    def sum_prior_days(name: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    daily_totals = (
        operations.where(isnotnull("amount"))
        .groupBy("person", "place", "day")
        .agg(count("*").alias("operations"), F.sum(log_amount()).alias("log_total"))
    )
    person_history = (
        daily_totals.groupBy("person", "day")
        .agg(
            F.sum("operations").alias("operations"),
            F.sum("log_total").alias("log_total"),
        )
        .select(
            "person",
            "day",
            sum_prior_days("operations", "person").alias("past_operations"),
            sum_prior_days("log_total", "person").alias("past_log_total"),
        )
    )
    city_count = sum_prior_days("operations", "person", "place").alias("past_here")
    return skewed_lookup(
        daily_totals.select("person", "place", "day", city_count),
        person_history,
        ["person", "day"],
    )


def _with_history_features(
    transactions: DataFrame, holders: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add rule flags, lag features and per-person history features to each operation.

    For most people, all of these reuse the rule evaluation shuffle. Only operations with a hot
    (skewed) person key or no passport are joined to daily aggregates.
    """
    lag_cols = _lag_features()
    history_cols = _history_window_features()
    is_skewed = isnotnull(HOT_DAY)
    key_cols = {
        "person": when(is_skewed, person()),
        "place": when(is_skewed, xxhash64("city")),
    }
    # The two history windows each add a sort within the same task as rule evaluation.
    flagged = flag_transactions(
        transactions, holders, cities, also=lag_cols | history_cols | key_cols, sorts=3
    )
    base_cols = [
        "transaction_id",
        "transaction_date",
        "amount",
        "oper_type",
        "oper_result",
    ]
    has_city = isnotnull("city").alias("has_city")
    projected = flagged.select(
        *base_cols, has_city, *RULES, *lag_cols, *history_cols, *key_cols
    )
    dated = materialize(projected, dense=True).withColumn(
        "day", to_calendar_date("transaction_date")
    )
    skewed = dated.where(isnotnull("person")).drop(*history_cols)
    with_history = materialize(
        skewed_lookup(skewed, materialize(_daily_history_counts(skewed)), _CELL),
        dense=True,
    )
    return dated.where(isnull("person")).unionByName(with_history).drop(*_CELL)


def build_operation_features(
    transactions: DataFrame, holders: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per transaction id with its earliest timestamp and the ``FEATURES``.

    Rows with a null id or timestamp are excluded. A rule flag is set if any row for the id has it
    set; all other features come from the earliest row. The result is backed by materialized data,
    so it is cheap to reuse.
    """
    # The load date only breaks ties between exact duplicates, which no feature distinguishes.
    timestamped = transactions.where(isnotnull("transaction_date")).drop("load_dt")
    enriched = _with_history_features(timestamped, holders, cities).where(
        isnotnull("transaction_id")
    )
    past_count = col("past_operations")
    derived_cols = {
        "log_amount": log_amount(),
        "whole_hundreds": floor("amount", -2) == col("amount"),
        "is_withdrawal": is_withdrawal(),
        "is_deposit": col("oper_type") == "DEPOSIT",
        "is_rejected": is_reject(),
        "at_night": at_night(),
        "amount_excess": (log_amount() * past_count - col("past_log_total"))
        / (past_count + _HABIT_WEIGHT),
        "city_novelty": when(
            col("has_city"),
            (past_count - col("past_here")) / (past_count + _HABIT_WEIGHT),
        ),
    }
    features = (
        enriched.withColumns(derived_cols)
        .withColumns({name: col(name).cast("double") for name in FEATURES})
        .fillna(0.0, list(FEATURES))
    )
    non_rule_cols = [name for name in FEATURES if name not in RULES]
    duplicate_candidates, unique = split_duplicate_candidates(
        features, "transaction_id"
    )
    deduplicated = aggregate_by_id(
        duplicate_candidates,
        "transaction_id",
        F.min(struct("transaction_date", *non_rule_cols)).alias("earliest"),
        *[F.max(rule).alias(rule) for rule in RULES],
    ).select("transaction_id", "earliest.*", *RULES)
    return unique.select(deduplicated.columns).union(
        materialize(deduplicated, dense=True)
    )
