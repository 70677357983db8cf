"""Apply the fraud detection rules to transactions.

``holders`` is the output of :func:`cardwatch.loading.holders.build_card_holders` and must include
block dates wherever the passport rule is evaluated. ``cities`` is the output of
:func:`cardwatch.loading.terminals.get_current_cities`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when

from cardwatch.functions.clock import to_calendar_date, timestamp_ntz_literal
from cardwatch.functions.text import full_name
from cardwatch.loading.holders import with_holder
from cardwatch.operators.groups import SAMPLE_SEED, Sampler, salted_lookup
from cardwatch.operators.joins import lookup
from cardwatch.operators.samples import shared_sampler
from cardwatch.operators.sizes import fits_broadcast
from cardwatch.operators.timeline import previous, with_previous
from cardwatch.rules.definitions import (
    DEFAULT_THRESHOLDS,
    EVENT_TYPES,
    RULES,
    SEQUENCE_ORDER,
    Limits,
    is_city_change,
    contract_end_date,
    is_after_day,
    passport_end_date,
    is_amount_probing,
)
from cardwatch.sources.scratch import materialize
from cardwatch.tables import FRAUD_REPORT

PROBING_FIELDS = ("transaction_date", "amount", "oper_result")


def operations_with_holder(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``passport`` and ``client_id``, dropping transactions with no timestamp or passport."""
    holder_keys = holders.where(isnotnull("passport")).select(
        "card_num", "client_id", "passport"
    )
    return with_holder(
        transactions.where(isnotnull("transaction_date")), holder_keys, "inner"
    )


def join_key_sampler(transactions: DataFrame, cities: DataFrame) -> Sampler:
    """Build a shared sampler to detect skew by card, person and, for a shuffle join, terminal."""
    join_keys = ["card_num"] if fits_broadcast(cities) else ["card_num", "terminal"]
    return shared_sampler(transactions.select(join_keys))


def person_sampler(
    transactions: DataFrame, holders: DataFrame, sampler: Sampler | None = None
) -> Sampler:
    """Build a sampler of passports and timestamps for detecting skewed days.

    Transactions are sampled before any join to keep the detection cheap.
    """
    card_passports = holders.select("card_num", "passport")
    sample_fn = sampler or (lambda fraction: transactions.sample(fraction, SAMPLE_SEED))
    return lambda fraction: lookup(sample_fn(fraction), card_passports, "card_num")


def with_previous_operations(
    operations: DataFrame,
    fields: Sequence[str],
    max_lag: int,
    horizon: timedelta,
    sampler: Sampler | None = None,
    sorts: int = 1,
    key_sampler: Sampler | None = None,
) -> DataFrame:
    """Add lagged ``fields`` from the preceding operations of the same passport.

    Duplicate operations are ordered by ``load_dt`` if that column is present.
    """
    order_by = [
        name for name in (*SEQUENCE_ORDER, "load_dt") if name in operations.columns
    ]
    return with_previous(
        operations,
        "passport",
        order_by,
        fields,
        max_lag,
        horizon,
        sampler,
        sorts,
        key_sampler,
    )


def operations_after(
    transactions: DataFrame, holders: DataFrame, end_date: Column
) -> DataFrame:
    """Return operations made after their holder's ``end_date``, with the holder's columns."""
    if not fits_broadcast(holders):
        # Few cards have expired. Materialize them so Spark knows whether it can broadcast them.
        max_date = transactions.select(
            to_calendar_date(F.max("transaction_date"))
        ).scalar()
        holders = materialize(holders.where(end_date < max_date))
    return with_holder(transactions, holders, "inner").where(is_after_day(end_date))


def invalid_passport_hits(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Return operations made after the holder's passport expired or was blocked."""
    return operations_after(transactions, holders, passport_end_date())


def invalid_account_hits(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Return operations made after the account's contract ended."""
    return operations_after(transactions, holders, contract_end_date())


def diff_town_hits(
    operations: DataFrame,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return operations made too soon after the person's previous one, and in a different city.

    ``operations`` must have ``passport`` and ``city`` columns. ``prev_event_dt``, ``prev_city`` and
    ``prev_card_num`` describe the previous operation.
    """
    fields = ["transaction_date", "city", "card_num"]
    lagged_df = with_previous_operations(
        operations, fields, 1, thresholds.travel_time, sampler
    )
    return lagged_df.where(is_city_change(thresholds.travel_time)).select(
        *operations.columns,
        previous("transaction_date").alias("prev_event_dt"),
        previous("city").alias("prev_city"),
        previous("card_num").alias("prev_card_num"),
    )


def amount_selection_hits(
    operations: DataFrame,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return successful operations that follow the same person's rejects of decreasing amounts.

    ``first_dt`` and ``first_amount`` describe the first rejected operation.
    """
    num_rejects = thresholds.probing_rejects
    lagged_df = with_previous_operations(
        operations, PROBING_FIELDS, num_rejects, thresholds.probing_time, sampler
    )
    return lagged_df.where(
        is_amount_probing(num_rejects, thresholds.probing_time)
    ).select(
        *operations.columns,
        previous("transaction_date", num_rejects).alias("first_dt"),
        previous("amount", num_rejects).alias("first_amount"),
    )


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def with_validity_flags(
    transactions: DataFrame, holders: DataFrame, sampler: Sampler | None = None
) -> DataFrame:
    """Add ``client_id``, ``passport``, ``invalid_passport`` and ``invalid_account`` to each row."""
    return with_holder(transactions, holders, sampler=sampler).select(
        *transactions.columns,
        "client_id",
        "passport",
        _null_to_false(is_after_day(passport_end_date())).alias("invalid_passport"),
        _null_to_false(is_after_day(contract_end_date())).alias("invalid_account"),
    )


def _with_validity_and_city(
    transactions: DataFrame,
    holders: DataFrame,
    cities: DataFrame,
    sampler: Sampler | None,
) -> DataFrame:
    """Apply :func:`with_validity_flags` and add the terminal's ``city``.

    If the city join needs a shuffle, it runs first. This keeps the holder columns out of that
    shuffle and leaves the rows ordered by card, which compresses best in the next shuffle.
    """
    if fits_broadcast(cities):
        return lookup(
            with_validity_flags(transactions, holders, sampler), cities, "terminal"
        )
    with_city_df = salted_lookup(transactions, cities, "terminal", sampler=sampler)
    flagged_df = with_validity_flags(with_city_df, holders, sampler)
    city_cols = cities.drop("terminal").columns
    return flagged_df.select(*flagged_df.drop(*city_cols).columns, *city_cols)


def materialize_holders(holders: DataFrame) -> DataFrame:
    """Materialize the holders for reuse by the sample and the join.

    This also lets the broadcast decision use their actual size.
    """
    return materialize(holders.drop("account"))


def flag_transactions(
    transactions: DataFrame,
    holders: DataFrame,
    cities: DataFrame,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    also: dict[str, Column] | None = None,
    sorts: int = 1,
    holders_stored: bool = False,
    key_sampler: Sampler | None = None,
) -> DataFrame:
    """Add ``client_id``, ``passport``, ``city`` and one flag per rule to every transaction.

    Cards and timestamps are sampled first to find days that are too large for one task. All four
    rules then share one pass through the joins and one sort. Extra columns in ``also`` can reuse
    that sort through :func:`cardwatch.operators.timeline.previous`. If they define their own
    windows, set ``sorts`` to the total number of sorts.

    To share work across calls, pass the result of :func:`materialize_holders` with
    ``holders_stored=True``, and a :func:`join_key_sampler` built on a superset of each call's
    transactions.
    """
    if not holders_stored:
        holders = materialize_holders(holders)
    # Only shuffle joins check for hot keys; without any, the sample has just one consumer.
    if not (fits_broadcast(holders) and fits_broadcast(cities)):
        key_sampler = key_sampler or join_key_sampler(transactions, cities)
    enriched_df = _with_validity_and_city(transactions, holders, cities, key_sampler)
    lagged_df = with_previous_operations(
        enriched_df,
        [*PROBING_FIELDS, "terminal", "city"],
        thresholds.probing_rejects,
        thresholds.horizon,
        sampler=person_sampler(transactions, holders),
        sorts=sorts,
        key_sampler=person_sampler(transactions, holders, key_sampler),
    )
    return lagged_df.select(
        *enriched_df.columns,
        _null_to_false(is_city_change(thresholds.travel_time)).alias("diff_town"),
        _null_to_false(
            is_amount_probing(thresholds.probing_rejects, thresholds.probing_time)
        ).alias("amount_selection"),
        *[column.alias(name) for name, column in (also or {}).items()],
    )


def is_flagged() -> Column:
    """Return whether at least one rule flags a row of :func:`flag_transactions`."""
    return reduce(or_, map(col, RULES))


def explode_rule_hits(flagged_df: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """Explode each row into one row per triggered rule, with that rule's ``event_type``."""
    event_types = array(*[when(col(rule), EVENT_TYPES[rule]) for rule in rules])
    hits = flagged_df.where(reduce(or_, map(col, rules)))
    return hits.withColumn("event_type", explode(event_types)).where(
        isnotnull("event_type")
    )


def to_report_events(
    hits: DataFrame, clients: DataFrame, report_dt: datetime
) -> DataFrame:
    """Turn operations with an ``event_type`` into report rows with the client's name and phone."""
    contacts = clients.select("client_id", full_name().alias("fio"), "phone")
    timestamp_cols = {
        "event_dt": col("transaction_date"),
        "report_dt": timestamp_ntz_literal(report_dt),
    }
    return (
        lookup(hits, contacts, "client_id")
        .withColumns(timestamp_cols)
        .select(*FRAUD_REPORT.columns)
    )
