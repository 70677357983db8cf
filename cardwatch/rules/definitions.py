"""Conditions for the four fraud rules, shared by batch jobs, streaming jobs and models."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, least

from cardwatch.functions.clock import is_within_interval, to_calendar_date
from cardwatch.functions.money import is_success
from cardwatch.operators.timeline import previous

# Maps each rule's flag column to its event type in the report.
EVENT_TYPES = {
    "invalid_passport": "invalid_or_blacklist_passport",
    "invalid_account": "invalid_account",
    "diff_town": "diff_town",
    "amount_selection": "amount_selection",
}
RULES = tuple(EVENT_TYPES)

# Sort order for a person's transactions. Rows that tie on all these columns are duplicates.
SEQUENCE_ORDER = (
    "transaction_date",
    "transaction_id",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


@dataclass(frozen=True)
class Limits:
    """Thresholds for the two sequence rules. Both time limits are exclusive."""

    travel_time: timedelta = timedelta(hours=1)
    probing_time: timedelta = timedelta(minutes=20)
    probing_rejects: int = 3

    def __post_init__(self):
        if (
            min(self.travel_time, self.probing_time) <= timedelta(0)
            or self.probing_rejects < 1
        ):
            raise ValueError(f"all limits must be positive: {self}")

    @property
    def horizon(self) -> timedelta:
        """The longest lookback window of any rule."""
        return max(self.travel_time, self.probing_time)


DEFAULT_THRESHOLDS = Limits()


def passport_end_date() -> Column:
    """Return the passport's expiry date or blacklist date, whichever is earlier."""
    return least("passport_valid_to", "blocked_on")


def contract_end_date() -> Column:
    """Return the last valid day of the card's account."""
    return col("valid_to")


def is_after_day(last_day: Column) -> Column:
    """Check whether the transaction's calendar date is strictly after ``last_day``."""
    return to_calendar_date("transaction_date") > last_day


def is_city_change(time_limit: timedelta) -> Column:
    """Check if the person's previous transaction was in another city under ``time_limit`` earlier."""
    within_limit = is_within_interval(
        previous("transaction_date"), "transaction_date", time_limit
    )
    return (previous("city") != col("city")) & within_limit


def is_amount_probing(num_rejects: int, time_limit: timedelta) -> Column:
    """Check whether a successful transaction follows ``num_rejects`` consecutive rejects.

    The whole sequence must have strictly decreasing amounts and span less than ``time_limit``.
    """
    conditions = [is_success()]
    next_amount = col("amount")
    for offset in range(1, num_rejects + 1):
        amount = previous("amount", offset)
        conditions += [
            previous("oper_result", offset) == "REJECT",
            amount > next_amount,
        ]
        next_amount = amount
    within_limit = is_within_interval(
        previous("transaction_date", num_rejects), "transaction_date", time_limit
    )
    return reduce(and_, conditions) & within_limit
