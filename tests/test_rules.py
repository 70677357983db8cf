"""Boundary tests for each fraud rule, using handwritten rows."""

from collections import Counter
from datetime import timedelta

import pytest
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS, Limits
from cardwatch.rules.detection import (
    to_report_events,
    flag_transactions,
    explode_rule_hits,
)
from tests.support import tiny_bank
from tests.support.frames import at, collect_row_counts, collect_sorted_values
from tests.support.tiny_bank import make_operation, make_rejected_operation


def flagged(spark, *operations, limits=DEFAULT_THRESHOLDS):
    transactions_df = tiny_bank.transactions(spark, *operations)
    return flag_transactions(
        transactions_df, tiny_bank.holders(spark), tiny_bank.cities(spark), limits
    )


def get_flagged_ids(spark, rule, *operations, limits=DEFAULT_THRESHOLDS):
    return collect_sorted_values(
        flagged(spark, *operations, limits=limits).where(rule), "transaction_id"
    )


def test_passport_is_valid_through_expiry_or_blacklist_date(spark):
    assert get_flagged_ids(
        spark,
        "invalid_passport",
        make_operation("on the day of expiry", "01 23:59:59", "expired"),
        make_operation("after expiry", "02 00:00", "expired"),
        make_operation("on the day of blocking", "01 10:00", "blocked"),
        make_operation("after blocking", "02 10:00", "blocked", result="REJECT"),
        make_operation("expired without a number", "02 10:00", "paperless"),
        make_operation("without a time", None, "expired"),
        make_operation("without an end date", "30 10:00"),
    ) == ["after blocking", "after expiry", "expired without a number"]


def test_invalid_account_rule_checks_only_account_linked_to_card(spark):
    assert (
        get_flagged_ids(
            spark,
            "invalid_account",
            make_operation("on the last day", "01 23:59:59", "lapsed"),
            *[make_operation("after the end", "02 00:00", "lapsed")] * 2,
            make_operation("on another account", "02 00:00"),
            make_operation("without a client", "02 00:00", "ownerless"),
            make_operation("without a card", "02 00:00", None),
        )
        == ["after the end"] * 2
    )


def test_travel_rule_compares_consecutive_operations(spark, either_scale):
    assert get_flagged_ids(
        spark,
        "diff_town",
        make_operation("first", "05 10:00"),
        make_operation("just in time", "05 10:59:59", "twin", "away", result="REJECT"),
        make_operation("exactly an hour", "05 11:59:59"),
        make_operation("city unknown", "05 12:10", terminal="unlisted"),
        make_operation("after the unknown city", "05 12:20", terminal="away"),
        make_operation("late evening", "05 23:30"),
        make_operation("past midnight", "06 00:29:59", terminal="away"),
        make_operation("tie 2", "07 10:00"),
        make_operation("tie 1", "07 10:00", terminal="away"),
        make_operation("no passport", "08 10:00", "paperless"),
        make_operation("no passport either", "08 10:01", "paperless", "away"),
    ) == ["just in time", "past midnight", "tie 2"]


def make_amount_probing_operations(
    day: int, transaction_id: str, amounts=(100, 90, 80, 70), ends="13:19:59"
):
    *rejected_amounts, approved_amount = amounts
    rejects = [
        make_rejected_operation(f"{day:02d} 13:0{n}", amount)
        for n, amount in enumerate(rejected_amounts)
    ]
    return [
        *rejects,
        make_operation(transaction_id, f"{day:02d} {ends}", amount=approved_amount),
    ]


def test_probing_requires_three_decreasing_rejects_immediately_before_success(
    spark, either_scale
):
    assert get_flagged_ids(
        spark,
        "amount_selection",
        *make_amount_probing_operations(1, "just in time"),
        *make_amount_probing_operations(2, "exactly twenty minutes", ends="13:20:00"),
        *make_amount_probing_operations(3, "equal rejects", (100, 100, 80, 70)),
        *make_amount_probing_operations(4, "equal success", (100, 90, 80, 80)),
        *make_amount_probing_operations(5, "two rejects", (90, 80, 70)),
        *make_amount_probing_operations(6, "unknown amount", (100, None, 80, 70)),
        *make_amount_probing_operations(
            7, "last three of four", (5, 100, 90, 80, 70), ends="13:20:30"
        ),
        *make_amount_probing_operations(8, "interrupted"),
        make_operation("in between", "08 13:01:30", "twin", amount=85, result=None),
        make_rejected_operation("09 23:50", 100),
        make_rejected_operation("09 23:59", 90, card="twin"),
        make_rejected_operation("10 00:00", 80),
        make_operation("past midnight", "10 00:09", amount=70),
    ) == ["just in time", "last three of four", "past midnight"]


def test_thresholds_support_multi_day_lookback(spark):
    limits = Limits(travel_time=timedelta(days=3))
    operations = make_operation("leaves", "01 12:00"), make_operation(
        "arrives", "04 11:00", terminal="away"
    )
    assert get_flagged_ids(spark, "diff_town", *operations, limits=limits) == [
        "arrives"
    ]


@pytest.mark.parametrize(
    "setting", [{"travel_time": timedelta(0)}, {"probing_rejects": 0}]
)
def test_thresholds_must_be_positive(setting):
    with pytest.raises(ValueError):
        Limits(**setting)


def test_operation_is_reported_once_per_rule_with_its_own_client(spark):
    flagged_df = flagged(
        spark,
        make_operation("1", "02 10:00"),
        make_operation("2", "02 10:01", "lapsed", "away"),
        make_operation("3", "02 10:02", "twin"),
    )
    report_dt = at("03 06:00")
    events_df = to_report_events(
        explode_rule_hits(flagged_df), tiny_bank.master_data(spark)[2], report_dt
    )
    assert collect_row_counts(events_df) == Counter(
        [
            (at("02 10:01"), "P-plain", "Ольхин", "000", "invalid_account", report_dt),
            (at("02 10:01"), "P-plain", "Ольхин", "000", "diff_town", report_dt),
            (at("02 10:02"), "P-plain", "Ия ", None, "diff_town", report_dt),
        ]
    )
