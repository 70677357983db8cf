"""Check job outputs against hand-calculated results for a few days of sample bank data."""

import pytest

from cardwatch.plans.catalog import JOBS
from tests.support import tiny_bank
from tests.support.frames import at, march_date
from tests.support.tiny_bank import make_operation, make_rejected_operation

ACCOUNT = "invalid_account"
PASSPORT = "invalid_or_blacklist_passport"
PROBING, TRAVEL = "amount_selection", "diff_town"


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a function that runs a job and returns its sorted rows. March 4 is a Monday."""
    data_dir = tiny_bank.write(
        tmp_path_factory.mktemp("worked") / "bank",
        *(
            make_rejected_operation(f"04 10:0{minute}", amount)
            for minute, amount in enumerate([90, 80, 70])
        ),
        make_operation("probe", "04 10:05", terminal="away", amount=60),
        make_operation("a day on", "05 10:05", "lapsed", amount=5),
        make_operation("too long after", "06 10:05:01", "lapsed", result="REJECT"),
        *(
            make_operation(f"blocked {hour}", f"06 {hour:02d}:00", "blocked", amount=1)
            for hour in range(20)
        ),
        make_operation("harmless", "07 12:00"),
        verdicts=[
            (1, "probe", True, march_date(6)),
            (2, "probe", False, march_date(9)),
            (3, "a day on", None, None),
            (4, "too long after", False, march_date(8)),
        ],
    )
    return lambda job_name, **kwargs: sorted(
        JOBS[job_name](spark, data_dir, **kwargs).collect(), key=str
    )


def test_fraud_cases_split_on_gaps_longer_than_one_day(answer):
    assert answer("fraud_cases") == [
        ("P-blocked", 1, at("06 00:00"), at("06 19:00"), 20, PASSPORT),
        (
            "P-plain",
            1,
            at("04 10:05"),
            at("05 10:05"),
            3,
            f"{PROBING},{TRAVEL},{ACCOUNT}",
        ),
        ("P-plain", 2, at("06 10:05:01"), at("06 10:05:01"), 1, ACCOUNT),
    ]


def test_clients_are_ranked_by_deduplicated_successful_amount(answer):
    assert answer("client_fraud_ranking") == [
        (1, "plain", 65, 3, 7, 3, at("06 10:05:01")),
        (2, "blocked", 20, 20, 20, 1, at("06 19:00")),
    ]


def test_terminals_with_few_operations_are_not_ranked(answer):
    assert answer("terminal_fraud_ranking") == [("Бор", 1, "home", 26, 22, 22 / 26)]


def test_review_sample_takes_up_to_ten_rows_per_stratum(answer):
    sampled_rows = [
        (row.event_date.day, row.event_type, row.weight)
        for row in answer("review_sample")
    ]
    small_strata_rows = [
        (4, PROBING, 1),
        (4, TRAVEL, 1),
        (5, ACCOUNT, 1),
        (6, ACCOUNT, 1),
    ]
    assert sampled_rows == small_strata_rows + [(6, PASSPORT, 2)] * 10


def test_exposure_cube_counts_distinct_people_per_cell(answer):
    cells = {row[:4]: row[4:] for row in answer("fraud_exposure_cube")}
    assert len(cells) == 2 * (4 + 2 + 4 + 1)
    assert cells[7, None, None, None] == (24, 2, 145)
    assert cells[1, march_date(4), "Гай", None] == (2, 1, 120)
    assert cells[0, march_date(4), "Бор", ACCOUNT] == (2, 1, 5)


def test_fraud_trend_spans_first_to_last_event_date(answer):
    assert [row for row in answer("fraud_trend") if row.event_type == ACCOUNT] == [
        (march_date(4), ACCOUNT, 0, 4, 0, None, False),
        (march_date(5), ACCOUNT, 1, 1, 1_000, None, False),
        (march_date(6), ACCOUNT, 1, 21, 1_000 / 21, None, False),
    ]


def test_alert_stays_in_backlog_until_first_decision(answer):
    assert answer("review_backlog") == [
        (PROBING, march_date(4), 1, 0, 1, 0, 0),
        (PROBING, march_date(6), 0, 1, 0, None, None),
        (TRAVEL, march_date(4), 1, 0, 1, 0, 0),
        (TRAVEL, march_date(6), 0, 1, 0, None, None),
        (ACCOUNT, march_date(5), 1, 0, 1, 0, 0),
        (ACCOUNT, march_date(6), 1, 0, 2, 1, 0),
        (ACCOUNT, march_date(8), 0, 1, 1, 3, 3),
        (PASSPORT, march_date(6), 20, 0, 20, 0, 0),
    ]
