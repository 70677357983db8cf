"""Tests that compare approximate job results with exact values."""

from bisect import bisect_left, bisect_right

import pytest

from cardwatch.plans import analytics, quality
from cardwatch.plans.rules_sql import RULE_STEPS
from tests.support.sql import query


def test_approx_active_cards_are_within_tolerance(spark, any_dir):
    exact_rows = query(
        any_dir,
        f"""WITH {RULE_STEPS}
            SELECT city, week_start, count(*), count(DISTINCT card_num)
            FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM located)
            WHERE COLUMNS(['card_num', 'city', 'week_start']) IS NOT NULL
            GROUP BY CUBE (city, week_start)""",
    )
    rows = analytics.approx_active_cards(spark, any_dir).collect()
    estimates = {row[:3]: row.active_cards for row in rows}
    assert len(rows) == len(exact_rows)
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.03, abs=1
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, any_dir):
    sql = """SELECT oper_type, oper_result, list(amount ORDER BY amount)
             FROM card_transactions WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (oper_type, result): amounts
        for oper_type, result, amounts in query(any_dir, sql)
    }
    for row in analytics.approx_amount_quantiles(spark, any_dir).collect():
        amounts = groups.pop(row[:2])
        count = len(amounts)
        assert (row.operations, row.min_amount, row.max_amount) == (
            count,
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * count - 1
    assert not groups


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, any_dir):
    rows = analytics.approx_heavy_hitters(spark, any_dir).collect()
    for key_kind, column in [("card", "card_num"), ("terminal", "terminal")]:
        sql = f"""SELECT {column}, count(*) FROM card_transactions
                  WHERE oper_result = 'REJECT' AND {column} IS NOT NULL GROUP BY ALL"""
        exact_counts = dict(query(any_dir, sql))
        total = sum(exact_counts.values())
        heavy_hitters = {row.key_value: row for row in rows if row.key_kind == key_kind}
        assert set(heavy_hitters) >= {
            key for key, count in exact_counts.items() if count >= 0.002 * total
        }
        for key, row in heavy_hitters.items():
            assert exact_counts[key] >= 0.001 * total
            assert abs(row.rejects - exact_counts[key]) <= 0.001 * total
            assert row.total_rejects == total


def test_blacklist_prefilter_is_compact_and_has_no_false_negatives(
    spark, any_dir, tmp_path
):
    blacklist = {
        row[0] for row in query(any_dir, "SELECT passport FROM passport_blacklist")
    }
    sql = "SELECT client_id, passport_num FROM bank_clients WHERE passport_num IS NOT NULL"
    rows = quality.blacklist_prefilter(spark, any_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(query(any_dir, sql))
    assert not {row.passport_num for row in rows if not row.maybe_listed} & blacklist
    assert len({row.passport_num for row in rows if row.maybe_listed} - blacklist) <= 2
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.rglob("*") if file.is_file()
    )
    assert stored_bytes <= 4 * len(blacklist) + 4096
