"""Tests for the ML models, evaluated against held-out verdicts."""

import shutil
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from cardwatch.functions.clock import timestamp_ntz_literal
from cardwatch.models.discovery import propose_rules
from cardwatch.models.features import FEATURES, build_operation_features
from cardwatch.models.scoring import compute_threshold_curve
from cardwatch.models.segments import SEGMENT_CENTRES, segment_cards
from cardwatch.plans import models
from cardwatch.plans.dataset import Dataset
from cardwatch.plans.rules_sql import VERDICT_STEPS
from cardwatch.session import create_small_df
from cardwatch.tables import CASE_VERDICTS
from tests.support import tiny_bank
from tests.support.brute_force import area_under_roc
from tests.support.frames import at, collect_row_counts, collect_sorted_values
from tests.support.odd_bank import INPUT_TABLES
from tests.support.sql import query

LATER_IDS_SQL = """
SELECT transaction_id, min(transaction_date) AS earliest FROM card_transactions
WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING earliest >= '2024-03-14'
"""


def compute_auc(data_dir: str, rows) -> float:
    verdicts = dict(query(data_dir, f"WITH {VERDICT_STEPS} FROM verdicts"))
    return area_under_roc(
        [(row[-1], verdicts[row[0]]) for row in rows if row[0] in verdicts]
    )


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return collect_row_counts(models.fraud_score_model(spark, sample_dir))


def test_model_scores_all_holdout_ids_and_meets_auc_threshold(sample_dir, scores):
    assert sorted(row[:2] for row in scores.elements()) == sorted(
        query(sample_dir, LATER_IDS_SQL)
    )
    assert all(0 <= score <= 1 for _, _, score in scores)
    assert compute_auc(sample_dir, scores) >= 0.88


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, scores, tmp_path):
    original = Dataset(spark, sample_dir)
    blinded = Dataset(spark, str(tmp_path))
    for table in INPUT_TABLES:
        if table != CASE_VERDICTS:
            shutil.copy(original.path(table), blinded.path(table))
    scored_ids = create_small_df(
        spark, [row[:1] for row in scores], "transaction_id string"
    )
    train_verdicts = original.read(CASE_VERDICTS).join(
        scored_ids, "transaction_id", "left_anti"
    )
    train_verdicts.write.parquet(blinded.path(CASE_VERDICTS))
    assert collect_row_counts(models.fraud_score_model(spark, blinded.folder)) == scores


def test_features_are_finite_and_have_no_lookahead(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    is_past = col("transaction_date") < timestamp_ntz_literal(at("10 12:00"))
    future_ids = data.transactions.where(~is_past).select("transaction_id")

    def collect_past_features(transactions) -> np.ndarray:
        df = build_operation_features(transactions, data.screened_holders, data.cities)
        past_df = df.join(future_ids, "transaction_id", "left_anti").orderBy(
            "transaction_id"
        )
        return np.array(past_df.select(*FEATURES).collect(), dtype=float)

    from_full_data = collect_past_features(data.transactions)
    assert from_full_data.size and np.isfinite(from_full_data).all()
    assert collect_past_features(data.transactions.where(is_past)) == pytest.approx(
        from_full_data
    )


def test_threshold_curve_accumulates_in_descending_score_order(spark):
    cases = [("a", 1.0, True), ("b", 0.8, None), ("c", 0.5, False), ("d", 0.1, True)]
    df = create_small_df(
        spark, cases, "transaction_id string, score double, is_fraud boolean"
    )
    curve = compute_threshold_curve(
        df.drop("is_fraud"), df.drop("score").dropna(), steps=4
    )
    assert sorted(collect_row_counts(curve)) == [
        (0.0, 4, 3, 2, 2 / 3, 1.0),
        (0.5, 3, 2, 1, 0.5, 0.5),
        (0.75, 2, 1, 1, 1.0, 0.5),
    ]


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    assert (
        compute_auc(sample_dir, models.anomaly_scores(spark, sample_dir).collect())
        >= 0.85
    )


def test_every_id_gets_one_finite_anomaly_score(spark, odd_dir):
    rows = models.anomaly_scores(spark, odd_dir).collect()
    sql = "SELECT DISTINCT transaction_id FROM card_transactions WHERE transaction_id IS NOT NULL"
    assert sorted(row[:1] for row in rows) == sorted(query(odd_dir, sql))
    assert np.isfinite([row.score for row in rows]).all()


def test_large_input_plan_gives_same_features_and_anomaly_scores(
    spark, odd_dir, request
):
    def collect_results():
        data = Dataset(spark, odd_dir)
        features = build_operation_features(
            data.transactions, data.screened_holders, data.cities
        )
        rounded = features.select(
            "transaction_id", *(F.round(name, 6) for name in FEATURES)
        )
        scores = dict(models.anomaly_scores(spark, odd_dir).collect())
        return Counter(rounded.collect()), scores

    features, scores = collect_results()
    request.getfixturevalue("as_if_huge")
    assert collect_results() == (features, pytest.approx(scores))


def distances_to(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest k-means cost (sum of squared distances) over 100 random restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            labels = distances_to(centroids, points).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append((distances_to(centroids, points).min(axis=1) ** 2).sum())
    return min(costs)


def test_segments_are_close_to_reference_kmeans(spark, any_dir):
    cards = query(
        any_dir,
        """SELECT card_num, count(*) AS n, ln(n), ln(1 + avg(abs(amount))),
                  count(*) FILTER (oper_result = 'REJECT') / n,
                  count(*) FILTER (oper_type = 'WITHDRAW') / n,
                  count(*) FILTER (hour(transaction_date) < 6) / n
           FROM card_transactions
           WHERE COLUMNS(['card_num', 'transaction_date', 'amount']) IS NOT NULL
           GROUP BY card_num HAVING n >= 10 ORDER BY card_num""",
    )
    rows = models.card_segments(spark, any_dir).orderBy("card_num").collect()
    assert [row[:2] for row in rows] == [card[:2] for card in cards]
    features = np.array([card[2:] for card in cards])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    distances = distances_to(
        np.array([points[segments == n].mean(axis=0) for n in range(5)]), points
    )
    assigned_distances = distances[np.arange(len(points)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 1.15 * best_kmeans_cost(points, 5)


@pytest.mark.parametrize(
    ("amounts", "sizes"),
    [
        ([5] * 3, [3]),
        ([5, 5, 90], [1, 2]),
        ([5] * 30 + [6, 7, 8, 90_000], [1, 1, 1, 1, 30]),
    ],
)
def test_few_distinct_feature_vectors_get_one_segment_each(
    spark, warehouse, amounts, sizes
):
    operations = [
        tiny_bank.make_operation(None, "01 10:00", f"card {n}", amount=amount)
        for n, amount in enumerate(amounts)
    ]
    cards = segment_cards(warehouse, tiny_bank.transactions(spark, *operations * 10))
    assert collect_sorted_values(cards, "distance") == pytest.approx([0] * len(amounts))
    assert collect_sorted_values(warehouse.read(SEGMENT_CENTRES), "cards") == sizes


def test_injected_pattern_is_discovered_and_generalizes_to_holdout(spark):
    row_id = col("id")
    random_flags = {
        name: (pmod(F.hash(lit(name), row_id), lit(4)) == 0).cast("double")
        for name in ("at_night", "is_withdrawal", "is_rejected", "diff_town")
    }
    event_time = (
        timestamp_ntz_literal(at("01 00:00")) + lit(timedelta(minutes=10)) * row_id
    )
    features = spark.range(3000).withColumns(
        {"transaction_id": row_id, "transaction_date": event_time}
        | dict.fromkeys(FEATURES, lit(0.0))
        | random_flags
    )
    is_fraud = expr("at_night + is_withdrawal = 2 OR diff_town + is_rejected = 2")
    verdicts = features.select("transaction_id", is_fraud.alias("is_fraud"))
    # The pattern matches about 1/16 of the operations.
    assert propose_rules(
        features, verdicts, at("14 00:00"), max_alert_share=0.005
    ).isEmpty()
    [rule] = propose_rules(
        features, verdicts, at("14 00:00"), max_alert_share=0.1
    ).collect()
    assert rule.description == "before 06:00; cash withdrawal"
    assert rule.holdout_precision == 1
    assert rule.alerts == features.where(rule.predicate).where("diff_town = 0").count()


def test_discovered_rules_generalize_to_holdout(spark, sample_dir):
    proposals = models.discover_fraud_rules(spark, sample_dir).collect()
    true_positives = sum(rule.holdout_frauds for rule in proposals)
    assert true_positives > 0.6 * sum(rule.holdout_judged for rule in proposals)
