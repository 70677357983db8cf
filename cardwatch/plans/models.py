"""Machine learning jobs on transaction data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwatch.functions.clock import timestamp_ntz_literal
from cardwatch.models.anomalies import score_anomalies
from cardwatch.models.discovery import propose_rules
from cardwatch.models.features import build_operation_features
from cardwatch.models.scoring import (
    score_operations,
    compute_threshold_curve,
    train_model,
)
from cardwatch.models.segments import segment_cards
from cardwatch.plans.dataset import Dataset, open_warehouse
from cardwatch.sources.scratch import new_scratch_path

# Default training cutoff: jobs train on labeled transactions before this timestamp.
TRAINING_END = datetime(2024, 3, 14)


def _build_features(data: Dataset) -> DataFrame:
    return build_operation_features(
        data.transactions, data.screened_holders, data.cities
    )


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train and save a model on labeled transactions before ``training_end``, then score later ones.

    The score prioritizes rule-based alerts and detects fraud that triggers no rule.
    """
    data = Dataset(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark, "fraud-model")
    features = _build_features(data)
    is_training = col("transaction_date") < timestamp_ntz_literal(training_end)
    train_model(features.where(is_training), data.verdicts, model_path)
    return score_operations(features.where(~is_training), model_path)


def score_threshold_curve(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Compute alert count, precision and recall per score threshold on held-out labels.

    Use this to choose an alert threshold that fits the available review capacity.
    """
    scores = fraud_score_model(spark, data_dir, training_end=training_end)
    return compute_threshold_curve(scores, Dataset(spark, data_dir).verdicts)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction, relative to its cardholder.

    Labels are not used because they only cover known fraud patterns.
    """
    data = Dataset(spark, data_dir)
    return score_anomalies(data.transactions, data.holders, data.cities)


def card_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster cards into five behavioural segments and store the centroids.

    Activity that is suspicious on a rarely used card is routine on a corporate card, so limits are
    best set per segment.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    return segment_cards(warehouse, Dataset(spark, data_dir).transactions)


def discover_fraud_rules(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Propose rules for fraud the four existing rules miss, and evaluate them on held-out labels.

    Unlike a score, a rule can be explained to a client. Proposed rules are short and raise few
    enough alerts to be adopted.
    """
    data = Dataset(spark, data_dir)
    return propose_rules(_build_features(data), data.verdicts, training_end)
