"""Supervised fraud scoring, using investigators' verdicts as labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
)

from cardwatch.models.features import FEATURES
from cardwatch.operators.sieve import key_hashes, split_by_key_hashes, sparse_lookup
from cardwatch.session import create_small_df
from cardwatch.sources.scratch import materialize

# Further digits are floating-point noise from the order in which tasks sum their gradients.
_SCORE_DIGITS = 6


def train_model(features: DataFrame, verdicts: DataFrame, path: str) -> None:
    """Fit a logistic regression on the labelled rows of ``features`` and save it to a new path.

    Labels are scarce and noisy, which suits a regularized linear model, and its coefficients
    can be explained to an investigator.
    """
    label = col("is_fraud").cast("double").alias("label")
    join_keys = ["transaction_id"]
    verdicts = materialize(verdicts)
    candidates, _ = split_by_key_hashes(
        features, join_keys, key_hashes(verdicts, join_keys)
    )
    labelled = candidates.join(verdicts, join_keys).select(label, *FEATURES)
    # One all-zero example per class keeps the model well defined when labels are missing.
    prior = create_small_df(features.sparkSession, [(0.0,), (1.0,)], "label double")
    examples = materialize(
        labelled.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(examples).save(path)


def score_operations(features: DataFrame, path: str) -> DataFrame:
    """Use the saved model to predict each operation's fraud probability, conditional on review."""
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    scored = PipelineModel.load(path).transform(features)
    return scored.select(
        "transaction_id", "transaction_date", probability.alias("score")
    )


def compute_threshold_curve(
    scores: DataFrame, verdicts: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute alert volume, confirmed fraud, precision and recall at each score ``threshold``.

    Precision is measured on labelled alerts. Thresholds with an empty score bucket are omitted.
    """
    bucket = least(floor(col("score") * steps), lit(steps - 1)).alias("level")
    histogram = (
        sparse_lookup(scores, verdicts, "transaction_id")
        .groupBy(bucket)
        .agg(
            count("*").alias("alerts"),
            count("is_fraud").alias("judged"),
            count_if("is_fraud").alias("confirmed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per bucket.
    window = Window.orderBy(desc("level"))
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alerts, labelled, confirmed = (
        F.sum(name).over(window) for name in histogram.columns[1:]
    )
    return histogram.select(
        (col("level") / steps).alias("threshold"),
        alerts.alias("alerts"),
        labelled.alias("judged"),
        confirmed.alias("confirmed"),
        try_divide(confirmed, labelled).alias("precision_rate"),
        try_divide(confirmed, F.sum("confirmed").over(full_frame)).alias("recall_rate"),
    )
