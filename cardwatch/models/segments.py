"""K-means segmentation of cards by usage pattern."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from cardwatch.functions.money import is_reject
from cardwatch.models.features import at_night, is_withdrawal
from cardwatch.session import run_concurrently
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Warehouse, overwrite
from cardwatch.tables import Table

SEGMENT_FEATURES = (
    "log_operations",
    "log_amount",
    "reject_share",
    "withdrawal_share",
    "night_share",
)
SEGMENT_CENTRES = Table(
    "segment_centres",
    {"segment": "int", "cards": "bigint", **dict.fromkeys(SEGMENT_FEATURES, "double")},
)


def _build_card_features(transactions: DataFrame, min_operations: int) -> DataFrame:
    operations = count("*")
    features = [
        log(operations),
        log1p(F.sum(F.abs("amount")).cast("double") / operations),
        *[
            count_if(flag) / operations
            for flag in (is_reject(), is_withdrawal(), at_night())
        ],
    ]
    return (
        transactions.dropna(subset=["card_num", "transaction_date", "amount"])
        .groupBy("card_num")
        .agg(
            operations.alias("operations"),
            *[expr.alias(name) for expr, name in zip(features, SEGMENT_FEATURES)],
        )
        .where(col("operations") >= min_operations)
    )


def _fit_best_kmeans(starts: int, segments: int, points: DataFrame) -> KMeansModel:
    """Fit several seeds concurrently and keep the lowest-cost model, to avoid poor local optima."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=segments, seed=seed, initSteps=3, maxIter=40, tol=0.01)
        return kmeans.setPredictionCol("segment").fit(points)

    models = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in range(starts)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_cards(
    warehouse: Warehouse,
    transactions: DataFrame,
    segments: int = 5,
    min_operations: int = 10,
    starts: int = 6,
) -> DataFrame:
    """Assign a ``segment`` and centroid ``distance`` to cards with at least ``min_operations``.

    Features are scaled by their standard deviation across these cards. Centroids are stored in the
    original feature units, so that they can be interpreted as segment profiles.
    """
    cards = materialize(_build_card_features(transactions, min_operations))
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in SEGMENT_FEATURES
    ]
    stddevs = {
        name: sd
        for name, sd in zip(SEGMENT_FEATURES, cards.agg(*stddev_exprs).first())
        if sd
    }
    if stddevs:
        # Mean centring is skipped because it does not affect distances.
        vector = array_to_vector(
            array(*[col(name) / sd for name, sd in stddevs.items()])
        )
        points = cards.withColumn("features", vector)
        assigned = _fit_best_kmeans(starts, segments, points).transform(points)
    else:
        assigned = cards.withColumn("segment", lit(0))
    means = [avg(name).alias(name) for name in SEGMENT_FEATURES]
    centroids = assigned.groupBy("segment").agg(count("*").alias("cards"), *means)
    warehouse.commit(overwrite(SEGMENT_CENTRES, centroids))

    def scaled_deviation(name: str) -> Column:
        return (col(name) - col(f"centre.{name}")) / stddevs[name]

    stored_centroids = warehouse.read(SEGMENT_CENTRES).select(
        "segment", struct(*SEGMENT_FEATURES).alias("centre")
    )
    distance = sqrt(sum((scaled_deviation(name) ** 2 for name in stddevs), lit(0.0)))
    # Safe to broadcast: the centroid table has one row per segment.
    return assigned.join(broadcast(stored_centroids), "segment").select(
        "card_num", "operations", "segment", distance.alias("distance")
    )
