"""Unsupervised anomaly scoring of operations against each person's usual behaviour.

The score sums the negative log-likelihoods of the operation's city, hour, type, result and amount.
Per-person rates are shrunk towards the bank-wide rates, so people with few operations are scored
mostly against the global baseline.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    when,
    xxhash64,
)

from cardwatch.functions.money import is_reject
from cardwatch.loading.holders import with_holder
from cardwatch.models.features import at_night, is_withdrawal, log_amount, person
from cardwatch.operators.groups import SAMPLE_SEED, aggregate_by_id
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.sources.scratch import materialize

# Weight of the bank-wide prior, as a pseudo-count of operations.
_PRIOR_WEIGHT = 50
# Keeps the variance of log amounts positive when all amounts are equal.
_MIN_VARIANCE = 0.01


def _binary_features() -> dict[str, Column]:
    return {
        "nightly": at_night(),
        "withdrawals": is_withdrawal(),
        "rejects": is_reject(),
    }


def _smoothed_mean(sum_col: str, count_col: str, global_stats: Row) -> Column:
    """Return the per-person mean, shrunk towards the global mean."""
    global_mean = (global_stats[sum_col] or 0) / (global_stats[count_col] or 1)
    return (col(sum_col) + _PRIOR_WEIGHT * global_mean) / (
        col(count_col) + _PRIOR_WEIGHT
    )


def _anomaly_score(global_stats: Row) -> Column:
    terms = [
        when(condition, -log(_smoothed_mean(feature, "operations", global_stats)))
        for feature, condition in _binary_features().items()
    ]
    terms.append(when(isnotnull("city"), -log(col("here") / col("operations"))))
    mean = _smoothed_mean("log_total", "amounts", global_stats)
    variance = greatest(
        _smoothed_mean("log_squares", "amounts", global_stats) - mean**2,
        lit(_MIN_VARIANCE),
    )
    # Negative log of the upper-tail probability, assuming logistically distributed log amounts.
    deviation = (log_amount() - mean) / sqrt(variance) * (math.pi / math.sqrt(3))
    upper_tail = greatest(deviation, lit(0.0)) + log1p(exp(-F.abs(deviation)))
    terms.append(when(~col("oper_type").eqNullSafe("DEPOSIT"), upper_tail))
    return sum(coalesce(term, lit(0.0)) for term in terms)


def score_anomalies(
    transactions: DataFrame, holders: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the maximum anomaly ``score`` per ``transaction_id``. Scores are non-negative."""
    with_passport = with_holder(transactions, holders.select("card_num", "passport"))
    enriched = lookup(with_passport, cities, "terminal").withColumns(
        {"person": person(), "place": xxhash64("city")}
    )
    aggregates = {
        "operations": count("*"),
        "amounts": count("amount"),
        "log_total": F.sum(log_amount()),
        "log_squares": F.sum(log_amount() ** 2),
        **{
            feature: count_if(condition)
            for feature, condition in _binary_features().items()
        },
    }
    by_city = enriched.groupBy("person", "place")
    city_stats = materialize(
        by_city.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    sums = [F.sum(name).alias(name) for name in aggregates]
    city_counts = city_stats.select("person", "place", col("operations").alias("here"))
    profiles = skewed_lookup(
        city_counts, city_stats.groupBy("person").agg(*sums), "person"
    )
    has_id = isnotnull("transaction_id")
    scored = skewed_lookup(
        enriched.where(has_id), profiles, ["person", "place"]
    ).select(
        "transaction_id", _anomaly_score(city_stats.agg(*sums).first()).alias("score")
    )
    return aggregate_by_id(
        scored,
        "transaction_id",
        F.max("score").alias("score"),
        sampler=lambda fraction: transactions.where(has_id).sample(
            fraction, SAMPLE_SEED
        ),
    )
