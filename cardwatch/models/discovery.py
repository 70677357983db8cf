"""Discovery of interpretable rules for confirmed fraud that the four fixed rules miss.

Each operation is encoded as a bitmask of the ``CONDITIONS`` it satisfies, and operations are
counted per mask. The search runs on these aggregates, whose size is bounded regardless of data
volume. It uses sequential covering: select the best conjunction, remove the rows it covers, repeat.
"""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from cardwatch.functions.clock import timestamp_ntz_literal
from cardwatch.operators.sieve import sparse_lookup
from cardwatch.rules.definitions import RULES
from cardwatch.session import create_small_df
from cardwatch.sources.scratch import materialize

# Candidate rule conditions: analyst-facing description -> SQL predicate on the features.
CONDITIONS = {
    "before 06:00": "at_night = 1",
    "cash withdrawal": "is_withdrawal = 1",
    "neither withdrawal nor deposit": "is_withdrawal + is_deposit = 0",
    "rejected": "is_rejected = 1",
    "amount in whole hundreds": "whole_hundreds = 1",
    "amount below 100": "log_amount < log1p(100)",
    "amount of 3,000 or more": "log_amount >= log1p(3000)",
    "amount of 10,000 or more": "log_amount >= log1p(10000)",
    "over twice the person's usual amount": "amount_excess > ln(2)",
    "over five times the person's usual amount": "amount_excess > ln(5)",
    "outside the person's main city": "city_novelty > 0.5",
    "in a city the person hardly uses": "city_novelty > 0.85",
    "within 20 minutes of the previous operation": "recent_operations >= 1",
    "at least the third operation in 20 minutes": "recent_operations >= 2",
    "within 20 minutes of a reject": "recent_rejects >= 1",
    "again at the terminal just used": "same_terminal_again = 1",
    "a smaller amount right after a reject": "less_after_reject = 1",
}

# The normal quantile for a one-sided confidence level of 97.5%.
_Z_SCORE = 1.96


def _count_by_condition_mask(
    features: DataFrame, verdicts: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Count unflagged operations by condition bitmask (``met``) and train/holdout split."""
    bits = [
        expr(predicate).cast("int") * 2**n
        for n, predicate in enumerate(CONDITIONS.values())
    ]
    is_holdout = col("transaction_date") >= timestamp_ntz_literal(holdout_from)
    unflagged = features.where(sum(map(col, RULES)) == 0)
    masks = unflagged.select(
        "transaction_id", sum(bits).alias("met"), is_holdout.alias("held_out")
    )
    return (
        sparse_lookup(masks, verdicts, "transaction_id")
        .groupBy("met", "held_out")
        .agg(
            count("*").alias("operations"),
            count("is_fraud").alias("judged"),
            count_if("is_fraud").alias("frauds"),
        )
    )


def _matches_rule(rule: Column | int) -> Column:
    return col("met").bitwiseAND(rule) == rule


def _precision_lower_bound() -> Column:
    """Return the Wilson score lower bound for the fraud rate among labelled operations."""
    labelled = col("judged")
    frauds = col("frauds")
    margin = _Z_SCORE * sqrt(
        frauds * (1 - try_divide(frauds, labelled)) + _Z_SCORE**2 / 4
    )
    return (frauds + _Z_SCORE**2 / 2 - margin) / (labelled + _Z_SCORE**2)


def _select_best_rule(
    mask_counts: DataFrame,
    candidates: list[int],
    min_precision: float,
    max_alerts: float,
) -> int | None:
    """Return the candidate with the highest positive gain within ``max_alerts``, or None.

    Gain is the precision lower bound minus ``min_precision``, weighted by the number of labelled
    operations the rule matches.
    """
    candidate_array = expr(f"array({', '.join(map(str, candidates))})")
    best = (
        mask_counts.withColumn(
            "rule", explode(F.filter(candidate_array, _matches_rule))
        )
        .groupBy("rule")
        .agg(*[F.sum(name).alias(name) for name in ("operations", "judged", "frauds")])
        .where((col("judged") > 0) & (col("operations") <= max_alerts))
        .withColumn("gain", (_precision_lower_bound() - min_precision) * col("judged"))
        .where(col("gain") > 0)
        .orderBy(desc("gain"), bit_count("rule"), "rule")
        .first()
    )
    return best and best["rule"]


def _describe_rule(rule_no: int, rule: int) -> tuple[int, str, str]:
    names = [name for n, name in enumerate(CONDITIONS) if rule >> n & 1]
    return rule_no, "; ".join(names), " AND ".join(CONDITIONS[name] for name in names)


def propose_rules(
    features: DataFrame,
    verdicts: DataFrame,
    holdout_from: datetime,
    max_rules: int = 5,
    max_conditions: int = 3,
    min_precision: float = 0.5,
    max_alert_share: float = 0.015,
) -> DataFrame:
    """Learn up to ``max_rules`` rules on data before ``holdout_from`` and evaluate on the rest.

    ``description`` and ``predicate`` give each rule as text and as SQL on the features. ``alerts``
    counts the operations it would flag beyond the fixed rules, and ``new_frauds`` counts the
    confirmed frauds not covered by an earlier proposal.

    Precision is measured on labelled operations, which are heavily biased towards suspicious ones,
    so it is overestimated for rules with many alerts. Each rule is therefore limited to alerting
    on ``max_alert_share`` of the training operations.
    """
    mask_counts = materialize(
        _count_by_condition_mask(features, verdicts, holdout_from)
    )
    candidates = [
        sum(2**n for n in indices)
        for size in range(1, max_conditions + 1)
        for indices in combinations(range(len(CONDITIONS)), size)
    ]
    rules = []
    uncovered = mask_counts.where("NOT held_out")
    max_alerts = max_alert_share * (uncovered.agg(F.sum("operations")).first()[0] or 0)
    while len(rules) < max_rules:
        rule = _select_best_rule(uncovered, candidates, min_precision, max_alerts)
        if rule is None:
            break
        rules.append(rule)
        uncovered = uncovered.where(~_matches_rule(rule))

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    rule_numbers = [
        when(_matches_rule(rule), rule_no) for rule_no, rule in enumerate(rules, 1)
    ]
    matched_rules = array_compact(array(*rule_numbers).cast("array<int>"))
    splits = {"train": ~col("held_out"), "holdout": col("held_out")}
    metrics = [
        F.sum("operations").alias("alerts"),
        sum_if("frauds", col("position") == 0).alias("new_frauds"),
    ]
    for name, in_split in splits.items():
        labelled = sum_if("judged", in_split)
        frauds = sum_if("frauds", in_split)
        metrics += [
            labelled.alias(f"{name}_judged"),
            frauds.alias(f"{name}_frauds"),
            try_divide(frauds, labelled).alias(f"{name}_precision"),
        ]
    matches = mask_counts.select(
        "*", posexplode(matched_rules).alias("position", "rule_no")
    )
    descriptions = create_small_df(
        features.sparkSession,
        [_describe_rule(rule_no, rule) for rule_no, rule in enumerate(rules, 1)],
        "rule_no int, description string, predicate string",
    )
    return descriptions.join(
        matches.groupBy("rule_no").agg(*metrics), "rule_no"
    ).orderBy("rule_no")
