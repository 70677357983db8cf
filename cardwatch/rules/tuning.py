"""Evaluate rule performance and compare alternative thresholds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from cardwatch.functions.clock import week_of
from cardwatch.functions.money import successful_amount, total
from cardwatch.operators.groups import Sampler
from cardwatch.operators.joins import skewed_lookup
from cardwatch.rules.definitions import (
    EVENT_TYPES,
    RULES,
    is_city_change,
    is_amount_probing,
)
from cardwatch.rules.detection import (
    PROBING_FIELDS,
    is_flagged,
    with_previous_operations,
)
from cardwatch.session import create_small_df


def sweep_thresholds(
    operations: DataFrame,
    travel_minutes: Sequence[int] = (10, 30, 60, 120, 240),
    probing_minutes: Sequence[int] = (10, 20, 40, 60),
    probing_rejects: Sequence[int] = (2, 3, 4, 5),
    sampler: Sampler | None = None,
) -> DataFrame:
    """Count flagged events and passports for each sequence rule setting, using a single sort."""
    conditions = {
        ("diff_town", 0, minutes): is_city_change(timedelta(minutes=minutes))
        for minutes in travel_minutes
    } | {
        ("amount_selection", num_rejects, minutes): is_amount_probing(
            num_rejects, timedelta(minutes=minutes)
        )
        for num_rejects in probing_rejects
        for minutes in probing_minutes
    }
    loosest_condition = (
        conditions["diff_town", 0, max(travel_minutes)]
        | conditions["amount_selection", min(probing_rejects), max(probing_minutes)]
    )
    horizon = timedelta(minutes=max(*travel_minutes, *probing_minutes))
    matched_settings = [
        when(condition, setting_id)
        for setting_id, condition in enumerate(conditions.values())
    ]
    counts = (
        with_previous_operations(
            operations,
            [*PROBING_FIELDS, "city"],
            max(probing_rejects),
            horizon,
            sampler,
        )
        .where(loosest_condition)
        .select(
            "passport",
            explode(array_compact(array(*matched_settings))).alias("setting"),
        )
        .groupBy("setting")
        .agg(
            count("*").alias("event_count"),
            count_distinct("passport").alias("passport_count"),
        )
    )
    settings = create_small_df(
        operations.sparkSession,
        [(setting_id, *setting) for setting_id, setting in enumerate(conditions)],
        "setting int, event_type string, rejects int, limit_minutes int",
    )
    return settings.join(counts, "setting", "left").drop("setting").fillna(0)


def evaluate_rules(
    flagged_df: DataFrame, transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute precision and recall for each rule and ``any`` rule over distinct transaction IDs."""
    flagged_ids = (
        flagged_df.where(is_flagged() & isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(*[bool_or(rule).alias(rule) for rule in RULES])
    )
    ids = transactions.select("transaction_id")
    labeled_ids = skewed_lookup(ids, verdicts, "transaction_id", "inner")
    ids = flagged_ids.join(labeled_ids.distinct(), "transaction_id", "full")
    is_fraud = col("is_fraud")
    is_single_rule_hit = sum(col(rule).cast("int") for rule in RULES) == 1
    flags = {EVENT_TYPES[rule]: col(rule) for rule in RULES} | {"any": is_flagged()}
    rule_metrics = [
        struct(
            lit(event_type).alias("event_type"),
            count_if(flag).alias("flagged"),
            count_if(flag & is_fraud.isNotNull()).alias("judged"),
            count_if(flag & is_fraud).alias("confirmed"),
            count_if(flag & is_single_rule_hit).alias("only_this"),
        )
        for event_type, flag in flags.items()
    ]
    return (
        ids.agg(
            array(*rule_metrics).alias("scores"), count_if(is_fraud).alias("frauds")
        )
        .select(inline("scores"), "frauds")
        .withColumn("precision_rate", try_divide("confirmed", "judged"))
        .withColumn("recall_rate", try_divide("confirmed", "frauds"))
        .drop("frauds")
    )


def compute_weekly_losses(flagged_df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute weekly counts and amounts of confirmed fraud, both in total and missed by all rules.

    Each transaction ID counts once, in the week of its earliest row and with its maximum
    successful amount.
    """
    timestamped_df = flagged_df.where(isnotnull("transaction_date"))
    frauds = (
        skewed_lookup(
            timestamped_df, verdicts.where("is_fraud"), "transaction_id", "left_semi"
        )
        .groupBy("transaction_id")
        .agg(
            week_of(F.min("transaction_date")).alias("week_start"),
            F.max(successful_amount()).alias("loss"),
            bool_and(~is_flagged()).alias("missed"),
        )
    )
    return frauds.groupBy("week_start").agg(
        count("*").alias("frauds"),
        count_if("missed").alias("missed_frauds"),
        total("loss").alias("fraud_amount"),
        total(when(col("missed"), col("loss"))).alias("missed_amount"),
    )
