"""Baseline card activity statistics used to derive rates, limits and thresholds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from cardwatch.functions.clock import week_of
from cardwatch.functions.money import (
    AMOUNT_TYPE,
    is_reject,
    is_success,
    sum_successful_amount,
    total,
)
from cardwatch.loading.holders import build_card_holders, with_holder
from cardwatch.loading.terminals import with_terminal_as_of
from cardwatch.operators.groups import lower_median
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.operators.sessions import (
    build_session_fragments,
    merge_session_fragments,
)
from cardwatch.sources.scratch import materialize
from cardwatch.tables import TIMESTAMP, Table, string_columns

ENRICHED_TRANSACTIONS = Table(
    "enriched_transactions",
    {
        "transaction_id": "string",
        "transaction_date": TIMESTAMP,
        "amount": AMOUNT_TYPE,
        **string_columns(
            "card_num", "terminal", "account", "client_id", "passport_num"
        ),
        **string_columns("terminal_type", "terminal_city"),
        "snapshot_dt": "date",
    },
)
SESSION_GAP = timedelta(minutes=20)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# KLL sketch size, giving a normalized rank error of about 1/4,000.
_QUANTILE_SKETCH_SIZE = 12_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def enrich(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Add account, client and terminal columns to each transaction, null where unmatched."""
    holders = build_card_holders(cards, accounts, clients).select(
        "card_num", "client_id", col("passport").alias("passport_num")
    )
    card_details = cards.select("card_num", "account").join(holders, "card_num", "left")
    return with_holder(with_terminal_as_of(transactions, snapshots), card_details)


def build_card_session_fragments(
    transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate transactions into per-card session fragments for :func:`merge_card_sessions`."""
    valid_rows = transactions.dropna(subset=["card_num", "transaction_date"])
    counts = count("*").alias("operations"), count_if(is_reject()).alias("rejects")
    return build_session_fragments(
        valid_rows,
        "card_num",
        "transaction_date",
        gap,
        *counts,
        sum_successful_amount(),
    )


def merge_card_sessions(
    fragments: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge fragments into per-card sessions. The result can be merged again with new fragments."""
    sums = [F.sum(name).alias(name) for name in ("operations", "rejects")]
    success_amount = total("success_amount").alias("success_amount")
    return merge_session_fragments(
        fragments, "card_num", gap, *sums, success_amount
    ).drop("session_no")


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 10, min_operations: int = 20
) -> DataFrame:
    """Find successful transactions far above the median amount for their card and operation type.

    Distance is measured in median absolute deviations (MAD). Both medians are exact and are
    computed from counts per distinct amount.
    """
    group_keys = ["card_num", "oper_type"]
    successful = transactions.where(is_success() & (col("amount") > 0)).dropna(
        subset=group_keys
    )
    amount_counts = materialize(successful.groupBy(*group_keys, "amount").count())
    medians = materialize(
        lower_median(amount_counts, group_keys, "amount", "count")
        .where(col("group_total") >= min_operations)
        .select(*group_keys, col("amount").alias("median_amount"))
    )
    abs_deviation = F.abs(col("amount") - col("median_amount")).cast(AMOUNT_TYPE)
    with_medians = skewed_lookup(amount_counts, medians, group_keys, "inner")
    deviations = with_medians.withColumn("median_deviation", abs_deviation)
    mad_stats = lower_median(
        deviations, [*group_keys, "median_amount"], "median_deviation", "count"
    )
    is_outlier = col("amount") > col("median_amount") + mad_threshold * col(
        "median_deviation"
    )
    baselines = materialize(mad_stats.where(col("median_deviation") > 0))
    return skewed_lookup(successful, baselines, group_keys, "inner", is_outlier).select(
        "transaction_id",
        "transaction_date",
        *group_keys,
        "amount",
        "median_amount",
        "median_deviation",
    )


def active_cards(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct cards per city and week; null keys mark totals.

    Each row is added to one HyperLogLog sketch, and the totals are unions of those sketches.
    """
    valid_rows = transactions.dropna(subset=["card_num", "transaction_date"])
    city_week_sketches = (
        lookup(valid_rows, cities.where(isnotnull("city")), "terminal", "inner")
        .groupBy("city", week_of("transaction_date").alias("week_start"))
        .agg(
            count("*").alias("operations"),
            # Hash the card number because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("card_num"), _SKETCH_BITS).alias("cards"),
        )
    )
    return city_week_sketches.cube("city", "week_start").agg(
        F.sum("operations").alias("operations"),
        hll_sketch_estimate(hll_union_agg("cards")).alias("active_cards"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute exact min/max amounts and approximate quantiles per operation type and result."""
    cents = (col("amount") * 100).cast("long")
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(_QUANTILES.values()))
    )
    quantiles = [
        (estimates[index].cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return (
        transactions.where(isnotnull("amount"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("oper_type", "oper_result", "merge_group")
        .agg(
            count("*").alias("operations"),
            F.min("amount").alias("min_amount"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("amount").alias("max_amount"),
        )
        .groupBy("oper_type", "oper_result")
        .agg(
            F.sum("operations").alias("operations"),
            F.min("min_amount").alias("min_amount"),
            *quantiles,
            F.max("max_amount").alias("max_amount"),
        )
    )


def find_reject_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the cards and terminals with at least ``min_share`` of all rejects.

    The result is approximate, but excludes keys with less than half that share. Only fixed-size
    frequent-item sketches are shuffled, not raw keys. They track enough items to keep the count
    error below a tenth of the threshold.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    keys = (
        transactions.where(is_reject())
        .select(col("card_num").alias("card"), "terminal")
        .unpivot([], ["card", "terminal"], "key_kind", "key_value")
        .dropna()
    )
    sketch = expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})")
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_items = expr(f"approx_top_k_estimate({merge_sql}, {top_k})")
    return (
        keys.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_kind", "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rejects"))
        .groupBy("key_kind")
        .agg(top_items.alias("leaders"), F.sum("rejects").alias("total_rejects"))
        .select(
            "key_kind", inline("leaders").alias("key_value", "rejects"), "total_rejects"
        )
        .where(col("rejects") >= 0.75 * min_share * col("total_rejects"))
    )
