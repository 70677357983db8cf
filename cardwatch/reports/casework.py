"""Work lists for investigators: cases, rankings and samples."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    row_number,
    sha2,
    when,
)

from cardwatch.functions.clock import to_calendar_date
from cardwatch.functions.money import successful_amount, total
from cardwatch.operators.joins import lookup
from cardwatch.operators.sessions import (
    build_session_fragments,
    merge_session_fragments,
)
from cardwatch.rules.definitions import EVENT_TYPES, RULES
from cardwatch.rules.detection import is_flagged, explode_rule_hits
from cardwatch.sources.scratch import materialize


def group_into_cases(
    flagged: DataFrame, gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize events into cases per passport. Inactivity longer than ``gap`` ends a case."""
    events = flagged.where(is_flagged() & isnotnull("passport"))
    counts = [count_if(rule).alias(rule) for rule in RULES]
    fragments = build_session_fragments(
        events, "passport", "transaction_date", gap, *counts
    )
    cases = merge_session_fragments(
        fragments, "passport", gap, *[F.sum(r).alias(r) for r in RULES]
    )
    sorted_rules = sorted(RULES, key=EVENT_TYPES.get)
    triggered_types = [when(col(rule) > 0, EVENT_TYPES[rule]) for rule in sorted_rules]
    return cases.select(
        "passport",
        col("session_no").alias("case_no"),
        col("started_at").alias("opened_at"),
        col("ended_at").alias("closed_at"),
        sum(map(col, RULES)).alias("event_count"),
        concat_ws(",", *triggered_types).alias("event_types"),
    )


def rank_clients(flagged: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` clients by total amount of successful flagged transactions."""
    client_stats = (
        flagged.where(isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            total(when(is_flagged(), successful_amount())).alias("exposure"),
            count_if(is_flagged()).alias("flagged"),
            count("*").alias("operations"),
            sum(bool_or(rule).cast("int") for rule in RULES).alias("rules_hit"),
            F.max(when(is_flagged(), col("transaction_date"))).alias("last_event"),
        )
    )
    sort_order = [desc("exposure"), desc("flagged"), asc("client_id")]
    top_clients = (
        client_stats.where(col("flagged") > 0).orderBy(sort_order).limit(top_n)
    )
    # The unpartitioned window is safe because its input is limited to top_n rows.
    return top_clients.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def rank_terminals(
    flagged: DataFrame, top_n: int = 5, min_operations: int = 20
) -> DataFrame:
    """Return the ``top_n`` terminals per city by share of flagged transactions.

    Spark limits each task's rows to the first ``top_n`` per city before the shuffle.
    """
    terminal_stats = (
        flagged.where(isnotnull("city"))
        .groupBy("city", "terminal")
        .agg(count("*").alias("operations"), count_if(is_flagged()).alias("flagged"))
        .where((col("operations") >= min_operations) & (col("flagged") > 0))
        .withColumn("flagged_share", col("flagged") / col("operations"))
    )
    sort_order = [desc("flagged_share"), desc("operations"), asc("terminal")]
    rank = row_number().over(Window.partitionBy("city").orderBy(sort_order))
    ranked = terminal_stats.select(
        "city", rank.alias("place"), *terminal_stats.columns[1:]
    )
    return ranked.where(col("place") <= top_n)


def draw_stratified_sample(
    flagged: DataFrame, per_stratum: int = 10, salt: str = "review:"
) -> DataFrame:
    """Sample flagged ids per day and rule, with weights that sum to each stratum's size.

    Sampling is deterministic: ids are ordered by salted hash. Change ``salt`` for a new sample.
    """
    stratum_keys = ["event_date", "event_type"]
    population = materialize(
        explode_rule_hits(flagged)
        .where(isnotnull("transaction_id"))
        .select(
            to_calendar_date("transaction_date").alias("event_date"),
            "event_type",
            "transaction_id",
        )
        .distinct()
    )
    digest = sha2(concat(lit(salt), "transaction_id"), 256)
    rank = row_number().over(Window.partitionBy(stratum_keys).orderBy(digest))
    sample = (
        population.withColumn("turn", rank)
        .where(col("turn") <= per_stratum)
        .drop("turn")
    )
    stratum_sizes = population.groupBy(stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return lookup(sample, stratum_sizes, stratum_keys).withColumn("weight", weight)
