"""Fraud event aggregates for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from cardwatch.functions.clock import to_calendar_date, seconds_between, week_of
from cardwatch.functions.money import TOTAL_TYPE, sum_successful_amount, total
from cardwatch.rules.definitions import EVENT_TYPES
from cardwatch.rules.detection import is_flagged, explode_rule_hits
from cardwatch.tables import Table, string_columns

EXPOSURE_CUBE = Table(
    "exposure_cube",
    {
        "rolled_up": "int",
        "week_start": "date",
        **string_columns("city", "event_type"),
        "event_count": "bigint",
        "passport_count": "bigint",
        "success_amount": TOTAL_TYPE,
    },
)

_WEEK_DAYS = 7


def build_exposure_cube(flagged: DataFrame) -> DataFrame:
    """Build a cube of events, distinct passports and successful amounts by week, city and rule.

    ``rolled_up`` is the grouping id: bits 4, 2 and 1 are set when week, city and rule are rolled
    up. Events are pre-aggregated per passport before being expanded into the eight grouping sets.
    """
    dimensions = ["week_start", "city", "event_type"]
    per_passport = (
        explode_rule_hits(flagged)
        .withColumn("week_start", week_of("transaction_date"))
        .groupBy(*dimensions, "passport")
        .agg(F.count("*").alias("events"), sum_successful_amount())
    )
    return per_passport.cube(dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("event_count"),
        count_distinct("passport").alias("passport_count"),
        total("success_amount").alias("success_amount"),
    )


def compute_daily_trend(
    flagged: DataFrame, min_events: int = 5, spike_factor: float = 1.5
) -> DataFrame:
    """Compare each rule's daily event count with its mean over the preceding seven days.

    Every day from the first event to the last is included. A ``spike`` has at least ``min_events``
    and more than ``spike_factor`` times that mean. The windows run over one row per rule and day.
    """
    daily_counts = (
        flagged.where(isnotnull("transaction_date"))
        .groupBy(to_calendar_date("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("operations"),
            bool_or(is_flagged()).alias("eventful"),
            *[
                count_if(rule).alias(event_type)
                for rule, event_type in EVENT_TYPES.items()
            ],
        )
        .unpivot(
            ["day", "operations", "eventful"],
            [*EVENT_TYPES.values()],
            "event_type",
            "events",
        )
    )
    rule_window = Window.partitionBy("event_type")
    event_day = when(col("eventful"), col("day"))
    is_observed_day = col("event_date") == col("day")
    gap_filled = (
        daily_counts.withColumns(
            {
                "first": F.min(event_day).over(rule_window),
                "last": F.max(event_day).over(rule_window),
            }
        )
        .where(col("day").between(col("first"), col("last")))
        .withColumn(
            "idle_until", date_sub(lead("day").over(rule_window.orderBy("day")), 1)
        )
        .withColumn(
            "event_date", explode(sequence("day", coalesce("idle_until", "day")))
        )
        .select(
            "event_date",
            "event_type",
            when(is_observed_day, col("events")).otherwise(0).alias("event_count"),
            when(is_observed_day, col("operations")).otherwise(0).alias("operations"),
        )
    )
    trailing_week = rule_window.orderBy("event_date").rowsBetween(-_WEEK_DAYS, -1)
    week_total = when(
        F.count("*").over(trailing_week) == _WEEK_DAYS,
        F.sum("event_count").over(trailing_week),
    )
    count = col("event_count")
    is_spike = (count >= min_events) & (count * _WEEK_DAYS > week_total * spike_factor)
    return gap_filled.withColumns(
        {
            "per_thousand": try_divide(count * 1000, "operations"),
            "week_mean": week_total / _WEEK_DAYS,
            "spike": coalesce(is_spike, lit(False)),
        }
    )


def summarize_city_pairs(travel_hits: DataFrame) -> DataFrame:
    """Aggregate travel rule events per city pair, with the minimum and median gap in seconds.

    The exact median keeps one counter per distinct gap, so the rule's time limit bounds its state.
    """
    return (
        travel_hits.withColumn(
            "gap", seconds_between("prev_event_dt", "transaction_date")
        )
        .groupBy(col("prev_city").alias("from_city"), col("city").alias("to_city"))
        .agg(
            F.count("*").alias("event_count"),
            count_distinct("passport").alias("passport_count"),
            count_if(col("prev_card_num") == col("card_num")).alias("same_card"),
            F.min("gap").cast("int").alias("min_gap"),
            expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap))").alias(
                "median_gap"
            ),
        )
    )
