"""Broader and stricter rule variants, and rolling activity measures for velocity checks."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from cardwatch.functions.clock import is_within_interval
from cardwatch.functions.money import (
    TOTAL_TYPE,
    is_reject,
    is_success,
    successful_amount,
)
from cardwatch.operators.groups import Sampler, with_running_total
from cardwatch.operators.joins import lookup
from cardwatch.operators.timeline import previous, with_previous
from cardwatch.operators.trailing import (
    DistinctCount,
    LastDifferentTime,
    Total,
    with_trailing_measures,
)
from cardwatch.rules.definitions import (
    DEFAULT_THRESHOLDS,
    SEQUENCE_ORDER,
    Limits,
    is_city_change,
    is_amount_probing,
)
from cardwatch.rules.detection import PROBING_FIELDS, with_previous_operations
from cardwatch.sources.scratch import materialize

VELOCITY_MEASURES = (
    Total("ops_20m", "_one", timedelta(minutes=20)),
    Total("rejects_20m", "_rejected", timedelta(minutes=20)),
    DistinctCount("terminals_1h", "terminal", timedelta(hours=1)),
    Total("ops_24h", "_one", timedelta(hours=24)),
    Total("success_amount_24h", "_moved_cents", timedelta(hours=24)),
)


def with_velocity(operations: DataFrame, sampler: Sampler | None = None) -> DataFrame:
    """Add the rolling ``VELOCITY_MEASURES`` per passport, including the current operation."""
    input_cols = {
        "_one": lit(1),
        "_rejected": is_reject().cast("int"),
        "_moved_cents": (successful_amount() * 100).cast("long"),
    }
    velocity_df = with_trailing_measures(
        operations.withColumns(input_cols),
        "passport",
        "transaction_date",
        VELOCITY_MEASURES,
        sampler,
    )
    success_amount = (col("success_amount_24h").cast("decimal(20,0)") / 100).cast(
        TOTAL_TYPE
    )
    return velocity_df.withColumn("success_amount_24h", success_amount).drop(
        *input_cols
    )


def find_city_conflicts(
    operations: DataFrame,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return operations for which the same person has any recent operation in another city.

    Checks the whole trailing window, not just the previous operation, without a pairwise self-join.
    ``other_cities`` counts the distinct cities of the conflicting operations and ``last_rival_dt``
    is their latest timestamp.
    """
    measures = [
        DistinctCount("_cities", "city", thresholds.travel_time),
        LastDifferentTime("last_rival_dt", "city", thresholds.travel_time),
    ]
    known_city_df = operations.where(isnotnull("city"))
    return (
        with_trailing_measures(
            known_city_df, "passport", "transaction_date", measures, sampler
        )
        .where(col("_cities") > 1)
        .withColumn("other_cities", (col("_cities") - 1).cast("int"))
        .drop("_cities")
    )


def find_cross_passport_hits(
    operations: DataFrame, persons: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize the sequence rule hits that span passports, per person with multiple passports.

    ``persons`` maps each such ``passport`` to its ``person``. Only their operations are sorted.
    """
    person_operations = lookup(operations, persons, "passport", "inner")
    fields = [*PROBING_FIELDS, "city", "passport"]
    num_rejects = thresholds.probing_rejects
    lagged_df = with_previous(
        person_operations,
        "person",
        SEQUENCE_ORDER,
        fields,
        num_rejects,
        thresholds.horizon,
    )

    def has_passport_change(max_lag: int) -> Column:
        offsets = range(1, max_lag + 1)
        return reduce(
            or_, [previous("passport", offset) != col("passport") for offset in offsets]
        )

    is_city_hit = is_city_change(thresholds.travel_time) & has_passport_change(1)
    is_probing_hit = is_amount_probing(
        num_rejects, thresholds.probing_time
    ) & has_passport_change(num_rejects)
    return lagged_df.groupBy("person").agg(
        count_distinct("passport").alias("passports_used"),
        count("*").alias("operations"),
        count_if(is_city_hit).alias("diff_town_events"),
        count_if(is_probing_hit).alias("amount_selection_events"),
        F.max(when(is_city_hit | is_probing_hit, col("transaction_date"))).alias(
            "last_event"
        ),
    )


def find_decreasing_reject_runs(
    operations: DataFrame,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return maximal runs of rejects with decreasing amounts, with the closing success, if any.

    A run has at least two rejects. The time limit applies between consecutive operations, so a
    run's duration is unbounded. Run IDs are computed only for the rare transitions from a reject
    to a smaller amount.
    """

    def get_lagged_col(name: str, offset: int) -> Column:
        return previous(name, offset) if offset else col(name)

    def is_decrease_after_reject(offset: int) -> Column:
        timestamps = get_lagged_col("transaction_date", offset + 1), get_lagged_col(
            "transaction_date", offset
        )
        return (
            (get_lagged_col("oper_result", offset + 1) == "REJECT")
            & (get_lagged_col("amount", offset + 1) > get_lagged_col("amount", offset))
            & is_within_interval(*timestamps, thresholds.probing_time)
        )

    transitions = materialize(
        with_previous_operations(
            operations, PROBING_FIELDS, 2, 2 * thresholds.probing_time, sampler
        )
        .where(is_decrease_after_reject(0) & (is_reject() | is_success()))
        .select(
            "passport",
            *SEQUENCE_ORDER,
            previous("transaction_date").alias("from_time"),
            previous("amount").alias("from_amount"),
            when(is_decrease_after_reject(1), 0).otherwise(1).alias("starts_run"),
        )
    )
    with_run_id_df = with_running_total(
        transitions, ["passport"], SEQUENCE_ORDER, "starts_run"
    )
    runs = with_run_id_df.groupBy("passport", "running_total").agg(
        F.min("from_time").alias("started_at"),
        F.max(when(is_reject(), col("transaction_date"))).alias("ended_at"),
        (count_if(is_reject()) + 1).cast("int").alias("rejects"),
        F.max("from_amount").alias("first_amount"),
        F.min(when(is_reject(), col("amount"))).alias("last_amount"),
        F.max(successful_amount()).alias("success_amount"),
    )
    return runs.where(col("rejects") >= max(thresholds.probing_rejects, 2)).drop(
        "running_total"
    )
