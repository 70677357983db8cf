"""Size and age of the backlog of alerts awaiting an investigator's decision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    explode,
    greatest,
    isnotnull,
    when,
)

from cardwatch.operators.joins import lookup
from cardwatch.rules.detection import explode_rule_hits
from cardwatch.sources.scratch import materialize


def compute_alert_lifetimes(flagged: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one alert per transaction id and rule, with ``raised_on`` and ``settled_on`` dates.

    An alert is raised by the first load of a flagged row, and settled by the first decision on its
    id, though not before it was raised. Without a decision, ``settled_on`` is null.
    """
    alerts = (
        explode_rule_hits(flagged)
        .where(isnotnull("transaction_id"))
        .groupBy("transaction_id", "event_type")
        .agg(F.min("load_dt").alias("raised_on"))
    )
    decided_cases = cases.where(isnotnull("is_fraud")).groupBy("transaction_id")
    decisions = decided_cases.agg(F.min("decided_dt").alias("decided_on"))
    settled_on = when(isnotnull("decided_on"), greatest("decided_on", "raised_on"))
    with_decisions = lookup(alerts, decisions, "transaction_id")
    return with_decisions.select(*alerts.columns, settled_on.alias("settled_on"))


def compute_daily_backlog(lifetimes: DataFrame) -> DataFrame:
    """Compute raised, settled and open alert counts and the backlog's age per rule and day.

    Only days on which the rule's backlog changes are included. Alerts are first aggregated into
    cohorts by raise date, so later steps scale with the number of days rather than alerts.
    """
    daily_changes = materialize(
        lifetimes.selectExpr(
            "event_type",
            "raised_on",
            "stack(2, raised_on, 1, 0, settled_on, 0, 1) AS (queue_date, raised, settled)",
        )
        .where(isnotnull("queue_date"))
        .groupBy("event_type", "raised_on", "queue_date")
        .agg(F.sum("raised").alias("raised"), F.sum("settled").alias("settled"))
    )
    change_dates = daily_changes.groupBy("event_type").agg(
        collect_set("queue_date").alias("days")
    )
    cohort_keys = ["event_type", "raised_on"]
    cohort_days = (
        lookup(daily_changes.select(cohort_keys).distinct(), change_dates, "event_type")
        .select(*cohort_keys, explode("days").alias("queue_date"))
        .where("queue_date >= raised_on")
    )
    cumulative_window = Window.partitionBy(cohort_keys).orderBy("queue_date")
    day_window = Window.partitionBy("event_type", "queue_date")
    open_alert_age = when(col("left") > 0, col("age"))
    reaches_median = 2 * col("no_older") >= col("waiting")
    return (
        cohort_days.join(daily_changes, [*cohort_keys, "queue_date"], "left")
        .withColumn(
            "left", F.sum(col("raised") - col("settled")).over(cumulative_window)
        )
        .withColumn("age", datediff("queue_date", "raised_on"))
        .withColumn("no_older", F.sum("left").over(day_window.orderBy("age")))
        .withColumn("waiting", F.sum("left").over(day_window))
        .groupBy("event_type", "queue_date")
        .agg(
            F.sum("raised").alias("raised"),
            F.sum("settled").alias("settled"),
            F.max("waiting").alias("waiting"),
            F.max(open_alert_age).alias("oldest_days"),
            F.min(when(reaches_median, open_alert_age)).alias("median_days"),
        )
    )
