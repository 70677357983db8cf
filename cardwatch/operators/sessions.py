"""Sessionization: group each key's consecutive events that are at most a given gap apart.

Events in the same gap-sized time bucket always share a session. They are pre-aggregated per bucket,
so the number of rows sorted per key is bounded by the time range rather than the event count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from cardwatch.functions.clock import epoch_micros, timedelta_to_micros


def build_session_fragments(
    rows: DataFrame, key: str, time: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate events per ``key`` and time bucket: ``started_at``, ``ended_at``, ``measures``."""
    event_micros = epoch_micros(time)
    bucket = (event_micros - pmod(event_micros, lit(timedelta_to_micros(gap)))).alias(
        "_slot"
    )
    bounds = F.min(time).alias("started_at"), F.max(time).alias("ended_at")
    return rows.groupBy(key, bucket).agg(*bounds, *measures).drop("_slot")


def merge_session_fragments(
    fragments: DataFrame, key: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge possibly overlapping fragments into sessions with a 1-based ``session_no`` per key."""
    window = Window.partitionBy(key).orderBy("started_at")
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(col("started_at") - max_prev_end <= lit(gap), 0).otherwise(
        1
    )
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    return (
        fragments.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(window).cast("int"))
        .groupBy(key, "session_no")
        .agg(*bounds, *measures)
    )
