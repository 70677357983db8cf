"""Watermark and allowed lateness for operations that arrive out of order.

The feed is ordered by ``load_dt``, and a row loaded more than ``GRACE_DAYS`` after its event date
is late. The watermark is therefore derived from load dates. Event time is unsafe for this, because
one bad timestamp could advance the watermark and exclude on-time rows.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from cardwatch.functions.clock import to_calendar_date

GRACE_DAYS = 3


def is_late() -> Column:
    """Return whether a row was loaded after the grace period, or null if it has no event time."""
    return datediff("load_dt", to_calendar_date("transaction_date")) > GRACE_DAYS


def compute_watermark(batch: DataFrame) -> datetime | None:
    """Return the earliest event time a future on-time row can have, or None for an empty batch."""
    max_load_date = batch.agg(F.max("load_dt")).first()[0]
    if max_load_date is None:
        return None
    return datetime.combine(max_load_date - timedelta(days=GRACE_DAYS), time.min)
