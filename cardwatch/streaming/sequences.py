"""Streaming jobs that apply the two sequence rules to an out-of-order feed.

A later row can complete or break a pattern, so an alert is final only once the watermark has passed
its operation. Until then, operations are buffered in a table partitioned by day. As the watermark
advances, the batch rule runs on the finalized days and their partitions are dropped, so no row is
written twice. Operator state keyed by person would instead cause skew, sending all rows of a
high-volume person to a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwatch.functions.clock import timestamp_ntz_literal
from cardwatch.functions.money import AMOUNT_TYPE
from cardwatch.operators.groups import Sampler
from cardwatch.operators.joins import lookup
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS, Limits
from cardwatch.rules.detection import (
    amount_selection_hits,
    diff_town_hits,
    person_sampler,
    operations_with_holder,
)
from cardwatch.sources.warehouse import (
    Change,
    Warehouse,
    append,
    overwrite_days,
    truncate,
)
from cardwatch.streaming.job import StreamJob
from cardwatch.streaming.lateness import is_late, compute_watermark
from cardwatch.tables import CARD_TRANSACTIONS, TIMESTAMP, Table, string_columns

_ALERT_COLUMNS = {**string_columns("transaction_id", "passport"), "event_dt": TIMESTAMP}
TRAVEL_ALERTS = Table(
    "travel_alerts",
    {
        **_ALERT_COLUMNS,
        "city": "string",
        "prev_event_dt": TIMESTAMP,
        "prev_city": "string",
    },
)
PROBING_ALERTS = Table(
    "probing_alerts",
    {
        **_ALERT_COLUMNS,
        "amount": AMOUNT_TYPE,
        "first_dt": TIMESTAMP,
        "first_amount": AMOUNT_TYPE,
    },
)


class SequenceAlerts(StreamJob):
    """Writes final alerts to ``alerts`` and late-arriving rows to ``late_rows``."""

    alerts: Table
    rereads_batches = True

    def __init__(
        self,
        warehouse: Warehouse,
        holders: DataFrame,
        limits: Limits = DEFAULT_THRESHOLDS,
    ):
        super().__init__(warehouse)
        self.limits = limits
        self.late_rows = Table(f"{self.name}_late_rows", CARD_TRANSACTIONS.columns)
        self.recent_rows = Table(
            f"{self.name}_rows", CARD_TRANSACTIONS.columns, "transaction_date"
        )
        self._holders = holders

    def find(self, operations: DataFrame, sampler: Sampler) -> DataFrame:
        """Return the rule's hits among operations joined to their cardholders."""
        raise NotImplementedError

    def _alerts_since(self, transactions: DataFrame, since: datetime) -> DataFrame:
        sampler = person_sampler(transactions, self._holders)
        hits = self.find(operations_with_holder(transactions, self._holders), sampler)
        new_hits = hits.where(col("transaction_date") >= timestamp_ntz_literal(since))
        return new_hits.withColumnRenamed("transaction_date", "event_dt").select(
            *self.alerts.columns
        )

    def _settled(self) -> datetime:
        return datetime.fromisoformat(
            self.notes().get("settled", datetime.min.isoformat())
        )

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        event_time = col("transaction_date")
        prev_watermark = self._settled()
        late = is_late() | (event_time < timestamp_ntz_literal(prev_watermark))
        changes = [append(self.late_rows, batch.where(late))]
        watermark = compute_watermark(batch)
        if watermark is None or watermark <= prev_watermark:
            return [*changes, append(self.recent_rows, batch.where(~late))]
        progress["settled"] = watermark.isoformat()
        retention_cutoff = watermark - self.limits.horizon
        buffered_days = self.warehouse.days(self.recent_rows)
        finalized_days = [day for day in buffered_days if day < watermark.date()]
        buffered_rows = self.warehouse.read(self.recent_rows, days=finalized_days)
        finalized_rows = buffered_rows.unionByName(
            batch.where(~late & (event_time < timestamp_ntz_literal(watermark)))
        )
        retained_rows = batch.where(
            ~late & (event_time >= timestamp_ntz_literal(retention_cutoff))
        )
        expired_days = [day for day in buffered_days if day < retention_cutoff.date()]
        return [
            *changes,
            append(self.alerts, self._alerts_since(finalized_rows, prev_watermark)),
            overwrite_days(self.recent_rows, retained_rows, expired_days),
        ]

    def waiting(self) -> DataFrame:
        """Return the buffered rows at or after the watermark."""
        buffered_rows = self.warehouse.read(self.recent_rows)
        return buffered_rows.where(
            col("transaction_date") >= timestamp_ntz_literal(self._settled())
        )

    def provisional_alerts(self) -> DataFrame:
        """Return alerts at or after the watermark, based on the data received so far."""
        return self._alerts_since(
            self.warehouse.read(self.recent_rows), self._settled()
        )

    def finish(self) -> None:
        """Finalize a stopped job: commit provisional alerts and treat all future rows as late."""
        self.warehouse.commit(
            append(self.alerts, self.provisional_alerts()),
            truncate(self.recent_rows),
            progress={self.name: self.notes() | {"settled": datetime.max.isoformat()}},
        )


class TravelAlerts(SequenceAlerts):
    """Flags operations made in another city too soon after the person's previous operation."""

    name = "travel"
    alerts = TRAVEL_ALERTS

    def __init__(
        self,
        warehouse: Warehouse,
        holders: DataFrame,
        cities: DataFrame,
        limits: Limits = DEFAULT_THRESHOLDS,
    ):
        super().__init__(warehouse, holders, limits)
        self._cities = cities

    def find(self, operations: DataFrame, sampler: Sampler) -> DataFrame:
        return diff_town_hits(
            lookup(operations, self._cities, "terminal"), self.limits, sampler
        )


class ProbingAlerts(SequenceAlerts):
    """Flags successful operations that end a rapid series of declines with decreasing amounts."""

    name = "probing"
    alerts = PROBING_ALERTS

    def find(self, operations: DataFrame, sampler: Sampler) -> DataFrame:
        return amount_selection_hits(operations, self.limits, sampler)
