"""Streaming alerts for expired or blacklisted passports and expired account contracts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, isnull, lit

from cardwatch.functions.clock import to_calendar_date
from cardwatch.functions.money import TOTAL_TYPE, successful_amount, total
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.operators.sieve import key_hashes, split_by_key_hashes
from cardwatch.operators.sizes import fits_broadcast, materialize_dimension
from cardwatch.rules.blocking import covered_operations, entries_per_load
from cardwatch.rules.detection import (
    operations_with_holder,
    explode_rule_hits,
    with_validity_flags,
)
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Change, Warehouse, append, overwrite
from cardwatch.streaming.job import StreamJob
from cardwatch.tables import (
    CARD_TRANSACTIONS,
    PASSPORT_BLACKLIST,
    TIMESTAMP,
    Table,
    string_columns,
)

VALIDITY_ALERTS = Table(
    "validity_alerts",
    {
        **CARD_TRANSACTIONS.columns,
        **string_columns("client_id", "passport", "event_type"),
    },
)
VALIDITY_COUNTS = Table(
    "validity_counts",
    {
        "event_date": "date",
        "event_type": "string",
        "alert_count": "bigint",
        "success_amount": TOTAL_TYPE,
        "last_load_dt": "date",
    },
)
BLACKLIST_ALERTS = Table(
    "blacklist_alerts",
    {
        **string_columns("transaction_id", "passport"),
        "event_dt": TIMESTAMP,
        "alert_dt": "date",
        "retroactive": "boolean",
    },
)
_ENTRIES_SEEN = Table("blacklist_entries_seen", PASSPORT_BLACKLIST.columns)
OPERATIONS_SEEN = Table(
    "blacklist_operations_seen",
    {
        **string_columns("transaction_id", "passport"),
        "transaction_date": TIMESTAMP,
        "load_dt": "date",
    },
    bucket_column="passport",
)
_MATCHED_FIELDS = ("transaction_id", "transaction_date", "card_num", "load_dt")


class ValidityAlerts(StreamJob):
    """Applies the passport and account rules to incoming rows and maintains daily counts.

    Late rows are never dropped: each one updates the count for its event date.
    """

    name = "validity_alerts"

    def __init__(self, warehouse: Warehouse, holders: DataFrame):
        super().__init__(warehouse)
        self._holders = holders

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=["card_num", "transaction_date"])

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        flagged = with_validity_flags(batch, self._holders)
        alerts = materialize(
            explode_rule_hits(flagged, ["invalid_passport", "invalid_account"])
        )
        increments = alerts.select(
            to_calendar_date("transaction_date"),
            "event_type",
            lit(1),
            successful_amount(),
            "load_dt",
        )
        counts = (
            self.warehouse.read(VALIDITY_COUNTS)
            .union(increments)
            .groupBy("event_date", "event_type")
            .agg(
                F.sum("alert_count").alias("alert_count"),
                total("success_amount").alias("success_amount"),
                F.max("last_load_dt").alias("last_load_dt"),
            )
        )
        return [append(VALIDITY_ALERTS, alerts), overwrite(VALIDITY_COUNTS, counts)]


def union_feeds(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Union the transaction and blacklist streams into the input for :class:`BlacklistMatches`."""
    return transactions.withColumn("is_entry", lit(False)).unionByName(
        blacklist.withColumn("is_entry", lit(True)), allowMissingColumns=True
    )


class BlacklistMatches(StreamJob):
    """Emits one alert per operation made after a blacklist entry, regardless of arrival order.

    A stream-stream join would alert once per entry and keep all operations in unbounded operator
    state. Instead, they are stored in a table that is scanned only when a client's passport gets a
    new or earlier block date. The scan is pruned to that passport's bucket and the newly covered
    days. Set ``buckets`` to several times the number of such passports per batch; the bucket count
    is fixed on the first start.
    """

    name = "blacklist_matches"
    rereads_batches = True

    def __init__(self, warehouse: Warehouse, holders: DataFrame, buckets: int = 64):
        super().__init__(warehouse)
        self.operations = replace(OPERATIONS_SEEN, buckets=buckets)
        self._holders = holders

    def transform(self, stream: DataFrame) -> DataFrame:
        # Prune columns early, because caching a batch stores even the unused ones.
        return stream.select("is_entry", *_MATCHED_FIELDS, "passport", "entry_dt")

    def _listed_holders(
        self, old_entries: DataFrame, new_entries: DataFrame
    ) -> DataFrame:
        """Return blacklisted holders with their earliest old (``before``) and new (``now``) dates."""
        block_dates = (
            old_entries.selectExpr("passport", "entry_dt AS before", "NULL AS now")
            .union(new_entries.selectExpr("passport", "NULL", "entry_dt"))
            .groupBy("passport")
            .agg(F.min("before").alias("before"), F.min("now").alias("now"))
        )
        holders = self._holders.select("card_num", "client_id", "passport")
        return materialize(skewed_lookup(holders, block_dates, "passport", "inner"))

    def _operations_of(
        self, blacklisted: DataFrame, transactions: DataFrame
    ) -> DataFrame:
        if not fits_broadcast(blacklisted):
            transactions, _ = split_by_key_hashes(
                transactions, ["card_num"], key_hashes(blacklisted, ["card_num"])
            )
        return operations_with_holder(transactions, blacklisted).select(
            *self.operations.columns
        )

    def _newly_covered(self, blacklisted: DataFrame) -> DataFrame:
        new_or_backdated = blacklisted.where(
            isnull("before") | (col("now") < col("before"))
        )
        # Collect the earliest date as a literal so the scan can skip files of older operations.
        min_block_date, buckets = new_or_backdated.agg(
            F.min("now"), collect_set(self.operations.bucket())
        ).first()
        parts = [
            part
            for part in self.warehouse.parts(self.operations)
            if part.section in buckets
        ]
        bucket_operations = self.warehouse.read_parts(self.operations, parts)
        candidates = bucket_operations.where(
            col("transaction_date") > lit(min_block_date).cast(TIMESTAMP)
        )
        event_date = to_calendar_date("transaction_date")
        in_new_range = (event_date > col("now")) & (
            isnull("before") | (event_date <= col("before"))
        )
        new_ranges = materialize_dimension(
            new_or_backdated.select("passport", "before", "now").distinct()
        )
        return lookup(candidates, new_ranges, "passport", "left_semi", in_new_range)

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        transactions = batch.where("NOT is_entry").select(*_MATCHED_FIELDS)
        operations = operations_with_holder(transactions, self._holders)
        new_entries = materialize(entries_per_load(batch.where("is_entry")))
        old_entries = self.warehouse.read(_ENTRIES_SEEN)
        # Only the operations and entries of blacklisted holders can raise an alert.
        blacklisted = self._listed_holders(old_entries, new_entries)
        candidates = self._newly_covered(blacklisted).union(
            self._operations_of(blacklisted, transactions)
        )
        entries = lookup(
            old_entries.unionByName(new_entries), blacklisted, "passport", "left_semi"
        )
        alerts = covered_operations(candidates, entries).withColumns(
            {
                "event_dt": col("transaction_date"),
                "alert_dt": greatest("load_dt", "known_on"),
                "retroactive": col("known_on") > col("load_dt"),
            }
        )
        return [
            append(BLACKLIST_ALERTS, alerts),
            append(self.operations, operations),
            append(_ENTRIES_SEEN, new_entries),
        ]
