"""Streaming ingestion jobs for the fact tables and terminal history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, min_by, struct

from cardwatch.loading.facts import (
    UNIDENTIFIED_TRANSACTIONS,
    load_or_quarantine,
    filter_missing_id,
)
from cardwatch.loading.terminal_versions import merge_versions, snapshot_days
from cardwatch.sources.landing import number_lines
from cardwatch.sources.warehouse import Change, append, overwrite
from cardwatch.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from cardwatch.tables import CARD_TRANSACTIONS, TERMINAL_VERSIONS, Table

FIRST_DELIVERIES = Table("first_deliveries", CARD_TRANSACTIONS.columns)


class FileLoader(StreamJob):
    """Loads valid lines from incoming files and quarantines invalid ones.

    Its input is ``Landing.raw_lines(..., streaming=True)``. Files remain in the landing directory
    until a nightly run finds them recorded in ``staged_files`` and archives them.
    """

    name = "file_loader"

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        return load_or_quarantine(self.warehouse, number_lines(batch))


class TransactionDeduplicator(StreamJob):
    """Deduplicates transactions by ID, keeping the values from the earliest load.

    Duplicates can arrive arbitrarily late, so IDs are never evicted from the state store; each
    micro-batch still only looks up its own keys. An aggregation is used because ``dropDuplicates``
    would keep an arbitrary row when a micro-batch spans several loads. Rows without an ID are
    handled by :class:`MissingIdQuarantine`.
    """

    name = "first_deliveries"
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def transform(self, stream: DataFrame) -> DataFrame:
        value_columns = [
            name for name in CARD_TRANSACTIONS.columns if name != "transaction_id"
        ]
        # In a streaming query this is the micro-batch start time, which is stable across retries.
        timestamped = stream.withColumn("batch_time", current_timestamp())
        return (
            timestamped.where(isnotnull("transaction_id"))
            .groupBy("transaction_id")
            .agg(
                min_by(struct(*value_columns), "load_dt").alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .where("is_new")
            .select("transaction_id", "first.*")
        )

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        return [append(FIRST_DELIVERIES, batch)]


class MissingIdQuarantine(StreamJob):
    """Quarantines rows that cannot be deduplicated because they have no transaction ID."""

    name = "unidentified_rows"

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_missing_id(stream)

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        return [append(UNIDENTIFIED_TRANSACTIONS, batch)]


class TerminalVersions(StreamJob):
    """Merges full daily terminal snapshots, in any date order, into the version history."""

    name = "terminal_versions"
    rereads_batches = True

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        known_days = [date.fromisoformat(day) for day in progress.get("days", [])]
        new_days = snapshot_days(batch)
        if not new_days:
            return []
        progress["days"] = [day.isoformat() for day in sorted({*known_days, *new_days})]
        history = self.warehouse.read(TERMINAL_VERSIONS)
        return [
            overwrite(
                TERMINAL_VERSIONS, merge_versions(history, known_days, batch, new_days)
            )
        ]
