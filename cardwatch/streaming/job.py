"""Base class for streaming jobs that write each micro-batch as one warehouse commit.

Each commit records the batch ID. When Spark replays the last batch after a failure, the job skips
it if that ID is already committed, which gives exactly-once semantics.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch.sources.inbox import Inbox
from cardwatch.sources.warehouse import Change, Warehouse

# Keeps operator state on disk instead of the heap, and uploads only its changelog per batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob:
    """A streaming job that persists its state in the warehouse so a new instance can resume."""

    name: str
    output_mode = "append"
    settings: dict[str, str] = {}
    # Set if the job uses a batch more than once. The batch is then cached to avoid rereading it.
    rereads_batches = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query plan."""
        return stream

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        """Return the table changes for a batch. Updates to ``progress`` are committed with them."""
        raise NotImplementedError

    def notes(self) -> dict:
        """Return a copy of the last committed progress metadata."""
        return dict(self.warehouse.progress(self.name, {}))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes, skipping batches that are already committed."""
        progress = self.notes()
        if batch_id <= progress.get("batch", -1):
            # Spark's own operator state advances only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        if self.rereads_batches:
            batch.persist()
        try:
            changes = self.process(batch, progress)
            self.warehouse.commit(
                *changes, progress={self.name: progress | {"batch": batch_id}}
            )
        finally:
            batch.unpersist()

    def start(
        self, source: DataFrame | Inbox, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``.

        With an inbox source, each batch is one complete delivery regardless of the backlog. This
        suits jobs that store their state in tables; a stateful :meth:`transform` needs a stream.
        ``partitions`` overrides the session's shuffle partitions and is fixed on the first start.
        """
        if isinstance(source, Inbox):
            if self.output_mode != "append":
                raise TypeError(
                    f"{self.name} keeps operator state and must be given a stream"
                )
            writer = source.notices().writeStream.foreachBatch(
                lambda _, batch_id: self.apply_batch(
                    self.transform(source.delivery(batch_id)), batch_id
                )
            )
        else:
            writer = self.transform(source).writeStream.foreachBatch(self.apply_batch)
        checkpoint = self.warehouse.folder.child(f"_streams/{self.name}")
        writer = writer.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        # A query copies the session's settings when it starts.
        with _START_LOCK, _override_settings(
            self.warehouse.spark, self.settings | shuffle_settings
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, source: DataFrame | Inbox, partitions: int | None = None
    ) -> None:
        """Process all available data, then stop."""
        self.start(source, partitions, availableNow=True).awaitTermination()
