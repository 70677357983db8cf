"""A folder-based streaming source that receives a table's rows in atomic deliveries."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import run_concurrently
from cardwatch.sources.folders import Folder
from cardwatch.tables import Table

_COMPLETION_MARKERS = "_notices"


class Inbox:
    """A folder of deliveries numbered from 0, each with a marker file written on completion."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self._spark = spark
        self._table = table
        self._folder = Folder(spark, path)
        self._notices = Folder(spark, self._folder.child(f"{_COMPLETION_MARKERS}/all"))
        self._notices.create()

    def _write_hidden(self, df: DataFrame) -> str:
        staging_name = self._folder.new_name("_delivery-")
        df.select(*self._table.columns).write.parquet(self._folder.child(staging_name))
        return staging_name

    def _reveal(self, staging_name: str) -> None:
        delivery_id = sum(name.startswith("delivery-") for name in self._folder.names())
        self._folder.rename(staging_name, f"delivery-{delivery_id}")
        # Also backfill any marker left missing by a producer that crashed after the rename.
        num_markers = sum(name.isdigit() for name in self._notices.names())
        for marker_name in map(str, range(num_markers, delivery_id + 1)):
            self._notices.publish_text(marker_name, marker_name)

    def deliver(self, df: DataFrame) -> None:
        """Append rows as one delivery that becomes visible to the stream atomically."""
        self._reveal(self._write_hidden(df))

    def deliver_in_turn(self, deliveries: Sequence[DataFrame]) -> Iterator[None]:
        """Stage the deliveries concurrently, then publish one per iteration."""
        writes = [partial(self._write_hidden, df) for df in deliveries]
        for staging_name in run_concurrently(self._spark, writes):
            yield self._reveal(staging_name)

    def stream(self) -> DataFrame:
        """Stream the rows of past and future deliveries; a micro-batch reads all pending ones."""
        reader = self._spark.readStream.schema(self._table.ddl)
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)

    def notices(self) -> DataFrame:
        """Stream one completion marker per micro-batch, so batch n corresponds to delivery n."""
        return self._spark.readStream.option("maxFilesPerTrigger", 1).text(
            self._notices.uri
        )

    def delivery(self, delivery_id: int) -> DataFrame:
        """Read the rows of one delivery."""
        reader = self._spark.read.schema(self._table.ddl)
        return reader.parquet(self._folder.child(f"delivery-{delivery_id}"))
