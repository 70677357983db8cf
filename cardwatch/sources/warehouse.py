"""Parquet tables with atomic commits.

Spark writes each change to a new directory. Only after all writes in a commit succeed is a small,
numbered JSON manifest published, with one entry for each live write of each table. A job that
fails earlier leaves the warehouse unchanged, and stored files are immutable::

    <root>/<table>/<write id>/[day=<date>/ or bucket=<number>/]part-*.parquet
    <root>/_commits/0000000001.json

A warehouse supports one writer process at a time and any number of readers.
"""

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from cardwatch.functions.clock import to_calendar_date
from cardwatch.operators.calendar import on_days, consecutive_ranges
from cardwatch.operators.sizes import repartition_for_write
from cardwatch.session import run_concurrently, create_small_df
from cardwatch.sources.folders import Folder
from cardwatch.tables import Table

Days = Collection[date | None]

# Partition value and partition ID for rows with a null date.
_UNKNOWN_DAY, _UNKNOWN_SECTION = "unknown", 0


class Part(NamedTuple):
    """One data directory of a table: an entire ``write`` or one of its partitions.

    ``section`` is the partition ID: a date ordinal or bucket number. The ``write`` path is relative
    to the root so that the warehouse can be relocated; external files use a full URI.
    """

    write: str
    batch: str | None = None
    section: int | None = None


@dataclass(frozen=True)
class Change:
    """New rows for a table, with a predicate that selects the parts they supersede.

    ``batch`` labels the new rows; pass a column for per-row labels. If ``arranged`` is set, the
    rows are written without repartitioning.
    """

    table: Table
    rows: DataFrame | None
    supersedes: Callable[[Part], bool]
    batch: str | Column | None = None
    arranged: bool = False


def _day_partition_ids(days: Days) -> set[int]:
    return {day.toordinal() if day else _UNKNOWN_SECTION for day in days}


def create(table: Table) -> Change:
    """Create a table if it does not exist. All other changes do this implicitly."""
    return Change(table, None, lambda part: False)


def append(table: Table, rows: DataFrame, batch: str | Column | None = None) -> Change:
    """Append rows to a table."""
    return Change(table, rows, lambda part: False, batch)


def overwrite(table: Table, rows: DataFrame | None, batch: str | None = None) -> Change:
    """Overwrite the rows stored under ``batch``, or the whole table if no batch is given."""
    return Change(table, rows, lambda part: batch in (None, part.batch), batch)


def truncate(table: Table, batch: str | None = None) -> Change:
    """Delete the rows stored under ``batch``, or all rows if no batch is given."""
    return overwrite(table, None, batch)


def overwrite_days(table: Table, rows: DataFrame | None, days: Days) -> Change:
    """Drop the given day partitions and append ``rows``, which may belong to any day."""
    if table.day_column is None:
        raise ValueError(f"{table.name} is not stored by day")
    dropped_ids = _day_partition_ids(days)

    def supersedes(part: Part) -> bool:
        if part.section is None:
            raise ValueError(
                f"the adopted files of {table.name} are not divided by day"
            )
        return part.section in dropped_ids

    return Change(table, rows, supersedes)


class Warehouse:
    """The tables under a root directory: a snapshot taken on open, plus this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._commits = Folder(spark, self.folder.child("_commits"))
        self._lock = threading.Lock()
        if manifests := self._published():
            self._state = json.loads(self._commits.read_text(manifests[-1]))
        else:
            self._state = {"number": 0, "schemas": {}, "writes": {}, "progress": {}}

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created."""
        return table.name in self._state["schemas"]

    def tables(self) -> list[Table]:
        """Return the stored definitions of all tables."""
        return [Table(**schema) for _, schema in sorted(self._state["schemas"].items())]

    def parts(self, table: Table) -> list[Part]:
        """List the data directories that make up a table."""
        if (
            self.exists(table)
            and (stored := Table(**self._state["schemas"][table.name])) != table
        ):
            raise TypeError(f"the warehouse holds {stored}, not {table}")
        return [
            Part(write_path, batch, partition_id)
            for write_path, batch, ranges in self._state["writes"].get(table.name, [])
            for partition_id in [
                n for first, last in ranges for n in range(first, last + 1)
            ]
            or [None]
        ]

    def days(self, table: Table) -> list[date | None]:
        """List a table's partition dates in ascending order, with None first."""
        partition_ids = sorted({part.section for part in self.parts(table)} - {None})
        return [
            date.fromordinal(ordinal) if ordinal else None for ordinal in partition_ids
        ]

    def address(self, table: Table, part: Part) -> str:
        """Return the URI of a part."""
        return (
            part.write
            if ":" in part.write
            else self.folder.child(self._path(table, part))
        )

    def read_parts(self, table: Table, parts: Collection[Part]) -> DataFrame:
        """Read the given parts of a table."""
        if not parts:
            return create_small_df(self.spark, [], table.ddl)
        paths = [self.address(table, part) for part in parts]
        return self.spark.read.schema(table.ddl).parquet(*paths).select(*table.columns)

    def read(
        self, table: Table, batch: str | None = None, days: Days | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by batch or days. A missing table reads as empty."""
        parts = [part for part in self.parts(table) if batch in (None, part.batch)]
        if days is None:
            return self.read_parts(table, parts)
        partition_ids = _day_partition_ids(days) | {None}
        df = self.read_parts(
            table, [part for part in parts if part.section in partition_ids]
        )
        is_partitioned = all(part.section is not None for part in parts)
        return df if is_partitioned else df.where(on_days(table.day_column, days))

    def publish_views(self) -> None:
        """Register each table's current snapshot as a temporary SQL view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def progress(self, job_name: str, default=None):
        """Return the progress metadata that a job saved with its last commit."""
        return self._state["progress"].get(job_name, default)

    def commit(self, *changes: Change, progress: dict | None = None) -> None:
        """Atomically apply all changes and record the jobs' ``progress``."""
        new_parts = run_concurrently(
            self.spark, [partial(self._write, change) for change in changes]
        )
        self._publish(list(zip(changes, new_parts, strict=True)), progress or {})

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        self.commit(overwrite(table, rows))
        return self.read(table)

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet files with a table without copying or partitioning them.

        Declared columns missing from the files read as null. Registering a path is idempotent.
        """
        external_part = Part(Folder(self.spark, path).uri)
        self._publish(
            [
                (
                    Change(table, None, lambda part: part == external_part),
                    [external_part],
                )
            ],
            {},
        )

    def unused_paths(self) -> list[str]:
        """List old manifests and superseded or failed writes for a retention job to expire."""
        old_manifests = [self._commits.child(name) for name in self._published()[:-1]]
        return old_manifests + [self.folder.child(path) for path in self._unused()]

    def remove_own_leftovers(self) -> None:
        """Delete the unreferenced writes that were made through this instance.

        Must not run concurrently with any write. Readers lose access to earlier table versions.
        """
        for path in filter(self.folder.is_own, self._unused()):
            self.folder.remove(path)

    def _unused(self) -> list[str]:
        live_paths = {
            self._path(table, part)
            for table in self.tables()
            for part in self.parts(table)
        }
        ancestors = {
            path[:i]
            for path in live_paths
            for i, char in enumerate(path)
            if char == "/"
        }

        def find_unused(folder: str) -> Iterator[str]:
            for name in self.folder.names(folder):
                if (entry := f"{folder}/{name}") in ancestors:
                    yield from find_unused(entry)
                elif entry not in live_paths and not name.startswith("_"):
                    yield entry

        return [path for table in self.tables() for path in find_unused(table.name)]

    def _published(self) -> list[str]:
        return [name for name in self._commits.names() if name.endswith(".json")]

    @staticmethod
    def _path(table: Table, part: Part) -> str:
        if part.section is None:
            return part.write
        if table.bucket_column:
            return f"{part.write}/bucket={part.section}"
        day = date.fromordinal(part.section) if part.section else _UNKNOWN_DAY
        return f"{part.write}/day={day}"

    def _write(self, change: Change) -> list[Part]:
        if change.rows is None:
            return []
        table = change.table
        path = self.folder.new_name(f"{change.table.name}/")
        df = change.rows.select(*table.columns)
        if dict(df.dtypes) != table.columns:
            raise TypeError(
                f"{table.name} takes ({table.ddl}), not {df.schema.simpleString()}"
            )
        partition_columns = (
            {"batch": change.batch} if isinstance(change.batch, Column) else {}
        )
        if table.bucket_column:
            partition_columns["bucket"] = table.bucket()
        elif table.day_column:
            partition_columns["day"] = coalesce(
                to_calendar_date(table.day_column).cast("string"), lit(_UNKNOWN_DAY)
            )
        if not partition_columns:
            df.write.parquet(self.folder.child(path))
            return [Part(path, change.batch)]
        keyed_df = df.withColumns(partition_columns)
        output_df = (
            keyed_df
            if change.arranged
            else repartition_for_write(keyed_df, *partition_columns)
        )
        output_df.write.partitionBy(*partition_columns).parquet(self.folder.child(path))
        if "batch" not in partition_columns:
            return self._sections_in(path, change.batch)
        batch_dirs = [
            name for name in self.folder.names(path) if name.startswith("batch=")
        ]
        writes = [
            (f"{path}/{name}", name.removeprefix("batch=")) for name in batch_dirs
        ]
        return [
            part
            for write in writes
            for part in self._sections_in(*write) or [Part(*write)]
        ]

    def _sections_in(self, write_path: str, batch: str | None) -> list[Part]:
        def parse_partition_id(column: str, value: str) -> int:
            if column == "bucket":
                return int(value)
            is_unknown = value == _UNKNOWN_DAY
            return (
                _UNKNOWN_SECTION
                if is_unknown
                else date.fromisoformat(value).toordinal()
            )

        partition_specs = [
            name.split("=") for name in self.folder.names(write_path) if "=" in name
        ]
        return [
            Part(write_path, batch, parse_partition_id(*spec))
            for spec in partition_specs
        ]

    def _publish(
        self, changes: list[tuple[Change, list[Part]]], progress: dict
    ) -> None:
        def group_by_write(parts: list[Part]) -> list[tuple]:
            partition_ids = defaultdict(set)
            for part in parts:
                partition_ids[part.write, part.batch].add(part.section)
            return [
                (*write, consecutive_ranges(ids - {None}))
                for write, ids in partition_ids.items()
            ]

        with self._lock:
            tables = [change.table for change, _ in changes]
            parts = {table.name: self.parts(table) for table in tables}
            for change, new_parts in changes:
                name = change.table.name
                parts[name] = [
                    part for part in parts[name] if not change.supersedes(part)
                ] + new_parts
            state = {
                "number": self._state["number"] + 1,
                "schemas": self._state["schemas"]
                | {table.name: vars(table) for table in tables},
                "writes": self._state["writes"]
                | {name: group_by_write(parts[name]) for name in parts},
                "progress": self._state["progress"] | progress,
            }
            # If another process committed first, this manifest already exists and the commit fails.
            self._commits.publish_text(
                f"{state['number']:010d}.json", json.dumps(state)
            )
            self._state = state
