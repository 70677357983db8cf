"""Compact the small files that nightly loads and late-arriving rows leave in day partitions."""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    regexp_extract,
    regexp_replace,
)

from cardwatch.session import create_small_df
from cardwatch.sources.warehouse import Change, Part, Warehouse
from cardwatch.tables import Table

SMALL_FILE_BYTES = 32 << 20

# Target file size as a multiple of the small-file threshold, since data shrinks when compacted.
_HEADROOM = 4


def _list_data_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """List the ``folder`` and ``length`` of each file in the day partitions, without reading it."""
    parts = [part for part in warehouse.parts(table) if part.section is not None]
    if not parts:
        return create_small_df(warehouse.spark, [], "folder string, length bigint")
    files = warehouse.spark.read.load(
        [warehouse.address(table, p) for p in parts], "binaryFile"
    )
    return files.select(regexp_replace("path", "/[^/]*$", "").alias("folder"), "length")


def _day_from_path(path_col: str) -> Column:
    return regexp_extract(path_col, ".*/day=([^/]*)", 1)


def count_files_per_day(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the current number of live ``files`` for each ``day``."""
    day = _day_from_path("folder").try_cast("date").alias("day")
    return (
        _list_data_files(warehouse, table)
        .groupBy(day)
        .agg(count("*").cast("int").alias("files"))
    )


def _plan_next_compaction(
    warehouse: Warehouse, table: Table, small_bytes: int
) -> Change | None:
    """Plan a rewrite of the folders with small files, for days with more than one small file.

    Returns ``None`` if there is nothing to compact.
    """
    is_small = col("length") < small_bytes
    # Safe to collect: one row per folder, and the warehouse already holds a list of the folders.
    folder_stats = (
        _list_data_files(warehouse, table)
        .groupBy("folder", _day_from_path("folder").alias("day"))
        .agg(
            count_if(is_small).alias("small"),
            count("*").alias("files"),
            F.sum("length"),
        )
        .where("small > 0")
    )
    stats_by_day = defaultdict(list)
    for row in folder_stats.collect():
        stats_by_day[row.day].append(row)
    target_file_counts, paths_to_rewrite = {}, set()
    for day, day_stats in stats_by_day.items():
        num_small_files, num_files, total_bytes = map(
            sum, zip(*(row[2:] for row in day_stats), strict=True)
        )
        if num_small_files > 1:
            target_file_counts[day] = max(
                1, min(total_bytes // (_HEADROOM * small_bytes), num_files - 1)
            )
            paths_to_rewrite.update(row.folder for row in day_stats)
    if not target_file_counts:
        return None

    def should_rewrite(part: Part) -> bool:
        return warehouse.address(table, part) in paths_to_rewrite

    partition_ranges = zip(
        target_file_counts,
        accumulate(target_file_counts.values()),
        target_file_counts.values(),
        strict=True,
    )
    plan_df = create_small_df(
        warehouse.spark, partition_ranges, "_day string, _end int, _files int"
    )
    source_df = warehouse.read_parts(
        table, list(filter(should_rewrite, warehouse.parts(table)))
    )
    hashed_df = source_df.select(
        "*",
        _day_from_path("_metadata.file_path").alias("_day"),
        F.hash("_metadata.file_path", "_metadata.row_index").alias("_lot"),
    )
    # Broadcast the plan, which has one row per day. After repartitioning, each task writes one file.
    repartitioned_df = hashed_df.join(broadcast(plan_df), "_day").repartitionById(
        sum(target_file_counts.values()), expr("_end - 1 - pmod(_lot, _files)")
    )
    return Change(table, repartitioned_df, should_rewrite, arranged=True)


def compact(
    warehouse: Warehouse, table: Table, small_bytes: int = SMALL_FILE_BYTES
) -> None:
    """Compact each day partition until it has at most one file under ``small_bytes``.

    Rows are unchanged and a day's file count never increases. Days that need no compaction and
    folders with only large files are not rewritten. Each pass is one commit; another pass runs
    only if the output files are still too small.
    """
    if table.day_column is None:
        raise ValueError(f"{table.name} is not stored by day")
    while change := _plan_next_compaction(warehouse, table, small_bytes):
        warehouse.commit(change)
