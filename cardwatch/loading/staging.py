"""Ingest each landing file into its staging table exactly once.

A file's rows and its ``staged_files`` entry are committed atomically before the file is archived.
After a crash between those steps, the next run finds the entry and only finishes the archiving.
A file leaves the landing folder only if it was read or is reported by :func:`problem_files`,
and a bad file never blocks the others. Rejected workbooks stay there for the sender to replace.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from cardwatch.loading import ledger
from cardwatch.loading.ledger import FAILED_BATCHES, CHUNK_KEY, STAGED_FILES
from cardwatch.loading.lines import TRANSACTIONS_PREFIX, split_lines
from cardwatch.loading.workbooks import (
    BLACKLIST_FEED,
    REFUSED_FILES,
    TERMINAL_FEED,
    WorkbookFeed,
)
from cardwatch.operators.joins import lookup
from cardwatch.session import run_concurrently
from cardwatch.sources.landing import Landing, number_lines
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Change, Warehouse, append, create, overwrite
from cardwatch.tables import (
    LINE_ORIGIN_COLUMNS,
    OPERATION_COLUMNS,
    Table,
    string_columns,
)

STAGED_TRANSACTIONS = Table(
    "staged_transactions", {**LINE_ORIGIN_COLUMNS, **string_columns(*OPERATION_COLUMNS)}
)
OVERLONG_LINES = Table("overlong_lines", {**LINE_ORIGIN_COLUMNS, "line_text": "string"})
# Files archived without loading because they are unreadable or reuse a known name for new content.
SKIPPED_FILES = Table("skipped_files", string_columns(*CHUNK_KEY, "stamp", "reason"))

NAME_USED_BEFORE = "name_used_before"


def find_new_chunks(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return ledger entries for the chunks in ``lines`` that are new or previously failed to load."""
    chunks = ledger.match_against_ledger(warehouse, ledger.build_chunk_entries(lines))
    return materialize(chunks.where("NOT is_known").select(*STAGED_FILES.columns))


def record_chunks(warehouse: Warehouse, chunks: DataFrame) -> list[Change]:
    """Return the changes that record new transaction file chunks in the ledger.

    A file with the same name as a failed batch is its correction, so that batch is also cleared.
    """
    ledger_append = append(STAGED_FILES, chunks, TRANSACTIONS_PREFIX)
    if not warehouse.exists(FAILED_BATCHES):
        return [ledger_append]
    existing_entries = ledger.read_ledger(warehouse, TRANSACTIONS_PREFIX)
    redelivered = ledger.match_recorded_chunks(
        chunks, existing_entries.where("held_back")
    ).where("is_known")
    redelivered_names = materialize(redelivered.select("file_name").distinct())
    if redelivered_names.isEmpty():
        return [ledger_append]
    remaining_entries = lookup(
        existing_entries, redelivered_names, "file_name", "left_anti", col("held_back")
    )
    cleanup_changes = [
        overwrite(
            table,
            lookup(warehouse.read(table), redelivered_names, "file_name", "left_anti"),
        )
        for table in (STAGED_TRANSACTIONS, OVERLONG_LINES, FAILED_BATCHES)
    ]
    return [
        *cleanup_changes,
        overwrite(STAGED_FILES, remaining_entries, TRANSACTIONS_PREFIX),
        ledger_append,
    ]


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, chunks: DataFrame
) -> list[Change]:
    """Return the changes that stage new ``chunks``, storing lines with extra fields separately."""
    raw_fields = split_lines(
        lookup(lines, chunks.select(CHUNK_KEY), CHUNK_KEY, "left_semi")
    )
    return [
        *record_chunks(warehouse, chunks),
        append(STAGED_TRANSACTIONS, raw_fields.where(~col("has_surplus"))),
        append(OVERLONG_LINES, raw_fields.where("has_surplus")),
    ]


def _stage_text_files(landing: Landing, warehouse: Warehouse, files: DataFrame) -> None:
    lines = number_lines(landing.raw_lines(TRANSACTIONS_PREFIX))
    scanned_chunks = (
        ledger.build_chunk_entries(lines)
        .withColumnRenamed("stamp", "read_stamp")
        .drop("digest")
    )
    expected_chunks = files.select(*CHUNK_KEY, "stamp", "digest", "is_empty")
    chunks = materialize(expected_chunks.join(scanned_chunks, CHUNK_KEY, "left"))
    is_accepted = col("is_empty") | isnotnull("read_stamp")
    unread_files = chunks.where(~is_accepted).select(
        "file_name", lit("no_line_read").alias("reason")
    )
    warehouse.commit(
        *stage_lines(warehouse, lines, chunks.where(is_accepted)),
        overwrite(REFUSED_FILES, unread_files, TRANSACTIONS_PREFIX),
    )


def _stage_workbooks(
    feed: WorkbookFeed, landing: Landing, warehouse: Warehouse, files: DataFrame
) -> None:
    read_result = feed.read(landing.contents(feed.prefix, files))
    changes = [read_result.refusals, create(feed.staging)]
    if not read_result.accepted.isEmpty():
        accepted_files = files.join(read_result.accepted, "file_name", "left_semi")
        ledger_entries = accepted_files.selectExpr(
            "*", "string(NULL) remark", "bigint(NULL) first_data_line"
        )
        changes += [
            append(feed.staging, read_result.rows),
            append(STAGED_FILES, ledger_entries, feed.prefix),
        ]
    warehouse.commit(*changes)


_STAGERS = {
    TRANSACTIONS_PREFIX: _stage_text_files,
    TERMINAL_FEED.prefix: partial(_stage_workbooks, TERMINAL_FEED),
    BLACKLIST_FEED.prefix: partial(_stage_workbooks, BLACKLIST_FEED),
}
FEED_PREFIXES = tuple(_STAGERS)


def _archive_skipped_files(
    landing: Landing, warehouse: Warehouse, files: DataFrame
) -> None:
    """Archive files without loading them, reporting each unless it duplicates an ingested file."""
    reason = coalesce("defect", lit(NAME_USED_BEFORE))
    non_duplicates = files.where(
        "(stamp = known_stamp OR digest = known_digest) IS NOT TRUE"
    )
    unreported = non_duplicates.join(
        warehouse.read(SKIPPED_FILES), [*CHUNK_KEY, "stamp"], "left_anti"
    )
    if not unreported.isEmpty():
        warehouse.commit(append(SKIPPED_FILES, unreported.withColumn("reason", reason)))
    landing.archive(files)


def stage_files(
    landing: Landing, warehouse: Warehouse, prefixes: Sequence[str] = FEED_PREFIXES
) -> None:
    """Stage and archive the pending files of the feeds with the given name prefixes.

    In-progress uploads and files that arrive during the run are left for the next run.
    """
    feed = coalesce(
        *(when(col("entry").startswith(prefix), prefix) for prefix in prefixes)
    )
    files = materialize(
        landing.probed(
            ledger.match_against_ledger(warehouse, landing.waiting(prefixes))
        )
        .withColumn("defect", F.max("defect").over(Window.partitionBy("entry")))
        .withColumn("feed", when(~col("is_known") & isnull("defect"), feed))
    )
    feeds = {feed for (feed,) in files.select("feed").distinct().collect()}
    # Archive known and unreadable files first so that the scans only read new files.
    if None in feeds:
        _archive_skipped_files(landing, warehouse, files.where(isnull("feed")))
    staging_tasks = [
        partial(_STAGERS[feed], landing, warehouse, files.where(col("feed") == feed))
        for feed in feeds - {None}
    ]
    if staging_tasks:
        run_concurrently(warehouse.spark, staging_tasks)
        landing.archive(
            files.join(warehouse.read(STAGED_FILES), CHUNK_KEY, "left_semi")
        )


def problem_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``file_name`` and ``reason`` of files that need manual review.

    These files were rejected, failed to load, were skipped, or have an unexpected header.
    """
    failed = warehouse.read(FAILED_BATCHES).selectExpr(
        "file_name",
        "format_string('%s in line %d', first_fault, first_bad_line) AS reason",
    )
    header_warnings = (
        warehouse.read(STAGED_FILES).select("file_name", "remark").dropna()
    )
    # An unreadable file is resolved once a readable replacement has been ingested.
    skipped = ledger.match_against_ledger(warehouse, warehouse.read(SKIPPED_FILES))
    unresolved = skipped.where((col("reason") == NAME_USED_BEFORE) | ~col("is_known"))
    problems = warehouse.read(REFUSED_FILES).union(failed).union(header_warnings)
    return problems.union(unresolved.select("file_name", "reason")).distinct()
