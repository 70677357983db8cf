"""Load, deduplicate and merge the transaction facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from cardwatch.functions.ordering import struct_field_paths, nulls_last_sort_fields
from cardwatch.loading.ledger import FAILED_BATCHES, CHUNK_KEY
from cardwatch.loading.lines import (
    TOO_MANY_FIELDS,
    validate_lines,
    cast_and_validate_fields,
    is_valid_line,
)
from cardwatch.loading.staging import (
    OVERLONG_LINES,
    STAGED_TRANSACTIONS,
    find_new_chunks,
    record_chunks,
)
from cardwatch.loading.upsert import upsert
from cardwatch.operators.groups import aggregate_by_id
from cardwatch.operators.joins import lookup
from cardwatch.operators.samples import shared_sampler
from cardwatch.operators.sieve import split_duplicate_candidates
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import (
    Change,
    Warehouse,
    append,
    create,
    overwrite,
    truncate,
)
from cardwatch.tables import (
    CARD_TRANSACTIONS,
    LINE_ORIGIN_COLUMNS,
    OPERATION_COLUMNS,
    TRANSACTION_FACTS,
    Table,
    string_columns,
)

QUARANTINED_LINES = Table(
    "quarantined_lines",
    {**LINE_ORIGIN_COLUMNS, **string_columns("verdict", "line_text")},
)
DEDUPLICATED_TRANSACTIONS = Table(
    "deduplicated_transactions",
    {**CARD_TRANSACTIONS.columns, "copies": "bigint", "conflicting": "boolean"},
)
DAILY_TRANSACTIONS = Table(
    "daily_transactions", CARD_TRANSACTIONS.columns, "transaction_date"
)
CURRENT_TRANSACTIONS = Table(
    "current_transactions", OPERATION_COLUMNS, day_column="transaction_date"
)
UNIDENTIFIED_TRANSACTIONS = Table(
    "unidentified_transactions", CARD_TRANSACTIONS.columns
)
UNMERGED_LINES = Table("unmerged_lines", QUARANTINED_LINES.columns)

_VALUE_COLUMNS = [name for name in OPERATION_COLUMNS if name != "transaction_id"]
# Batch label for staged rows whose file has already failed validation.
_HELD_BACK = "held_back"


def load_staged_batches(warehouse: Warehouse) -> None:
    """Move each staged file into the fact table, unless it contains an invalid line.

    A failed file stays in staging in full and is listed in ``failed_batches`` until it is
    redelivered. Loading and clearing staging share one commit, so no line is loaded twice.
    """
    if all(part.batch == _HELD_BACK for part in warehouse.parts(STAGED_TRANSACTIONS)):
        warehouse.commit(create(TRANSACTION_FACTS))
        return
    staged = warehouse.read(STAGED_TRANSACTIONS)
    validated = cast_and_validate_fields(staged.withColumn("has_surplus", lit(False)))
    overlong_lines = warehouse.read(OVERLONG_LINES).select(
        *LINE_ORIGIN_COLUMNS, lit(TOO_MANY_FIELDS)
    )
    first_invalid_line = when(~is_valid_line(), col("first"))
    failed_batches = materialize(
        validated.select(*LINE_ORIGIN_COLUMNS, "verdict")
        .union(overlong_lines)
        .groupBy("file_name", "verdict")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
        .groupBy("file_name")
        .agg(
            F.sum(when(~is_valid_line(), col("lines"))).alias("bad_lines"),
            F.min(first_invalid_line).alias("first_bad_line"),
            min_by("verdict", first_invalid_line).alias("first_fault"),
            F.min("first").alias("first_held"),
            F.max("last").alias("last_held"),
        )
        .where("bad_lines > 0")
    )
    warehouse.commit(
        append(
            TRANSACTION_FACTS,
            lookup(validated, failed_batches, "file_name", "left_anti"),
        ),
        truncate(STAGED_TRANSACTIONS),
        append(
            STAGED_TRANSACTIONS,
            lookup(staged, failed_batches, "file_name", "left_semi"),
            _HELD_BACK,
        ),
        overwrite(FAILED_BATCHES, failed_batches),
    )


def load_or_quarantine(warehouse: Warehouse, lines: DataFrame) -> list[Change]:
    """Return the changes that load valid lines and quarantine invalid ones with their error.

    An invalid line does not block the rest of its file. Files or chunks already ingested by any
    loader are skipped, unless they failed to load: those are loaded now and cleared from staging.
    """
    new_chunks = find_new_chunks(warehouse, lines)
    validated = validate_lines(
        lookup(lines, new_chunks.select(CHUNK_KEY), CHUNK_KEY, "left_semi")
    )
    return [
        append(TRANSACTION_FACTS, validated.where(is_valid_line())),
        append(QUARANTINED_LINES, validated.where(~is_valid_line())),
        *record_chunks(warehouse, new_chunks),
    ]


def get_latest_per_id(transactions: DataFrame) -> DataFrame:
    """Return the most recently delivered row for each non-null transaction id.

    Ties on ``load_dt`` are broken by the value columns. ``copies`` is the row count per id, and
    ``conflicting`` flags ids whose rows have different values. Full rows are shuffled and
    compared only for duplicate ids; for the rest, only a hash of the id is.
    """
    tiebreak_fields = nulls_last_sort_fields(_VALUE_COLUMNS)
    newest_first = -unix_date("load_dt")
    value_struct = struct(*_VALUE_COLUMNS)
    rows_with_id = transactions.where(isnotnull("transaction_id"))
    # Hot keys are always duplicate ids, so counting and comparing can detect skew from one sample.
    sampler = shared_sampler(rows_with_id.select("transaction_id"))
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        rows_with_id, "transaction_id", sampler
    )
    aggregated = aggregate_by_id(
        duplicate_candidates,
        "transaction_id",
        F.min(struct(newest_first.alias("age"), *tiebreak_fields, "load_dt")).alias(
            "winner"
        ),
        count("*").alias("copies"),
        (F.min(value_struct) != F.max(value_struct)).alias("conflicting"),
        sampler=sampler,
    )
    latest_rows = aggregated.select(
        "*", *struct_field_paths("winner", [*_VALUE_COLUMNS, "load_dt"])
    )
    return latest_rows.select(*DEDUPLICATED_TRANSACTIONS.columns).union(
        _mark_as_unique(unique_rows)
    )


def _mark_as_unique(transactions: DataFrame) -> DataFrame:
    dedup_columns = {"copies": lit(1), "conflicting": lit(False)}
    return transactions.withColumns(dedup_columns).select(
        *DEDUPLICATED_TRANSACTIONS.columns
    )


def filter_missing_id(transactions: DataFrame) -> DataFrame:
    """Return the rows with a null transaction id, which cannot be deduplicated."""
    return transactions.where(isnull("transaction_id"))


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate with :func:`get_latest_per_id`, keeping all rows that have no id."""
    return get_latest_per_id(transactions).union(
        _mark_as_unique(filter_missing_id(transactions))
    )


def init_current_transactions(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Initialize the target table of :func:`merge_lines`, storing rows without an id separately."""
    warehouse.commit(
        overwrite(CURRENT_TRANSACTIONS, get_latest_per_id(transactions)),
        overwrite(UNIDENTIFIED_TRANSACTIONS, filter_missing_id(transactions)),
    )


def merge_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert new, redelivered and corrected transactions, using the last line to arrive per id.

    Invalid lines and lines without an id go to ``unmerged_lines``. Returns the merged table with
    the action taken: ``inserted``, ``updated``, ``unchanged`` or, if not redelivered, ``kept``.
    """
    missing_id_error = when(is_valid_line() & isnull("transaction_id"), "no_id")
    validated = validate_lines(lines).withColumn(
        "verdict", coalesce(missing_id_error, "verdict")
    )
    latest_line = F.max(
        struct("arrived_at", *LINE_ORIGIN_COLUMNS, *_VALUE_COLUMNS)
    ).alias("last")
    source = (
        validated.where(is_valid_line())
        .groupBy("transaction_id")
        .agg(latest_line)
        .select("transaction_id", *struct_field_paths("last", _VALUE_COLUMNS))
    )
    existing_unmerged = warehouse.read(UNMERGED_LINES)
    new_unmerged = validated.where(~is_valid_line()).join(
        existing_unmerged, list(LINE_ORIGIN_COLUMNS), "left_anti"
    )
    has_changed = col("old") != col("new")
    return upsert(
        warehouse,
        CURRENT_TRANSACTIONS,
        source,
        "transaction_id",
        replace_if=has_changed,
        matched_action=when(has_changed, "updated").otherwise("unchanged"),
        along_with=[append(UNMERGED_LINES, new_unmerged)],
    )
