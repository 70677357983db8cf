"""File delivery checks: manifests, control totals and duplicate file detection."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from cardwatch.functions.money import TOTAL_TYPE, total
from cardwatch.functions.text import file_date, file_sender
from cardwatch.loading.lines import (
    validate_lines,
    in_transaction_file,
    is_data_line,
    is_valid_line,
    transaction_files,
)
from cardwatch.loading.staging import FEED_PREFIXES
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.operators.sizes import materialize_dimension
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Warehouse
from cardwatch.tables import TIMESTAMP, Table, string_columns

LOAD_LOG = Table(
    "load_log",
    {
        **string_columns("file_name", "outcome"),
        "data_lines": "bigint",
        "bad_lines": "bigint",
        "good_amount": TOTAL_TYPE,
        "first_time": TIMESTAMP,
        "last_time": TIMESTAMP,
        "known_lines": "bigint",
    },
)


def build_delivery_manifest(arrivals: DataFrame) -> DataFrame:
    """List each file with its feed, sender, date and the number of days its sender missed before it.

    ``arrivals`` must have ``file_name`` and ``arrived_at`` and may contain multiple rows per file.
    """
    file_name = col("file_name")
    feed_cases = [
        when(file_name.startswith(prefix), prefix) for prefix in FEED_PREFIXES
    ]
    files = (
        arrivals.groupBy(file_name)
        .agg(F.max("arrived_at").alias("arrived_at"))
        .select(
            file_name,
            coalesce(*feed_cases, lit("other")).alias("feed"),
            file_sender(file_name).alias("sender"),
            file_date(file_name).alias("file_date"),
            "arrived_at",
        )
    )
    prev_date = lag("file_date").over(Window.partitionBy("sender").orderBy("file_date"))
    sender_dates = files.select("sender", "file_date").dropna().distinct()
    gaps = sender_dates.withColumn("days_missing", datediff("file_date", prev_date) - 1)
    return lookup(files, gaps, ["sender", "file_date"])


def compute_control_totals(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute line counts, total amount and time range for each transaction file.

    ``known_lines`` counts the lines whose transaction ID already exists in ``transactions``.
    """
    required_cols = [
        "file_name",
        "verdict",
        "transaction_id",
        "transaction_date",
        "amount",
    ]
    validated = materialize(validate_lines(lines).select(required_cols))
    incoming_ids = validated.select("transaction_id").distinct()
    existing = skewed_lookup(transactions, incoming_ids, "transaction_id", "left_semi")
    existing_ids = existing.select(
        "transaction_id", lit(True).alias("known")
    ).distinct()
    totals = (
        skewed_lookup(validated, existing_ids, "transaction_id")
        .groupBy("file_name")
        .agg(
            when(bool_and(is_valid_line()), "loaded")
            .otherwise("failed")
            .alias("outcome"),
            count("*").alias("data_lines"),
            count_if(~is_valid_line()).alias("bad_lines"),
            total("amount").alias("good_amount"),
            F.min("transaction_date").alias("first_time"),
            F.max("transaction_date").alias("last_time"),
            count("known").alias("known_lines"),
        )
    )
    all_files = transaction_files(lines).join(totals, "file_name", "left")
    return all_files.fillna(0).fillna("empty", ["outcome"])


def upsert_load_log(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Upsert control totals into the load log by file name and return the full log."""
    unchanged_entries = warehouse.read(LOAD_LOG).join(totals, "file_name", "left_anti")
    return warehouse.store(LOAD_LOG, totals.unionByName(unchanged_entries))


def _find_content_mismatches(content: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each ``file_name`` whose lines differ from those of its ``original_file``.

    Assumes both files in a pair have the same number of lines.
    """
    file_names = materialize_dimension(
        pairs.select(explode(array(*pairs.columns)).alias("file_name"))
    )
    line_counts = (
        lookup(content, file_names, "file_name", "left_semi")
        .groupBy(content.columns)
        .count()
    )
    candidates = lookup(line_counts, pairs, "file_name", "inner")
    originals = line_counts.withColumnRenamed("file_name", "original_file")
    return (
        candidates.join(originals, originals.columns, "left_anti")
        .select("file_name")
        .distinct()
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each transaction file to the earliest-arriving file with the same lines in any order.

    Files are grouped by a fingerprint of line count and sum of line hashes, which is
    order-independent and avoids shuffling a whole file to one partition. Only candidate duplicates
    are then compared line by line. False positives are regrouped among themselves and rechecked.
    """
    transaction_lines = lines.where(in_transaction_file())
    fingerprint = ["data_lines", "hash_sum"]
    line_hash = when(is_data_line(), xxhash64("line_text").cast("decimal(28,0)"))
    files = transaction_lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        count(line_hash).alias("data_lines"),
        F.sum(line_hash).alias("hash_sum"),
    )
    content = transaction_lines.where(is_data_line()).select("file_name", "line_text")
    earliest_file = F.min(struct("arrived_at", "file_name"))["file_name"].alias(
        "original_file"
    )
    is_duplicate = col("original_file") != col("file_name")

    pending_files = materialize(files.where(col("data_lines") > 0))
    resolved = []
    while not resolved or not pending_files.isEmpty():
        originals = pending_files.groupBy(fingerprint).agg(earliest_file)
        candidates = materialize(skewed_lookup(pending_files, originals, fingerprint))
        mismatches = _find_content_mismatches(
            content, candidates.where(is_duplicate).select("file_name", "original_file")
        )
        pending_files = materialize(
            pending_files.join(mismatches, "file_name", "left_semi")
        )
        resolved.append(candidates.join(pending_files, "file_name", "left_anti"))
    return reduce(DataFrame.unionByName, resolved).select(
        "file_name", "data_lines", "original_file", is_duplicate.alias("is_repeat")
    )
