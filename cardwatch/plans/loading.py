"""Jobs that load data into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from cardwatch.functions.clock import to_calendar_date
from cardwatch.functions.money import total
from cardwatch.loading import blacklist, deliveries, facts, holders, staging, terminals
from cardwatch.loading.ledger import as_whole_files
from cardwatch.loading.lines import LOADED, TRANSACTIONS_PREFIX
from cardwatch.loading.terminal_versions import (
    build_versions,
    build_change_feed,
    snapshot_days,
)
from cardwatch.loading.workbooks import BLACKLIST_FEED, TERMINAL_FEED, WorkbookFeed
from cardwatch.plans.dataset import Dataset, create_landing, open_warehouse
from cardwatch.sources.compaction import compact, count_files_per_day
from cardwatch.sources.replay import drop_text_files, drop_workbooks, with_file_arrival
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Warehouse, append, overwrite
from cardwatch.tables import (
    BLOCKED_PASSPORTS,
    LINE_ORIGIN_COLUMNS,
    OPERATION_COLUMNS,
    REDELIVERED_LINES,
    TERMINAL_HISTORY,
    TERMINAL_VERSIONS,
    TRANSACTION_FACTS,
    TRANSACTION_LINES,
)


def seed_holder_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load cards, accounts and clients, and return loaded and rejected row counts per table.

    The rules rely on these three tables to link a transaction to a person. A row is rejected
    entirely if any string value exceeds 128 characters.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    return holders.seed_holders(warehouse, *Dataset(spark, data_dir).master_data)


def holder_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client with their accounts, cards and card activity, including inactive ones.

    Shows dormant cards, as well as clients and accounts that no rule covers because they have no
    card.
    """
    dataset = Dataset(spark, data_dir)
    return holders.build_client_portfolios(dataset.transactions, *dataset.master_data)


def stage_transaction_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage and archive transaction files, and return the staging table.

    The captured files are first replayed into a landing folder. Fields are kept as strings so that
    no source data is lost to a failed cast.
    """
    landing = create_landing(spark)
    warehouse = open_warehouse(spark, warehouse_dir)
    drop_text_files(landing, Dataset(spark, data_dir).lines)
    staging.stage_files(landing, warehouse, [TRANSACTIONS_PREFIX])
    return warehouse.read(staging.STAGED_TRANSACTIONS)


def _stage_workbooks(
    data: Dataset, warehouse: Warehouse, feed: WorkbookFeed
) -> DataFrame:
    landing = create_landing(data.spark)
    drop_workbooks(landing, data.workbooks)
    staging.stage_files(landing, warehouse, [feed.prefix])
    return warehouse.read(feed.staging)


def stage_blacklist_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage and archive passport blacklist workbooks, and return the staging table.

    The captured files are first replayed into a landing folder. Each row keeps its source file and
    row number for lineage.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    return _stage_workbooks(Dataset(spark, data_dir), warehouse, BLACKLIST_FEED)


def stage_terminal_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage and archive terminal snapshot workbooks, and return the staging table.

    The captured files are first replayed into a landing folder. The snapshot date comes only from
    the file name, so files without a valid date in their name are rejected.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    return _stage_workbooks(Dataset(spark, data_dir), warehouse, TERMINAL_FEED)


def load_transaction_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically load each transaction file that has no invalid lines, and return the fact table.

    A partial load would leave gaps in cardholders' transaction sequences and cause false positives.
    An invalid file stays in staging until it is corrected.
    """
    lines = as_whole_files(Dataset(spark, data_dir).lines)
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.commit(
        *staging.stage_lines(
            warehouse, lines, staging.find_new_chunks(warehouse, lines)
        )
    )
    facts.load_staged_batches(warehouse)
    return warehouse.read(TRANSACTION_FACTS)


def load_transactions_lenient(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid lines, quarantine invalid ones, and return every line with its load status.

    Use this when freshness matters more than file completeness. Invalid lines are quarantined
    unmodified. Files that the strict loader left in staging are also processed.
    """
    lines = as_whole_files(Dataset(spark, data_dir).lines)
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.commit(*facts.load_or_quarantine(warehouse, lines))
    loaded = warehouse.read(TRANSACTION_FACTS).withColumn("verdict", lit(LOADED))
    quarantined = warehouse.read(facts.QUARANTINED_LINES)
    all_lines = loaded.unionByName(quarantined, allowMissingColumns=True)
    return all_lines.select(*LINE_ORIGIN_COLUMNS, "verdict", *OPERATION_COLUMNS)


def _load_all_deliveries(data: Dataset, warehouse: Warehouse) -> None:
    deliveries.load_deliveries(
        warehouse, with_file_arrival(data.lines), TRANSACTION_LINES.name
    )
    deliveries.load_deliveries(
        warehouse, data.read(REDELIVERED_LINES), REDELIVERED_LINES.name
    )


def load_corrected_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the first valid delivery of each file name, parsed by its header, and return the facts.

    Landing files and redeliveries are loaded in separate runs. An invalid file stays in
    ``held_back_lines`` until corrected, and ``delivery_log`` records each delivery's outcome.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    _load_all_deliveries(Dataset(spark, data_dir), warehouse)
    return warehouse.read(deliveries.DELIVERED_FACTS)


def reused_file_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record how each file that reuses an already loaded name differs from the loaded version.

    Each file name is loaded only once, so new or corrected transactions could otherwise be missed.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    _load_all_deliveries(dataset, warehouse)
    deliveries.audit_reused_names(
        warehouse, dataset.read(REDELIVERED_LINES), REDELIVERED_LINES.name
    )
    return warehouse.read(deliveries.REUSED_NAMES)


def compact_fact_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the fact table's daily partitions, and return totals and file counts per day.

    Each load adds a small file to every partition for which it has late-arriving rows. A new
    warehouse is first populated the same way. Replaced files are deleted if this run wrote them,
    and otherwise left for retention cleanup.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    table = facts.DAILY_TRANSACTIONS
    if not warehouse.exists(table):
        warehouse.commit(
            append(table, Dataset(spark, data_dir).transactions, col("load_dt"))
        )
    counts_before = materialize(
        count_files_per_day(warehouse, table).toDF("day", "files_before")
    )
    compact(warehouse, table)
    warehouse.remove_own_leftovers()
    by_day = warehouse.read(table).groupBy(
        to_calendar_date("transaction_date").alias("event_date")
    )
    result = by_day.agg(
        count("*").alias("operations"),
        count_distinct("load_dt").cast("int").alias("loads"),
        count_distinct("transaction_id").alias("distinct_ids"),
        total("amount").alias("total_amount"),
    )
    for file_counts in (
        counts_before,
        count_files_per_day(warehouse, table).toDF("day", "files_after"),
    ):
        result = result.join(file_counts, expr("event_date <=> day"), "left").drop(
            "day"
        )
    return result


def dedup_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate transactions by ID, keeping the latest delivery, and write the result.

    Duplicates inflate a rule's event count. IDs with conflicting deliveries are flagged for
    follow-up with the payment processor.
    """
    deduplicated = facts.deduplicate_transactions(Dataset(spark, data_dir).transactions)
    return open_warehouse(spark, warehouse_dir).store(
        facts.DEDUPLICATED_TRANSACTIONS, deduplicated
    )


def merge_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert transactions from the landing files into the fact table by ID.

    A correction replaces the existing row instead of adding a duplicate. Only daily partitions
    containing a replaced row are rewritten.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.exists(facts.CURRENT_TRANSACTIONS):
        facts.init_current_transactions(warehouse, dataset.transactions)
    return facts.merge_lines(warehouse, dataset.lines)


def load_passport_blacklist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the blacklist, deduplicated to the earliest entry per passport.

    The daily lists repeat entries, and those duplicates would otherwise multiply the cardholder's
    events.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.commit(
        blacklist.plan_blacklist_merge(warehouse, Dataset(spark, data_dir).blacklist)
    )
    return warehouse.read(BLOCKED_PASSPORTS)


def merge_passport_blacklist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new passport blacklist workbooks into the stored blacklist.

    A later list never removes or postpones a block. Backdated entries are flagged because they
    turn past transactions into fraud events.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.exists(BLOCKED_PASSPORTS):
        history = dataset.blacklist.dropna(subset="passport")
        warehouse.commit(blacklist.plan_blacklist_merge(warehouse, history))
    return blacklist.merge_blacklist_workbooks(warehouse, dataset.workbooks)


def load_terminal_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the terminal dimension with its address history.

    A row is end-dated on the last day before a different address appears. For versions without gaps
    or overlaps, see :func:`terminal_versions`.
    """
    history = terminals.build_address_history(Dataset(spark, data_dir).snapshots)
    return open_warehouse(spark, warehouse_dir).store(TERMINAL_HISTORY, history)


def terminal_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write gapless SCD Type 2 versions of each terminal's type, city, address and presence.

    From a terminal's first snapshot onward, exactly one version is valid on any day, so reporting
    tools can join by date.
    """
    snapshots = Dataset(spark, data_dir).snapshots
    versions = build_versions(snapshots, snapshot_days(snapshots))
    return open_warehouse(spark, warehouse_dir).store(TERMINAL_VERSIONS, versions)


def terminal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminal additions, removals, moves and type changes between consecutive snapshots.

    Consumers get a small daily change feed instead of another full snapshot.
    """
    return build_change_feed(Dataset(spark, data_dir).snapshots)


def merge_current_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each terminal's latest known state from the new workbooks.

    Maintains a small lookup table. Out-of-order snapshots cannot overwrite newer state.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.exists(terminals.CURRENT_TERMINALS):
        latest = terminals.get_current_terminals(dataset.snapshots)
        warehouse.commit(overwrite(terminals.CURRENT_TERMINALS, latest))
    return terminals.merge_terminal_workbooks(warehouse, dataset.workbooks)
