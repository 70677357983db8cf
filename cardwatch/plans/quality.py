"""Data quality jobs for landing files and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.loading.facts import load_staged_batches
from cardwatch.loading.staging import problem_files, stage_files
from cardwatch.plans.dataset import Dataset, create_landing, open_warehouse
from cardwatch.quality import addresses, audits, clients, files
from cardwatch.sources.replay import drop_files
from cardwatch.tables import CARDS


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files with their feed, date and days missed since the sender's previous file.

    A missing file raises no error anywhere else in the pipeline.
    """
    data = Dataset(spark, data_dir)
    arrival_cols = ["file_name", "arrived_at"]
    return files.build_delivery_manifest(
        data.lines.select(arrival_cols).union(data.workbooks.select(arrival_cols))
    )


def problem_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load in an empty warehouse and return the files that senders must correct.

    No persistent data is modified, so a delivery can be validated before the nightly run.
    """
    data = Dataset(spark, data_dir)
    landing = create_landing(spark)
    warehouse = open_warehouse(spark)
    drop_files(landing, data.lines, data.workbooks)
    stage_files(landing, warehouse)
    load_staged_batches(warehouse)
    return problem_files(warehouse)


def file_load_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert control totals for each transaction file into the load log.

    The totals can be reconciled with the sender's and give early warning of duplicate transactions.
    """
    data = Dataset(spark, data_dir)
    totals = files.compute_control_totals(data.lines, data.transactions)
    return files.upsert_load_log(open_warehouse(spark, warehouse_dir), totals)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transaction files that duplicate an earlier file under a different name.

    Loads are tracked by file name, so a renamed copy would load its transactions twice. The
    comparison ignores line order.
    """
    return files.find_duplicate_files(Dataset(spark, data_dir).lines)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations and duplicate keys in the warehouse.

    A transaction with an orphaned foreign key bypasses the fraud rules, and one with a duplicate ID
    is counted twice.
    """
    data = Dataset(spark, data_dir)
    return audits.find_key_violations(
        data.transactions, *data.master_data, data.snapshots
    )


def recoverable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched card and terminal keys that match after normalizing case and separators.

    Gives the sender a list of corrections, each with the number of transactions it would make
    available to the fraud rules.
    """
    data = Dataset(spark, data_dir)
    return audits.find_misspelled_keys(
        data.transactions, data.read(CARDS), data.snapshots
    )


def unlisted_terminal_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that processed transactions while absent from the bank's terminal snapshot.

    Either the snapshot is stale, or a decommissioned or third-party device is taking payments.
    """
    data = Dataset(spark, data_dir)
    return audits.find_unlisted_terminal_usage(data.transactions, data.snapshots)


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and top value frequency per load and column.

    A feed that starts sending blanks or a constant passes validation, but shows up in this profile.
    """
    return audits.profile_columns(Dataset(spark, data_dir).transactions)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of transactions for each event date.

    Shows how long daily counts take to stabilize and how long streams should wait for late data.
    """
    return audits.compute_arrival_lags(Dataset(spark, data_dir).transactions)


def normalize_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize client records and flag blacklisted passports that exact matching misses.

    The passport rule does not detect a blacklisted passport written with different spacing.
    """
    data = Dataset(spark, data_dir)
    return clients.normalize_client_records(data.clients, data.blacklist)


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of client records that are likely duplicates.

    Records match if they share a birth date and their names are within an edit distance of two.
    The fraud rules treat each record as a separate person.
    """
    return clients.find_likely_duplicates(Dataset(spark, data_dir).clients)


def blacklist_prefilter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a probabilistic filter of the blacklist and screen all clients against the stored copy.

    The filter uses a few bytes per passport and can be shared. It has no false negatives and a low
    false positive rate.
    """
    data = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    clients.store_blacklist_filter(warehouse, data.blacklist)
    return clients.screen_clients(warehouse, data.clients)


def terminal_true_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each terminal address change as a relocation or a spelling variation.

    Addresses are entered manually, so exact comparison treats every new spelling as a relocation.
    Each change includes the reason for its classification.
    """
    return addresses.detect_address_changes(Dataset(spark, data_dir).snapshots)


def terminal_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a terminal history with one version per physical location, ignoring spelling variations.

    Use this history to determine how long a terminal has been at its location.
    """
    return addresses.build_location_history(Dataset(spark, data_dir).snapshots)
