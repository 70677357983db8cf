"""Storage for the fraud report and its daily summary.

The report is a plain Parquet table at a fixed path, readable by any tool. Its files hold all
six columns and are partitioned by report time and event date::

    <warehouse>/fraud_report/run=20240404T060000/event_date=2024-03-01/part-*.parquet
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from cardwatch.functions.clock import to_calendar_date, timestamp_ntz_literal
from cardwatch.loading.facts import deduplicate_transactions
from cardwatch.operators.sizes import repartition_for_write
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS
from cardwatch.session import create_small_df
from cardwatch.sources.published import PublishedFolder
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Warehouse, overwrite
from cardwatch.tables import FRAUD_REPORT, FRAUD_SUMMARY

# Marker file that distinguishes a full-history run from a backfill.
_WHOLE_HISTORY = "_WHOLE_HISTORY"


def report_folder(warehouse: Warehouse) -> PublishedFolder:
    """Return the report folder, which holds only the published rows of each run."""
    return PublishedFolder(warehouse.folder, FRAUD_REPORT.name)


def _run_name(report_dt: datetime) -> str:
    return "run=" + report_dt.isoformat().replace("-", "").replace(":", "")


def _read_entries(warehouse: Warehouse, entries: Sequence[str]) -> DataFrame:
    if not entries:
        return create_small_df(warehouse.spark, [], FRAUD_REPORT.ddl)
    paths = [
        warehouse.folder.child(f"{FRAUD_REPORT.name}/{entry}") for entry in entries
    ]
    return warehouse.spark.read.schema(FRAUD_REPORT.ddl).parquet(
        *paths, recursiveFileLookup=True
    )


def list_report_times(warehouse: Warehouse) -> list[datetime]:
    """List the report times of stored runs and backfills, oldest first, including empty ones."""
    runs = (
        name for name in report_folder(warehouse).names() if name.startswith("run=")
    )
    return sorted(datetime.fromisoformat(name.removeprefix("run=")) for name in runs)


def draft_report(warehouse: Warehouse, events: DataFrame) -> str:
    """Write events to a staging folder hidden from readers and return its path in the warehouse."""
    df = events.select(*FRAUD_REPORT.columns)
    if dict(df.dtypes) != FRAUD_REPORT.columns:
        raise TypeError(
            f"the report takes ({FRAUD_REPORT.ddl}), not {df.schema.simpleString()}"
        )
    partitioned = repartition_for_write(
        df.withColumn("event_date", to_calendar_date("event_dt")), "event_date"
    )
    return report_folder(warehouse).draft(
        partitioned.write.partitionBy("event_date").parquet
    )


def store_report(
    warehouse: Warehouse,
    events: DataFrame,
    report_dt: datetime,
    after_writing: Callable[[], None] | None = None,
) -> None:
    """Add a run's events to the report, replacing only an earlier run with the same ``report_dt``.

    ``after_writing`` is called before anything is published, and may abort the run by raising.
    """
    staging_path = draft_report(warehouse, events)
    warehouse.folder.publish_text(f"{staging_path}/{_WHOLE_HISTORY}", "")
    if after_writing:
        after_writing()
    report_folder(warehouse).publish({_run_name(report_dt): staging_path})


def read_all_reports(warehouse: Warehouse) -> DataFrame:
    """Read the events of all stored runs."""
    return _read_entries(
        warehouse, [_run_name(run) for run in list_report_times(warehouse)]
    )


def read_report(warehouse: Warehouse, report_dt: datetime) -> DataFrame:
    """Read the events for ``report_dt`` without opening the files of other runs."""
    if report_dt not in list_report_times(warehouse):
        raise LookupError(f"{warehouse.folder.uri} holds no report of {report_dt}")
    return _read_entries(warehouse, [_run_name(report_dt)])


def read_current_report(warehouse: Warehouse) -> DataFrame:
    """Read the latest full-history run with any later backfills applied."""
    folder = report_folder(warehouse)
    latest_partitions = {}
    for run in map(_run_name, reversed(list_report_times(warehouse))):
        entries = folder.names(run)
        latest_partitions = {
            day: f"{run}/{day}" for day in entries if day.startswith("event_date=")
        } | latest_partitions
        if _WHOLE_HISTORY in entries:
            return _read_entries(warehouse, sorted(latest_partitions.values()))
    raise LookupError(f"{warehouse.folder.uri} holds no report")


def count_per_day(events: DataFrame) -> DataFrame:
    """Count events per day, rule and report time."""
    return events.groupBy(
        to_calendar_date("event_dt").alias("event_date"),
        col("event_type").alias("type_fraud"),
        "report_dt",
    ).agg(count("*").cast("int").alias("count_fraud_operation"))


def _replace_counts(
    warehouse: Warehouse, replace_where: Column, report_dt: datetime
) -> None:
    is_outdated = replace_where | (col("report_dt") == timestamp_ntz_literal(report_dt))
    counts = count_per_day(read_report(warehouse, report_dt))
    unchanged_counts = warehouse.read(FRAUD_SUMMARY).where(~is_outdated)
    warehouse.commit(overwrite(FRAUD_SUMMARY, counts.unionByName(unchanged_counts)))


def store_summary(warehouse: Warehouse, report_dt: datetime) -> None:
    """Idempotently write the counts of one stored run to the summary."""
    _replace_counts(warehouse, lit(False), report_dt)


def read_summary(warehouse: Warehouse, report_dt: datetime) -> DataFrame:
    """Read the summary counts of one run, ordered by day and rule."""
    counts = warehouse.read(FRAUD_SUMMARY).where(
        col("report_dt") == timestamp_ntz_literal(report_dt)
    )
    return counts.orderBy("event_date", "type_fraud")


def _deduplicate_period(
    transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the latest version of each transaction if it falls within ``[start, end)``.

    A correction can move a transaction into or out of the period, so all versions of a
    duplicated id are compared. Other rows are read in full only if they fall within the period.
    """
    timestamp = col("transaction_date")
    in_period = (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )
    return materialize(
        deduplicate_transactions(transactions)
        .select(transactions.columns)
        .where(in_period)
    )


def backfill(
    warehouse: Warehouse,
    transactions: DataFrame,
    find_events: Callable[[DataFrame, datetime], DataFrame],
    first_day: date,
    last_day: date,
    report_dt: datetime,
    lookback: timedelta = DEFAULT_THRESHOLDS.horizon,
) -> None:
    """Recompute a date range from deduplicated transactions, replacing its events in every run.

    The new rows are stored under their own ``report_dt``, and the summary is updated if it exists.
    ``find_events`` turns transactions into report rows and must need at most ``lookback`` of
    history. It receives only the date range and the lookback window before it.
    """
    if last_day < first_day:
        raise ValueError(f"the range {first_day} to {last_day} is empty")
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    start = datetime.combine(first_day, time.min)
    deduplicated = _deduplicate_period(
        transactions, start - lookback, start + timedelta(days=len(days))
    )
    events = find_events(deduplicated, report_dt).where(
        col("event_dt") >= timestamp_ntz_literal(start)
    )
    staging_path = draft_report(warehouse, events)

    runs = list_report_times(warehouse)
    run_name = _run_name(report_dt)
    entries = {
        f"{_run_name(run)}/event_date={day}": None for run in runs for day in days
    }
    if report_dt in runs:
        staged_partitions = (
            name
            for name in warehouse.folder.names(staging_path)
            if name.startswith("event_date=")
        )
        entries |= {
            f"{run_name}/{day}": f"{staging_path}/{day}" for day in staged_partitions
        }
    else:
        entries[run_name] = staging_path
    report_folder(warehouse).publish(entries)
    if warehouse.exists(FRAUD_SUMMARY):
        _replace_counts(
            warehouse, col("event_date").between(first_day, last_day), report_dt
        )
