"""Jobs that write and maintain the fraud report, including the end-to-end nightly run."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cardwatch import tables
from cardwatch.daily import run_daily
from cardwatch.functions.clock import to_calendar_date, timestamp_ntz_literal
from cardwatch.loading.facts import deduplicate_transactions
from cardwatch.plans.dataset import REPORT_DT, Dataset, create_landing, open_warehouse
from cardwatch.reports import export, incremental, store
from cardwatch.session import run_concurrently
from cardwatch.sources.replay import drop_files, with_file_arrival
from cardwatch.sources.scratch import materialize, new_scratch_path
from cardwatch.sources.warehouse import Warehouse


def _build_report_warehouse(
    data: Dataset, warehouse_dir: str | None, report_dt: datetime
) -> Warehouse:
    warehouse = open_warehouse(data.spark, warehouse_dir)
    store.store_report(
        warehouse, data.events_in(data.transactions, report_dt), report_dt
    )
    return warehouse


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report_dt: datetime = REPORT_DT,
) -> DataFrame:
    """Apply all four fraud rules to the full history and store the events under ``report_dt``.

    A transaction appears once for each rule it triggers. Reports from earlier runs are unchanged.
    """
    warehouse = _build_report_warehouse(
        Dataset(spark, data_dir), warehouse_dir, report_dt
    )
    return store.read_report(warehouse, report_dt)


def fraud_daily_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report_dt: datetime = REPORT_DT,
) -> DataFrame:
    """Store the report and its event counts per day and rule, and return the counts.

    The counts are aggregated from the stored report, so they also verify its contents.
    """
    warehouse = _build_report_warehouse(
        Dataset(spark, data_dir), warehouse_dir, report_dt
    )
    store.store_summary(warehouse, report_dt)
    return store.read_summary(warehouse, report_dt)


def backfill_report_range(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 7),
    redone_at: datetime = datetime(2024, 4, 5, 6),
) -> DataFrame:
    """Backfill a date range of the report from deduplicated facts and return the full report.

    Repairs a period affected by duplicates or corrections without recomputing or rewriting other
    dates.
    """
    data = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    if not store.list_report_times(warehouse):
        store.store_report(
            warehouse, data.events_in(data.transactions, REPORT_DT), REPORT_DT
        )
    store.backfill(
        warehouse, data.transactions, data.events_in, first_day, last_day, redone_at
    )
    return store.read_all_reports(warehouse)


def export_fraud_report(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    report_dt: datetime = REPORT_DT,
) -> DataFrame:
    """Export the report as daily text files and return the rows read back from them.

    Intended for tools that cannot read Parquet. Nulls, empty strings, delimiters and line breaks
    are all preserved in the round trip.
    """
    data = Dataset(spark, data_dir)
    export_path = export_dir or new_scratch_path(spark, "exports")
    export.export_report(data.events_in(data.transactions, report_dt), export_path)
    return export.read_export(spark, export_path)


def incremental_fraud_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_days: Sequence[date] = (date(2024, 3, 20), date(2024, 3, 26)),
) -> DataFrame:
    """Update fraud events as of each run date, then over all data, and return the change log.

    Investigators see each event once, plus a retraction if late data invalidates it. Only the
    affected dates for each person are recomputed. An existing warehouse skips the ``run_days`` it
    has already processed, so each subsequent call adds one run over all data.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    for as_of_date in [*run_days[incremental.last_run_number(warehouse) :], None]:
        data = Dataset(spark, data_dir, as_of_date)
        incremental.update_events(
            warehouse, data.transactions, data.screened_holders, data.cities
        )
    return warehouse.read(incremental.EVENT_CHANGES)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report_dt: datetime = REPORT_DT,
) -> DataFrame:
    """Run the nightly pipeline on the stored history and landing files, and return its summary.

    Replays the captured files into a landing directory, stages them, loads the facts, blacklist and
    terminal history, and builds the report.
    """
    data = Dataset(spark, data_dir)
    landing = create_landing(spark)
    warehouse = open_warehouse(spark, warehouse_dir)
    restore_files = partial(drop_files, landing, data.lines, data.workbooks)
    run_concurrently(spark, [restore_files, partial(data.hand_history_to, warehouse)])
    return run_daily(landing, warehouse, report_dt)


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a run."""


def _simulate_failure() -> None:
    raise _SimulatedFailure


def _fail_after_load(step: str) -> None:
    if step == "load":
        _simulate_failure()


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    first_dt: datetime = datetime(2024, 4, 1, 6),
    second_dt: datetime = REPORT_DT,
) -> DataFrame:
    """Simulate failure recovery across two nightly runs and return the full summary table.

    The second run fails between loading facts and writing the report, is restarted, and is then
    rerun. Each run reopens the warehouse, so it relies only on persisted state.
    """
    data = Dataset(spark, data_dir)
    landing = create_landing(spark)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    data.hand_history_to(Warehouse(spark, warehouse_dir))
    lines = with_file_arrival(data.lines)
    in_first_run = col("arrived_at") < timestamp_ntz_literal(first_dt)

    drop_files(landing, lines.where(in_first_run), data.workbooks.where(in_first_run))
    run_daily(landing, Warehouse(spark, warehouse_dir), first_dt)

    drop_files(landing, lines.where(~in_first_run), data.workbooks.where(~in_first_run))
    with suppress(_SimulatedFailure):
        run_daily(
            landing,
            Warehouse(spark, warehouse_dir),
            second_dt,
            after_step=_fail_after_load,
        )
    run_daily(landing, Warehouse(spark, warehouse_dir), second_dt)
    run_daily(landing, Warehouse(spark, warehouse_dir), second_dt)
    return Warehouse(spark, warehouse_dir).read(tables.FRAUD_SUMMARY)


def _read_as_external_table(spark: SparkSession, path: str, stage: int) -> DataFrame:
    """Snapshot the event counts visible to a reader that has only the table's path and schema."""
    events = spark.read.schema(tables.FRAUD_REPORT.ddl).parquet(path)
    counts = events.groupBy(
        "report_dt", to_calendar_date("event_dt").alias("event_date"), "event_type"
    ).agg(
        count("*").alias("event_count"),
        count_distinct("passport").alias("passport_count"),
    )
    return materialize(counts.select(lit(stage).alias("stage"), "*"))


def publish_report_table(
    spark: SparkSession,
    data_dir: str,
    first_dt: datetime = datetime(2024, 3, 21, 6),
    second_dt: datetime = REPORT_DT,
) -> DataFrame:
    """Simulate the report table's lifecycle and return externally visible counts after each stage.

    The stages are a run over the loads before ``first_dt``, a full run, a rerun on deduplicated
    facts, a run that fails after writing, and cleanup of orphaned files.
    """
    data = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark)
    folder = store.report_folder(warehouse)
    failed_run_dt = second_dt + timedelta(days=1)
    initial_facts = data.transactions.where(col("load_dt") < first_dt.date())
    deduplicated_facts = materialize(
        deduplicate_transactions(data.transactions).select(data.transactions.columns)
    )

    detect_events = partial(data.events_in, key_sampler=data.key_sampler)
    # The rerun and the failed run use the same facts, so evaluate the rules once for both.
    rerun_events = materialize(detect_events(deduplicated_facts, second_dt))
    failed_run_events = rerun_events.withColumn(
        "report_dt", timestamp_ntz_literal(failed_run_dt)
    )

    write_report = partial(store.store_report, warehouse)
    stages = [
        partial(write_report, detect_events(initial_facts, first_dt), first_dt),
        partial(write_report, detect_events(data.transactions, second_dt), second_dt),
        partial(write_report, rerun_events, second_dt),
        partial(
            write_report,
            failed_run_events,
            failed_run_dt,
            after_writing=_simulate_failure,
        ),
        folder.remove_own_leftovers,
    ]
    stage_counts = []
    for stage_number, stage in enumerate(stages, 1):
        with suppress(_SimulatedFailure):
            stage()
        stage_counts.append(_read_as_external_table(spark, folder.uri, stage_number))
    return reduce(DataFrame.union, stage_counts)
