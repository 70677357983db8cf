"""Backtests that replay historical data through the streaming jobs in ``deliveries`` batches.

After each delivery, the job processes all available data and stops. The next run resumes from its
checkpoint. Results are independent of the number of deliveries.
"""

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from cardwatch import tables
from cardwatch.loading.lines import TRANSACTIONS_PREFIX
from cardwatch.operators.sizes import task_count
from cardwatch.plans.dataset import Dataset, create_landing, open_warehouse
from cardwatch.session import run_concurrently
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.replay import (
    drop_text_files,
    split_into_deliveries,
    with_file_arrival,
)
from cardwatch.sources.scratch import materialize, new_scratch_path
from cardwatch.streaming import activity, ingest, sequences, validity
from cardwatch.streaming.job import StreamJob


def _create_inbox(spark: SparkSession, table: tables.Table) -> Inbox:
    return Inbox(spark, new_scratch_path(spark, "inbox"), table)


def _replay_transactions(data: Dataset, deliveries: int, *jobs: StreamJob) -> None:
    inbox = _create_inbox(data.spark, tables.CARD_TRANSACTIONS)
    num_tasks = task_count(data.transactions)

    def catch_up(job: StreamJob) -> None:
        job.catch_up(inbox if job.rereads_batches else inbox.stream(), num_tasks)

    for _ in inbox.deliver_in_turn(
        split_into_deliveries(data.transactions, "load_dt", deliveries)
    ):
        run_concurrently(data.spark, [partial(catch_up, job) for job in jobs])


def stream_load_transactions(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Load each landing file's valid lines exactly once and return the fact table.

    Transactions become available within one trigger instead of overnight. Invalid lines are
    quarantined.
    """
    landing = create_landing(spark)
    job = ingest.FileLoader(open_warehouse(spark))
    lines = with_file_arrival(Dataset(spark, data_dir).lines)
    for delivery in split_into_deliveries(lines, "arrived_at", deliveries):
        drop_text_files(landing, delivery)
        job.catch_up(landing.raw_lines(TRANSACTIONS_PREFIX, streaming=True))
    return job.warehouse.read(tables.TRANSACTION_FACTS)


def stream_dedup(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Deduplicate the transaction stream, keeping the first delivery of each transaction.

    Duplicates never reach downstream consumers, no matter how late they arrive.
    """
    warehouse = open_warehouse(spark)
    jobs = ingest.TransactionDeduplicator(warehouse), ingest.MissingIdQuarantine(
        warehouse
    )
    _replay_transactions(Dataset(spark, data_dir), deliveries, *jobs)
    return warehouse.read(ingest.FIRST_DELIVERIES)


def stream_terminal_versions(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Maintain the terminal version history from snapshots that arrive out of order.

    A late snapshot corrects the affected versions without rereading earlier snapshots.
    """
    job = ingest.TerminalVersions(open_warehouse(spark))
    inbox = _create_inbox(spark, tables.TERMINAL_SNAPSHOTS)
    batches = split_into_deliveries(
        Dataset(spark, data_dir).snapshots, "effective_from", deliveries
    )
    # Swap the last two deliveries to simulate out-of-order arrival.
    for _ in inbox.deliver_in_turn([*batches[:-2], *reversed(batches[-2:])]):
        job.catch_up(inbox.stream())
    return job.warehouse.read(tables.TERMINAL_VERSIONS)


def stream_validity_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Raise passport and account alerts as transactions arrive and return the daily counts.

    Both rules are stateless, so each alert is final immediately.
    """
    data = Dataset(spark, data_dir)
    job = validity.ValidityAlerts(
        open_warehouse(spark), materialize(data.screened_holders)
    )
    _replay_transactions(data, deliveries, job)
    return job.warehouse.read(validity.VALIDITY_COUNTS)


def stream_blacklist_matches(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Match the transaction stream against the blacklist stream, regardless of arrival order.

    A blacklist entry often arrives weeks after its effective date and must then raise retroactive
    alerts for the transactions in between.
    """
    data = Dataset(spark, data_dir)
    job = validity.BlacklistMatches(open_warehouse(spark), materialize(data.holders))
    transactions = _create_inbox(spark, tables.CARD_TRANSACTIONS)
    blacklist = _create_inbox(spark, tables.PASSPORT_BLACKLIST)
    for _ in zip_longest(
        transactions.deliver_in_turn(
            split_into_deliveries(data.transactions, "load_dt", deliveries)
        ),
        blacklist.deliver_in_turn(
            split_into_deliveries(data.blacklist, "load_dt", deliveries)
        ),
    ):
        job.catch_up(validity.union_feeds(transactions.stream(), blacklist.stream()))
    return job.warehouse.read(validity.BLACKLIST_ALERTS)


def _run_alert_job(
    data: Dataset, deliveries: int, job: sequences.SequenceAlerts
) -> DataFrame:
    _replay_transactions(data, deliveries, job)
    job.finish()
    return job.warehouse.read(job.alerts)


def stream_diff_town(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Apply the impossible-travel rule to a stream whose rows arrive up to three days late.

    An alert is final once no row within the allowed lateness can fall between its two transactions.
    """
    data = Dataset(spark, data_dir)
    holders = materialize(data.holders)
    cities = materialize(data.cities)
    job = sequences.TravelAlerts(open_warehouse(spark), holders, cities)
    return _run_alert_job(data, deliveries, job)


def stream_amount_selection(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Apply the amount-probing rule to a stream whose rows arrive up to three days late.

    An alert is final once no row within the allowed lateness can invalidate its pattern.
    """
    data = Dataset(spark, data_dir)
    job = sequences.ProbingAlerts(open_warehouse(spark), materialize(data.holders))
    return _run_alert_job(data, deliveries, job)


def stream_reject_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Find 20-minute sliding windows in which most of a terminal's transactions are rejected.

    Detects bulk testing of stolen card numbers at one terminal, which per-person rules miss.
    """
    job = activity.RejectBursts(open_warehouse(spark))
    _replay_transactions(Dataset(spark, data_dir), deliveries, job)
    return job.bursts()


def stream_card_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Sessionize the transaction stream by card.

    A gap of more than 20 minutes ends a session. A late-arriving row can merge two sessions.
    """
    job = activity.CardSessions(open_warehouse(spark))
    _replay_transactions(Dataset(spark, data_dir), deliveries, job)
    return job.sessions()
