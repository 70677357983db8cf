"""Tests for the state that streaming jobs persist between batches and after failures."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cardwatch.loading.facts import UNIDENTIFIED_TRANSACTIONS
from cardwatch.loading.terminal_versions import build_versions, snapshot_days
from cardwatch.plans import streams
from cardwatch.plans.dataset import Dataset
from cardwatch.session import create_small_df
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.warehouse import Warehouse
from cardwatch.streaming import activity, ingest, sequences, validity
from cardwatch.tables import (
    CARD_TRANSACTIONS,
    PASSPORT_BLACKLIST,
    TERMINAL_SNAPSHOTS,
    TERMINAL_VERSIONS,
)
from tests.support import tiny_bank
from tests.support.frames import (
    at,
    march_date,
    collect_row_counts,
    collect_sorted_values,
)
from tests.support.sql import JOB_SQL, assert_matches_sql, query
from tests.support.tiny_bank import make_operation, make_rejected_operation


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"), CARD_TRANSACTIONS)


@pytest.fixture
def feed(spark, inbox):
    """Return a function that writes operations to the inbox and runs a job until it catches up."""

    def deliver_and_process(job, *operations) -> None:
        inbox.deliver(tiny_bank.transactions(spark, *operations))
        job.catch_up(inbox.stream())

    return deliver_and_process


def test_stream_dedup_keeps_one_row_per_id_from_earliest_load(spark, odd_dir):
    first_load_rows = query(
        odd_dir,
        """FROM card_transactions WHERE transaction_id IS NOT NULL
           QUALIFY load_dt = min(load_dt) OVER (PARTITION BY transaction_id)""",
    )
    row_counts = collect_row_counts(streams.stream_dedup(spark, odd_dir, deliveries=2))
    assert set(row_counts) <= set(first_load_rows)
    assert sorted(row[0] for row in row_counts.elements()) == sorted(
        {row[0] for row in first_load_rows}
    )


@pytest.mark.parametrize("commits_first", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, warehouse, feed, monkeypatch, commits_first
):
    feed(ingest.TransactionDeduplicator(warehouse), make_operation("1", "01 10:00"))
    commit = warehouse.commit

    def failing_commit(*changes, progress):
        if commits_first:
            commit(*changes, progress=progress)
        raise ConnectionError

    monkeypatch.setattr(warehouse, "commit", failing_commit)
    with pytest.raises(StreamingQueryException):
        feed(
            ingest.TransactionDeduplicator(warehouse),
            *[make_operation(n, "02 10:00") for n in "12"],
        )

    reopened_warehouse = Warehouse(spark, warehouse.folder.uri)
    feed(
        ingest.TransactionDeduplicator(reopened_warehouse),
        *[make_operation(n, "03 10:00") for n in "123"],
    )
    row_counts = collect_row_counts(
        reopened_warehouse.read(ingest.FIRST_DELIVERIES), "transaction_id", "load_dt"
    )
    assert row_counts == Counter(
        [("1", march_date(1)), ("2", march_date(2)), ("3", march_date(3))]
    )


def test_running_job_processes_batches_as_they_arrive(spark, warehouse, inbox):
    streaming_query = ingest.MissingIdQuarantine(warehouse).start(inbox.stream())
    try:
        for count in (1, 2):
            rows = make_operation(None, "01 10:00"), make_operation("1", "01 10:00")
            inbox.deliver(tiny_bank.transactions(spark, *rows))
            streaming_query.processAllAvailable()
            assert warehouse.read(UNIDENTIFIED_TRANSACTIONS).count() == count
    finally:
        streaming_query.stop()


def test_alert_is_finalized_only_when_no_on_time_row_can_change_it(
    spark, warehouse, feed
):
    job = sequences.TravelAlerts(
        warehouse, tiny_bank.holders(spark), tiny_bank.cities(spark)
    )

    def collect_ids(df):
        return collect_sorted_values(df, "transaction_id")

    feed(
        job,
        make_operation("start", "01 10:00"),
        make_operation("end", "01 10:30", terminal="away"),
    )
    assert collect_ids(job.provisional_alerts()) == ["end"]
    feed(job, make_operation("between", "01 10:10", terminal="away", loaded=4))
    assert collect_ids(warehouse.read(job.alerts)) == []
    feed(
        job,
        make_operation("too late", "01 10:20", loaded=5),
        make_operation("evening", "04 23:59", loaded=5),
        make_operation("night", "05 00:01", terminal="away"),
    )
    assert collect_ids(warehouse.read(job.alerts)) == ["between"]
    assert collect_ids(warehouse.read(job.late_rows)) == ["too late"]
    assert collect_ids(job.waiting()) == ["evening", "night"]
    for _ in range(2):
        job.finish()
        assert collect_ids(warehouse.read(job.alerts)) == ["between", "night"]


def test_backlog_runs_one_batch_per_delivery_without_rewriting_buffered_rows(
    spark, warehouse, inbox, tmp_path
):
    for day in range(1, 7):
        inbox.deliver(
            tiny_bank.transactions(spark, make_operation(str(day), f"0{day} 10:00"))
        )
    job = sequences.ProbingAlerts(warehouse, tiny_bank.holders(spark))
    job.catch_up(inbox)
    assert job.notes()["batch"] == 5
    assert warehouse.days(job.recent_rows) == [march_date(day) for day in range(2, 7)]
    recent_rows_path = warehouse.folder.child(job.recent_rows.name)
    assert spark.read.parquet(recent_rows_path, recursiveFileLookup=True).count() == 6


def test_batch_is_read_from_source_once(spark, warehouse, inbox):
    inbox.deliver(
        tiny_bank.transactions(
            spark, *(make_operation("1", f"{d} 10:00") for d in (11, 19))
        )
    )
    job = sequences.ProbingAlerts(warehouse, tiny_bank.holders(spark))
    streaming_query = job.start(inbox.stream(), availableNow=True)
    streaming_query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in streaming_query.recentProgress) == 2
    )


@pytest.mark.parametrize("deliveries", [1, 99])
@pytest.mark.parametrize(
    "name", ["stream_diff_town", "stream_amount_selection", "stream_blacklist_matches"]
)
def test_single_batch_and_daily_batches_produce_same_result(
    spark, tmp_path, name, deliveries
):
    rejects = [("02 23:55", 90, 2), ("02 23:58", 80, 5), ("03 00:01", 70, 6)]
    data_dir = tiny_bank.write(
        tmp_path / "bank",
        *(
            make_rejected_operation(time, amount, card="blocked", loaded=day)
            for time, amount, day in rejects
        ),
        make_operation("success", "03 00:05", "blocked", "away", loaded=5),
        make_operation("too late", "03 00:03", "blocked", loaded=9),
    )
    assert query(data_dir, JOB_SQL[name])
    assert_matches_sql(
        getattr(streams, name)(spark, data_dir, deliveries), data_dir, JOB_SQL[name]
    )


def test_new_blacklist_entry_reads_only_its_passport_bucket(
    spark, warehouse, monkeypatch
):
    job = validity.BlacklistMatches(warehouse, tiny_bank.holders(spark))
    operations = [
        make_operation(card, "05 10:00", card)
        for card in ("plain", "expired", "blocked")
    ]
    blacklist_df = create_small_df(
        spark, [("P-plain", march_date(1), march_date(6))], PASSPORT_BLACKLIST.ddl
    )
    feeds_df = validity.union_feeds(
        tiny_bank.transactions(spark, *operations), blacklist_df
    )
    job.apply_batch(feeds_df.where("NOT is_entry"), 0)
    read_parts = warehouse.read_parts
    scanned_parts = {}

    def spy_read_parts(table, parts):
        scanned_parts[table.name] = parts
        return read_parts(table, parts)

    monkeypatch.setattr(warehouse, "read_parts", spy_read_parts)
    job.apply_batch(feeds_df.where("is_entry"), 1)
    assert (
        len(scanned_parts[job.operations.name]),
        len(warehouse.parts(job.operations)),
    ) == (1, 3)
    assert collect_sorted_values(
        warehouse.read(validity.BLACKLIST_ALERTS), "transaction_id"
    ) == ["plain"]


def test_blacklist_batches_exclude_unused_columns(spark, warehouse, inbox, tmp_path):
    blacklist_inbox = Inbox(spark, str(tmp_path / "lists"), PASSPORT_BLACKLIST)
    job = validity.BlacklistMatches(warehouse, tiny_bank.holders(spark))
    batch_columns = set()
    job.apply_batch = lambda batch_df, batch_id: batch_columns.update(batch_df.columns)
    inbox.deliver(tiny_bank.transactions(spark, make_operation("1", "05 10:00")))
    job.catch_up(validity.union_feeds(inbox.stream(), blacklist_inbox.stream()))
    pruned_columns = CARD_TRANSACTIONS.columns.keys() - batch_columns
    assert pruned_columns == {"amount", "oper_type", "oper_result", "terminal"}


def test_late_row_merges_two_open_sessions(warehouse, feed):
    job = activity.CardSessions(warehouse)
    feed(job, make_operation("1", "01 10:00"), make_operation("2", "01 10:40"))
    assert job.sessions().count() == 2
    feed(
        job,
        make_rejected_operation("01 10:20", 5, loaded=4),
        make_operation("3", "05 10:00"),
    )
    closed_sessions = collect_row_counts(warehouse.read(activity.CLOSED_SESSIONS))
    assert closed_sessions == {("plain", at("01 10:00"), at("01 10:40"), 3, 1, 20): 1}
    assert collect_sorted_values(
        warehouse.read(activity.OPEN_SESSIONS), "started_at"
    ) == [at("05 10:00")]


def test_burst_is_reported_immediately_and_future_timestamp_drops_no_rows(
    warehouse, feed
):
    job = activity.RejectBursts(warehouse, min_rejects=2)
    feed(
        job,
        *[make_rejected_operation("01 10:00", 5)] * 2,
        make_operation("wrong clock", "31 10:00", loaded=1),
    )
    assert job.bursts().count() == 4
    feed(job, make_operation("idle day", "02 10:00"))
    feed(job, *[make_operation("dilutes", "01 10:05", loaded=4)] * 2)
    assert collect_row_counts(job.bursts()) == {("home", at("01 09:45"), 2, 2, 10): 1}


def test_backdated_blacklist_entry_alerts_only_on_newly_covered_days(
    spark, warehouse, inbox, tmp_path
):
    blacklist_inbox = Inbox(spark, str(tmp_path / "lists"), PASSPORT_BLACKLIST)
    job = validity.BlacklistMatches(warehouse, tiny_bank.holders(spark))
    operations = [make_operation(f"day {day}", f"0{day} 00:00") for day in (2, 3, 6)]
    inbox.deliver(tiny_bank.transactions(spark, *operations))
    for entry_day, load_day in [(5, 6), (2, 9)]:
        entries = [("P-plain", march_date(entry_day), march_date(load_day))] * 2
        blacklist_inbox.deliver(create_small_df(spark, entries, PASSPORT_BLACKLIST.ddl))
        job.catch_up(validity.union_feeds(inbox.stream(), blacklist_inbox.stream()))
    alerts_df = warehouse.read(validity.BLACKLIST_ALERTS)
    assert collect_row_counts(
        alerts_df, "transaction_id", "alert_dt", "retroactive"
    ) == Counter([("day 6", march_date(6), False), ("day 3", march_date(9), True)])


def test_terminal_versions_match_full_rebuild_after_each_out_of_order_batch(
    spark, odd_dir, warehouse, tmp_path
):
    snapshots_df = Dataset(spark, odd_dir).snapshots
    snapshot_inbox = Inbox(spark, str(tmp_path / "lists"), TERMINAL_SNAPSHOTS)
    assigned_batch = pmod(F.hash("effective_from"), lit(3))
    for batch_id in range(3):
        snapshot_inbox.deliver(snapshots_df.where(assigned_batch == batch_id))
        ingest.TerminalVersions(warehouse).catch_up(snapshot_inbox.stream())
        delivered_df = snapshots_df.where(assigned_batch <= batch_id)
        rebuilt_df = build_versions(delivered_df, snapshot_days(delivered_df))
        assert collect_row_counts(
            warehouse.read(TERMINAL_VERSIONS)
        ) == collect_row_counts(rebuilt_df)
