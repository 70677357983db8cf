"""Tests for how many times each job scans its tables. All data is synthetic."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from cardwatch import tables
from cardwatch.daily import run_daily
from cardwatch.loading.facts import deduplicate_transactions
from cardwatch.operators.groups import MAX_GROUP_ROWS
from cardwatch.plans import reporting
from cardwatch.plans.dataset import REPORT_DT, Dataset
from cardwatch.reports import store
from cardwatch.sources.warehouse import Warehouse
from tests.support import tiny_bank
from tests.support.frames import collect_row_counts
from tests.support.sql import JOB_SQL, assert_matches_sql
from tests.support.tiny_bank import make_operation

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
# A hot card with many rows on one day, duplicates, a correction, and rows that each lack one key.
OPERATIONS = [
    *(
        make_operation(f"hot {n}", f"05 10:{n:02}", terminal=("home", "away")[n % 2])
        for n in range(30)
    ),
    *[make_operation("doubled", "06 10:00", "blocked")] * 2,
    make_operation("corrected", "07 10:00", "lapsed"),
    make_operation("corrected", "25 10:00", "lapsed"),
    *[make_operation(None, "26 10:00", "blocked")] * 2,
    make_operation("no time", None, "blocked"),
    make_operation("no card", "08 10:00", None),
    make_operation("no terminal", "08 10:00", "expired", None),
    make_operation("no passport", "08 10:00", "paperless"),
]


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory) -> str:
    return tiny_bank.write(tmp_path_factory.mktemp("reads") / "bank", *OPERATIONS)


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function giving the number of rows read from a table so far, across all tasks."""
    counters = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def with_row_counter(read):
        def wrapper(instance, table, *args):
            counter = counters[table.name]
            count_row = udf(
                lambda: counter.add(1) or True, "boolean"
            ).asNondeterministic()
            return read(instance, table, *args).where(count_row())

        return wrapper

    monkeypatch.setattr(Dataset, "read", with_row_counter(Dataset.read))
    monkeypatch.setattr(Warehouse, "read_parts", with_row_counter(Warehouse.read_parts))
    return lambda table: counters[table.name].value


@pytest.mark.parametrize(("max_group_rows", "scans"), [("1000", 2), ("12", 3)])
def test_daily_run_detects_hot_terminals_cards_and_persons_in_one_scan(
    spark, bank_dir, landing, warehouse, configure, rows_read, max_group_rows, scans
):
    """The rules need a second scan, and a person with too many rows for one task needs a third."""
    configure({BROADCAST_THRESHOLD_KEY: "-1", MAX_GROUP_ROWS: max_group_rows})
    Dataset(spark, bank_dir).hand_history_to(warehouse)
    assert_matches_sql(
        run_daily(landing, warehouse, REPORT_DT), bank_dir, JOB_SQL["daily_run"]
    )
    assert rows_read(tables.TRANSACTION_FACTS) == scans * len(OPERATIONS)


def test_rules_handle_empty_sample(spark, empty_dir, as_if_huge):
    assert Dataset(spark, empty_dir).flagged.isEmpty()


def test_publish_report_table_reuses_holders_and_cities_across_runs(
    spark, bank_dir, as_if_huge, rows_read
):
    report_df = reporting.publish_report_table(spark, bank_dir)
    assert_matches_sql(report_df, bank_dir, JOB_SQL["publish_report_table"])
    assert rows_read(tables.CARDS) == len(tiny_bank.CARDS)
    assert rows_read(tables.TERMINAL_SNAPSHOTS) == len(tiny_bank.CITIES)


def test_aborted_run_writes_all_events_without_reevaluating_rules(
    spark, bank_dir, monkeypatch
):
    events_in = Dataset.events_in
    draft_report = store.draft_report
    rule_evaluations = []
    drafts = []

    def spy_events_in(*args, **kwargs):
        rule_evaluations.append(args)
        return events_in(*args, **kwargs)

    def spy_draft_report(warehouse, events):
        draft = draft_report(warehouse, events)
        draft_df = spark.read.parquet(warehouse.folder.child(draft))
        drafts.append(collect_row_counts(draft_df, *tables.FRAUD_REPORT.columns))
        return draft

    monkeypatch.setattr(Dataset, "events_in", spy_events_in)
    monkeypatch.setattr(store, "draft_report", spy_draft_report)
    reporting.publish_report_table(spark, bank_dir)
    _, _, rerun, aborted_run = drafts
    next_day = REPORT_DT + timedelta(days=1)
    assert rerun and aborted_run == {
        (*row[:-1], next_day): count for row, count in rerun.items()
    }
    assert len(rule_evaluations) == 3


def test_transaction_subset_can_reuse_full_dataset_sample(spark, bank_dir, as_if_huge):
    data = Dataset(spark, bank_dir)
    subset_df = data.transactions.where("NOT card_num <=> 'plain'")
    events = collect_row_counts(data.events_in(subset_df, REPORT_DT))
    assert (
        events
        and collect_row_counts(data.events_in(subset_df, REPORT_DT, data.key_sampler))
        == events
    )


@pytest.mark.parametrize(("copies", "scans"), [(0, 5), (20, 7)])
def test_deduplication_samples_ids_once(
    spark, tmp_path, configure, rows_read, copies, scans
):
    """The count and comparison steps each need an extra scan for the rows of a hot ID."""
    configure({MAX_GROUP_ROWS: "12"})
    hot_id_rows = [make_operation("busy", "09 10:00")] * copies
    data_dir = tiny_bank.write(tmp_path / "bank", *OPERATIONS, *hot_id_rows)
    deduplicated_df = deduplicate_transactions(Dataset(spark, data_dir).transactions)
    assert_matches_sql(deduplicated_df, data_dir, JOB_SQL["dedup_transactions"])
    assert rows_read(tables.CARD_TRANSACTIONS) == scans * (len(OPERATIONS) + copies)
