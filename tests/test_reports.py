"""Tests for report storage, export, backfills and incremental updates."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from cardwatch.loading.facts import DAILY_TRANSACTIONS
from cardwatch.plans import reporting
from cardwatch.reports import export, incremental, store
from cardwatch.rules.detection import (
    to_report_events,
    flag_transactions,
    explode_rule_hits,
)
from cardwatch.session import create_small_df
from cardwatch.sources.folders import Folder
from cardwatch.sources.warehouse import Warehouse, append
from cardwatch.tables import FRAUD_REPORT, FRAUD_SUMMARY
from tests.support import tiny_bank
from tests.support.frames import at, march_date, collect_row_counts
from tests.support.tiny_bank import make_operation

FIRST_RUN = at("20 06:00")
SECOND_RUN = at("21 06:00")


def make_fraud_events_df(spark, report_dt, *event_times, fio="someone"):
    rows = [(at(time), "P", fio, None, "diff_town", report_dt) for time in event_times]
    return create_small_df(spark, rows, FRAUD_REPORT.ddl)


def read_report_parquet(warehouse):
    return warehouse.spark.read.parquet(warehouse.folder.child("fraud_report"))


def test_rerun_overwrites_only_its_own_output(spark, warehouse):
    for report_dt, event_times in [
        (FIRST_RUN, ["01 10:00"]),
        (SECOND_RUN, ["01 10:00", "02 10:00"]),
        (SECOND_RUN, ["03 10:00", "03 10:00"]),
    ]:
        store.store_report(
            warehouse, make_fraud_events_df(spark, report_dt, *event_times), report_dt
        )
        store.store_summary(warehouse, report_dt)
    assert store.list_report_times(warehouse) == [FIRST_RUN, SECOND_RUN]
    assert collect_row_counts(
        read_report_parquet(warehouse), "event_dt", "report_dt"
    ) == {
        (at("01 10:00"), FIRST_RUN): 1,
        (at("03 10:00"), SECOND_RUN): 2,
    }
    assert collect_row_counts(warehouse.read(FRAUD_SUMMARY)) == Counter(
        [
            (march_date(1), "diff_town", FIRST_RUN, 1),
            (march_date(3), "diff_town", SECOND_RUN, 2),
        ]
    )


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_next_job_completes_rerun_that_failed_during_renames(
    spark, warehouse, monkeypatch, renames_done
):
    store.store_report(
        warehouse, make_fraud_events_df(spark, FIRST_RUN, "01 10:00"), FIRST_RUN
    )
    rename = Folder.rename
    allowed_renames = [True] * renames_done

    def failing_rename(folder, old, new):
        if not old.startswith("_draft-") and not (
            allowed_renames and allowed_renames.pop()
        ):
            raise ConnectionError
        rename(folder, old, new)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", failing_rename)
        store.store_report(
            warehouse, make_fraud_events_df(spark, FIRST_RUN, "02 10:00"), FIRST_RUN
        )
    report_df = store.read_all_reports(Warehouse(spark, warehouse.folder.uri))
    assert collect_row_counts(report_df, "event_dt") == {(at("02 10:00"),): 1}


def test_stale_files_are_hidden_and_cleanup_is_limited_to_current_run(spark, tmp_path):
    def simulate_failure():
        raise ConnectionError

    previous_warehouse = Warehouse(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for writer, time in [
        (previous_warehouse, "01 10:00"),
        (warehouse, "02 10:00"),
        (warehouse, "03 10:00"),
    ]:
        store.store_report(
            writer, make_fraud_events_df(spark, FIRST_RUN, time), FIRST_RUN
        )
    with pytest.raises(ConnectionError):
        store.store_report(
            warehouse,
            make_fraud_events_df(spark, SECOND_RUN, "04 10:00"),
            SECOND_RUN,
            simulate_failure,
        )
    assert collect_row_counts(read_report_parquet(warehouse), "event_dt") == {
        (at("03 10:00"),): 1
    }
    store.report_folder(warehouse).remove_own_leftovers()
    assert sorted(file.parent.name[-2:] for file in tmp_path.rglob("*.parquet")) == [
        "01",
        "03",
    ]


def test_export_round_trips_edge_case_strings_and_timestamps(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        " a;b ",
        'say "x"\\',
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\0",
    ]
    texts += ["NULL", "#1", "\ufeffЁж", "𝔸" * 5000]
    rows = [
        (at("10 02:30:00.000001"), text, text, text, "diff_town", FIRST_RUN)
        for text in texts
    ]
    export.export_report(
        create_small_df(spark, rows * 2, FRAUD_REPORT.ddl), str(tmp_path)
    )
    expected = Counter((march_date(10), *row) for row in rows * 2)
    assert collect_row_counts(export.read_export(spark, str(tmp_path))) == expected


def test_export_overwrites_previous_export(spark, tmp_path):
    export.export_report(
        make_fraud_events_df(spark, FIRST_RUN, "01 10:00", "02 10:00"), str(tmp_path)
    )
    export.export_report(
        make_fraud_events_df(spark, SECOND_RUN, "02 11:00", fio="Ия"), str(tmp_path)
    )
    assert collect_row_counts(export.read_export(spark, str(tmp_path)), "event_dt") == {
        (at("02 11:00"),): 1
    }
    [csv_file] = tmp_path.rglob("*.csv")
    assert csv_file.parent.name == "event_date=2024-03-02"
    assert csv_file.read_text(encoding="utf-8").splitlines() == [
        "event_dt;passport;fio;phone;event_type;report_dt",
        "2024-03-02 11:00:00.000000;P;Ия;;diff_town;2024-03-21 06:00:00.000000",
    ]


def test_backfill_uses_lookback_and_can_clear_a_day(spark, warehouse):
    def find_events(df, report_dt):
        flagged_df = flag_transactions(
            df, tiny_bank.holders(spark), tiny_bank.cities(spark)
        )
        return to_report_events(
            explode_rule_hits(flagged_df), tiny_bank.master_data(spark)[2], report_dt
        )

    transactions_df = tiny_bank.transactions(
        spark,
        make_operation("eve", "04 23:50", "expired"),
        *[make_operation("doubled", "05 00:10", "expired", "away")] * 2,
        make_operation("moved out", "06 10:00", "lapsed"),
        make_operation("moved out", "09 10:00", "lapsed"),
    )
    earlier_run = at("19 06:00")
    store.store_report(
        warehouse, make_fraud_events_df(spark, earlier_run, "05 10:00"), earlier_run
    )
    store.store_report(warehouse, find_events(transactions_df, FIRST_RUN), FIRST_RUN)
    store.store_summary(warehouse, FIRST_RUN)
    store.backfill(
        warehouse,
        transactions_df,
        find_events,
        march_date(5),
        march_date(6),
        SECOND_RUN,
    )
    assert store.read_report(warehouse, earlier_run).isEmpty()
    assert store.read_report(warehouse, SECOND_RUN).count() == 2
    report_df = store.read_all_reports(warehouse)
    assert collect_row_counts(warehouse.read(FRAUD_SUMMARY)) == collect_row_counts(
        store.count_per_day(report_df)
    )
    assert collect_row_counts(
        store.read_current_report(warehouse)
    ) == collect_row_counts(report_df)
    assert collect_row_counts(
        report_df, "event_dt", "event_type", "report_dt"
    ) == Counter(
        [
            (at("04 23:50"), "invalid_or_blacklist_passport", FIRST_RUN),
            (at("05 00:10"), "invalid_or_blacklist_passport", SECOND_RUN),
            (at("05 00:10"), "diff_town", SECOND_RUN),
            (at("09 10:00"), "invalid_account", FIRST_RUN),
        ]
    )
    store.store_report(warehouse, find_events(transactions_df, FIRST_RUN), FIRST_RUN)
    assert store.read_report(warehouse, SECOND_RUN).count() == 2


def test_updates_log_inserts_and_retractions_for_late_rows_and_changed_holders(
    spark, warehouse
):
    holders_df = tiny_bank.holders(spark)
    cities_df = tiny_bank.cities(spark)
    updated_holders_df = holders_df.replace("P-plain", "P-new", "passport")
    on_time_rows = make_operation("1", "01 23:30"), make_operation(
        "3", "02 00:10", terminal="away"
    )
    late_row = make_operation("2", "01 23:50", terminal="away", loaded=9)
    for operations, current_holders_df in [
        (on_time_rows, holders_df),
        ([*on_time_rows, late_row], holders_df),
        ([*on_time_rows, late_row], holders_df),
        ([*on_time_rows, late_row], updated_holders_df),
    ]:
        transactions_df = tiny_bank.transactions(spark, *operations)
        incremental.update_events(
            warehouse, transactions_df, current_holders_df, cities_df
        )
    assert collect_row_counts(
        warehouse.read(incremental.EVENT_CHANGES).drop("event_type")
    ) == Counter(
        [
            (1, at("02 00:10"), "P-plain", 1),
            (2, at("02 00:10"), "P-plain", -1),
            (2, at("01 23:50"), "P-plain", 1),
            (4, at("01 23:50"), "P-plain", -1),
            (4, at("01 23:50"), "P-new", 1),
        ]
    )
    current_events_df = warehouse.read(incremental.CURRENT_EVENTS)
    assert collect_row_counts(current_events_df) == {
        (at("01 23:50"), "P-new", "diff_town", 1): 1
    }


def test_small_load_reads_and_rewrites_only_affected_days(spark, warehouse):
    holders_df = tiny_bank.holders(spark)
    cities_df = tiny_bank.cities(spark)
    requested_days = []

    def read_days(days):
        requested_days.extend(days)
        return warehouse.read(DAILY_TRANSACTIONS, days=days)

    def load_and_update(*operations):
        warehouse.commit(
            append(DAILY_TRANSACTIONS, tiny_bank.transactions(spark, *operations))
        )
        facts_df = warehouse.read(DAILY_TRANSACTIONS)
        incremental.update_events(warehouse, facts_df, holders_df, cities_df, read_days)
        return set(warehouse.parts(incremental.CURRENT_EVENTS))

    parts_before = load_and_update(
        *(make_operation("1", f"0{day} 10:00", "lapsed") for day in range(2, 10))
    )
    # This row has a load date that was already processed, so that load is reprocessed.
    parts_after = load_and_update(make_operation("2", "05 11:00", "lapsed", loaded=9))
    assert sorted(requested_days) == [
        march_date(4),
        march_date(5),
        march_date(8),
        march_date(9),
    ]
    assert {part.section for part in parts_before ^ parts_after} == {
        march_date(5).toordinal()
    }
    changes_df = warehouse.read(incremental.EVENT_CHANGES).where(col("run_no") == 2)
    assert collect_row_counts(changes_df, "event_dt", "count_change") == {
        (at("05 11:00"), 1): 1
    }


def test_later_load_appears_in_change_log_of_existing_warehouse(spark, tmp_path):
    operations = [
        make_operation("1", "10 10:00", "lapsed"),
        make_operation("2", "30 10:00", "lapsed"),
    ]
    for count in (1, 2):
        data_dir = tiny_bank.write(tmp_path / f"night {count}", *operations[:count])
        changes_df = reporting.incremental_fraud_report(
            spark, data_dir, str(tmp_path / "warehouse")
        )
    assert collect_row_counts(changes_df, "run_no", "event_dt") == {
        (1, at("10 10:00")): 1,
        (4, at("30 10:00")): 1,
    }
