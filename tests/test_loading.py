"""Tests for loading landing files into the fact tables. Malformed lines are synthetic."""

import gzip
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardwatch.loading import deliveries, facts
from cardwatch.loading.lines import TRANSACTIONS_PREFIX
from cardwatch.loading.staging import (
    OVERLONG_LINES,
    STAGED_TRANSACTIONS,
    problem_files,
    stage_files,
)
from cardwatch.loading.terminals import build_address_history
from cardwatch.loading.workbooks import STAGED_BLACKLIST
from cardwatch.plans.catalog import JOBS
from cardwatch.reports.store import read_all_reports
from cardwatch.session import create_small_df
from cardwatch.sources.landing import Landing, number_lines
from cardwatch.sources.replay import drop_text_files, drop_workbooks
from cardwatch.sources.warehouse import Warehouse
from cardwatch.streaming.ingest import FileLoader
from cardwatch.tables import TERMINAL_SNAPSHOTS, TRANSACTION_FACTS, TRANSACTION_LINES
from tests.support import tiny_bank
from tests.support.frames import (
    at,
    march_date,
    collect_row_counts,
    collect_sorted_values,
)
from tests.support.odd_bank import HEADER
from tests.support.sql import JOB_SQL, assert_matches_sql
from tests.support.tiny_bank import make_operation
from tests.support.workbooks import build_workbook

LINE_COLUMNS = ("file_name", "line_no", "line_text")


def line(transaction_id, amount="1,50") -> str:
    return f"{transaction_id};2024-03-02 10:00:00;{amount};plain;PAYMENT;SUCCESS;home"


def write_transaction_file(folder, name: str, *lines: str) -> None:
    (folder / name).write_text("\n".join([HEADER, *lines]))


def make_lines_df(spark, files: dict[str, list[str]]):
    rows = [
        (name, *row)
        for name, texts in files.items()
        for row in enumerate([HEADER, *texts], 1)
    ]
    return create_small_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


def list_file_names(folder) -> list[str]:
    return sorted(path.name for path in folder.iterdir() if path.is_file())


def load(landing, warehouse) -> list[str]:
    stage_files(landing, warehouse)
    facts.load_staged_batches(warehouse)
    return collect_sorted_values(warehouse.read(TRANSACTION_FACTS), "transaction_id")


def test_line_numbers_are_preserved_across_input_splits(
    landing, landing_dir, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    texts = ["" if n % 7 == 0 else f"строка {n}" for n in range(1, 301)]
    contents = {
        "transactions_lf.txt": "\n".join(texts).encode(),
        "transactions_crlf.txt": "".join(f"{text}\r\n" for text in texts).encode(
            "utf-8-sig"
        ),
        "transactions_packed.txt.gz": gzip.compress("\n".join(texts).encode()),
    }
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
    expected = Counter(
        (name, *numbered) for name in contents for numbered in enumerate(texts, 1)
    )
    assert (
        collect_row_counts(
            number_lines(landing.raw_lines(TRANSACTIONS_PREFIX)), *LINE_COLUMNS
        )
        == expected
    )


def test_replayed_file_round_trips_through_part_files(spark, landing, landing_dir):
    rows = [
        ("transactions_a.txt", n, f"\ufeff{n}\r")
        for n in [2, 3, 4, 5, 6, 19, 20, 10**12]
    ]
    sparse_df = create_small_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    drop_text_files(landing, sparse_df, piece_lines=4)
    assert len(list_file_names(landing_dir / "transactions_a.txt")) == 4
    lines = number_lines(landing.raw_lines(TRANSACTIONS_PREFIX))
    assert collect_row_counts(
        lines.where(col("line_text") != ""), *LINE_COLUMNS
    ) == Counter(rows)


def test_replay_prevents_path_traversal(spark, landing, tmp_path):
    files = create_small_df(
        spark, [("../outside", b"x")], "file_name string, file_bytes binary"
    )
    drop_workbooks(landing, files)
    assert [path.parent.name for path in tmp_path.rglob("*outside*")] == ["landing"]


def test_loads_replayed_files_with_special_names(
    spark, landing, landing_dir, warehouse
):
    suffixes = [".txt._COPYING_", "_10:30.txt", ".gz", "/a%2F.encoded", " +50%"]
    names = [f"transactions{suffix}" for suffix in suffixes]
    drop_text_files(landing, make_lines_df(spark, dict.fromkeys(names, [line(1)])))
    load(landing, warehouse)
    assert collect_sorted_values(
        warehouse.read(TRANSACTION_FACTS), "file_name"
    ) == sorted(names)
    assert list_file_names(landing_dir) == problem_files(warehouse).collect() == []


def test_problem_files_are_reported_without_blocking_valid_files(
    landing, landing_dir, warehouse
):
    write_transaction_file(landing_dir, "transactions_good.txt", line(1))
    write_transaction_file(landing_dir, "transactions_upload.txt._COPYING_", line(2))
    write_transaction_file(landing_dir, "transactions_10:30.txt", line(3))
    write_transaction_file(landing_dir, "transactions_plain.gz", line(4))
    (landing_dir / "terminals_10:30_01032024.xlsx").write_bytes(b"x")
    (landing_dir / "transactions_cr.txt").write_text(f"{HEADER}\r{line(5)}\r")
    (landing_dir / "transactions_swapped.txt").write_text(f"{HEADER[::-1]}\n{line(6)}")
    (landing_dir / "transactions_zero.txt").touch()
    (landing_dir / "transactions_folder").mkdir()
    write_transaction_file(landing_dir / "transactions_folder", "no piece", line(7))
    assert load(landing, warehouse) == ["1", "6"]
    assert dict(problem_files(warehouse).collect()) == {
        "transactions_10:30.txt": "colon_in_name",
        "terminals_10:30_01032024.xlsx": "colon_in_name",
        "transactions_plain.gz": "broken_compression",
        "transactions_cr.txt": "cr_line_ends",
        "transactions_swapped.txt": "unexpected_header",
        "transactions_folder": "no_line_read",
    }
    assert list_file_names(landing_dir) == ["transactions_upload.txt._COPYING_"]
    assert list_file_names(landing_dir / "transactions_folder") == ["no piece"]

    (landing_dir / "transactions_upload.txt._COPYING_").rename(
        landing_dir / "transactions_up.txt"
    )
    (landing_dir / "transactions_plain.gz").write_bytes(
        gzip.compress(f"{HEADER}\n4".encode())
    )
    assert load(landing, warehouse) == ["1", "2", "4", "6"]
    assert "transactions_plain.gz" not in dict(problem_files(warehouse).collect())


def test_stream_defers_potentially_unreadable_files_to_batch_load(
    landing, landing_dir, warehouse
):
    write_transaction_file(landing_dir, "transactions_good.txt", line(1))
    write_transaction_file(landing_dir, "transactions_10:30.txt", line(2))
    write_transaction_file(landing_dir, "transactions_plain.gz", line(3))
    write_transaction_file(landing_dir, "transactions_loud.GZ", line(4))
    compressed = gzip.compress(f"{HEADER}\n{line(5)}".encode())
    (landing_dir / "transactions_packed.gz").write_bytes(compressed)
    FileLoader(warehouse).catch_up(
        landing.raw_lines(TRANSACTIONS_PREFIX, streaming=True)
    )
    assert collect_row_counts(
        warehouse.read(TRANSACTION_FACTS), "transaction_id"
    ) == Counter([("1",)])
    assert load(landing, warehouse) == ["1", "5"]
    assert dict(problem_files(warehouse).collect()) == {
        "transactions_10:30.txt": "colon_in_name",
        "transactions_plain.gz": "broken_compression",
        "transactions_loud.GZ": "broken_compression",
    }


@pytest.mark.parametrize("as_stream", [True, False])
def test_loads_all_lines_when_part_files_arrive_incrementally(
    landing, landing_dir, warehouse, as_stream
):
    folder = landing_dir / "transactions_a.txt"
    texts = [HEADER, *map(line, range(2, 120_001))]
    folder.mkdir()
    for start in (1, 100_001):
        (folder / f"part-from-line-{start}").write_text(
            "\n".join(texts[start - 1 :][:100_000])
        )
        if as_stream:
            FileLoader(warehouse).catch_up(
                landing.raw_lines(TRANSACTIONS_PREFIX, streaming=True)
            )
        else:
            stage_files(landing, warehouse)
            facts.load_staged_batches(warehouse)
            folder.mkdir()
    loaded = warehouse.read(TRANSACTION_FACTS)
    assert (
        loaded.count()
        == loaded.where("transaction_id = line_no").distinct().count()
        == 119_999
    )


def test_lenient_load_recovers_rows_rejected_by_strict_load(spark, odd_dir, tmp_path):
    JOBS["load_transaction_facts"](spark, odd_dir, str(tmp_path))
    assert not problem_files(Warehouse(spark, str(tmp_path))).isEmpty()
    lenient_df = JOBS["load_transactions_lenient"](spark, odd_dir, str(tmp_path))
    assert_matches_sql(lenient_df, odd_dir, JOB_SQL["load_transactions_lenient"])
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        problem_files(warehouse).isEmpty()
        and warehouse.read(STAGED_TRANSACTIONS).isEmpty()
    )


def test_logs_every_delivery_and_loads_only_first_valid_one(spark, warehouse):
    def reverse_and_add_field(text: str) -> str:
        return ";".join(["extra", *reversed(text.split(";"))])

    versions = [
        [HEADER.replace("amount", "Amount"), line(1)],
        [HEADER, line(1), line(2, "much")],
        [HEADER],
        list(map(reverse_and_add_field, [HEADER, line(1), line(2)])),
        [HEADER, line(2, "1.5"), line(1)],
        [HEADER, line(1), line(1), line(2, "4")],
        [HEADER, line(1) + ";surplus"],
    ]
    held_back = []
    for delivery_count in (1, 2, 3, 7):
        rows = [
            ("transactions_a", line_no, text, at(f"0{day} 00:00"))
            for day, texts in enumerate(versions[:delivery_count], 1)
            for line_no, text in enumerate(texts, 1)
        ]
        lines = create_small_df(spark, rows, TRANSACTION_LINES.ddl)
        deliveries.load_deliveries(warehouse, lines, "upload")
        held_back.append(
            collect_sorted_values(
                warehouse.read(deliveries.HELD_BACK_LINES), "delivery_no"
            )
        )
    assert held_back == [[1, 1], [2, 2, 2], [], []]
    log = (
        warehouse.read(deliveries.DELIVERY_LOG)
        .orderBy("delivery_no")
        .select("outcome", "fault")
    )
    assert log.collect() == [
        ("failed", "bad_header"),
        ("failed", "bad_amount in line 3"),
        ("empty", None),
        ("loaded", None),
        *[("already_loaded", None)] * 2,
        ("already_loaded", "too_many_fields in line 2"),
    ]
    loaded = warehouse.read(deliveries.DELIVERED_FACTS)
    assert collect_row_counts(loaded, "delivery_no", "terminal") == {(4, "home"): 2}
    deliveries.audit_reused_names(warehouse, lines, "upload")
    findings = warehouse.read(deliveries.REUSED_NAMES).orderBy("delivery_no").collect()
    assert [row[3:] for row in findings] == [
        (4, 2, "repeat", 0, 0, 0),
        (4, 3, "changed", 2, 1, 4),
        (4, 1, "faulty", None, None, None),
    ]


def test_each_file_is_loaded_once_and_archived(landing, landing_dir, warehouse):
    write_transaction_file(landing_dir, "transactions_a.txt", line(1), line(1))
    write_transaction_file(landing_dir, "Transactions_b.txt", line(2))
    assert load(landing, warehouse) == ["1", "1"]
    assert warehouse.read(STAGED_TRANSACTIONS).isEmpty()

    write_transaction_file(landing_dir, "transactions_a.txt", line(1), line(9))
    write_transaction_file(landing_dir, "transactions_c.txt", line(3))
    assert load(landing, warehouse) == ["1", "1", "3"]
    assert problem_files(warehouse).collect() == [
        ("transactions_a.txt", "name_used_before")
    ]
    assert list_file_names(landing_dir) == ["Transactions_b.txt"]
    assert list_file_names(landing_dir / "_archive") == [
        "transactions_a.txt.2.backup",
        "transactions_a.txt.backup",
        "transactions_c.txt.backup",
    ]


def test_retry_after_archive_failure_loads_no_duplicates(
    landing, landing_dir, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    write_transaction_file(landing_dir, "transactions_a.txt", line(1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Landing, "archive", raise_connection_error)
        stage_files(landing, warehouse)
    restarted = Warehouse(warehouse.spark, warehouse.folder.uri)
    assert load(landing, restarted) == ["1"]
    assert list_file_names(landing_dir) == problem_files(restarted).collect() == []


def test_malformed_file_stays_in_staging_until_redelivered(
    landing, landing_dir, warehouse
):
    write_transaction_file(landing_dir, "transactions_a.txt", line(1))
    write_transaction_file(
        landing_dir, "transactions_b.txt", line(2), line(3, amount="much")
    )
    write_transaction_file(
        landing_dir, "transactions_c.txt", line(4) + ";surplus", line(5)
    )
    assert load(landing, warehouse) == ["1"]
    assert collect_sorted_values(
        warehouse.read(STAGED_TRANSACTIONS), "transaction_id"
    ) == ["2", "3", "5"]
    assert collect_sorted_values(warehouse.read(OVERLONG_LINES), "line_text") == [
        line(4) + ";surplus"
    ]
    assert dict(problem_files(warehouse).collect()) == {
        "transactions_b.txt": "bad_amount in line 3",
        "transactions_c.txt": "too_many_fields in line 2",
    }

    write_transaction_file(landing_dir, "transactions_c.txt", line(4), line(5))
    assert load(landing, warehouse) == ["1", "4", "5"]
    assert collect_sorted_values(problem_files(warehouse), "file_name") == [
        "transactions_b.txt"
    ]


def test_rejected_workbook_stays_in_landing_until_replaced(
    landing, landing_dir, warehouse
):
    file = landing_dir / "passport_blacklist_a.xlsx"
    file.write_bytes(b"")
    stage_files(landing, warehouse)
    assert (
        collect_sorted_values(problem_files(warehouse), "file_name")
        == list_file_names(landing_dir)
        == [file.name]
    )

    file.write_bytes(build_workbook([("date", "passport"), ("2024-03-01", "P")]))
    stage_files(landing, warehouse)
    assert collect_row_counts(warehouse.read(STAGED_BLACKLIST)) == Counter(
        [(file.name, 2, "P", march_date(1))]
    )
    assert (
        collect_sorted_values(problem_files(warehouse), "file_name")
        == list_file_names(landing_dir)
        == []
    )


def test_stream_and_batch_never_load_the_same_file(landing, landing_dir, warehouse):
    write_transaction_file(landing_dir, "transactions_a.txt", line(1))
    load(landing, warehouse)
    write_transaction_file(landing_dir, "transactions_a.txt", line(1))
    write_transaction_file(
        landing_dir, "transactions_b.txt", line(2), line(3, amount="much")
    )
    FileLoader(warehouse).catch_up(
        landing.raw_lines(TRANSACTIONS_PREFIX, streaming=True)
    )
    assert load(landing, warehouse) == ["1", "2"]
    quarantined = ("transactions_b.txt", 3, "bad_amount", line(3, amount="much"))
    assert collect_row_counts(warehouse.read(facts.QUARANTINED_LINES)) == {
        quarantined: 1
    }
    assert list_file_names(landing_dir) == problem_files(warehouse).collect() == []


def test_missing_landing_folder_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        stage_files(Landing(spark, str(tmp_path / "mistyped")), warehouse)


def test_merge_rewrites_only_date_partitions_with_replaced_rows(spark, warehouse):
    existing = (
        make_operation("1", "01 10:00"),
        make_operation("2", "05 10:00"),
        make_operation(None, "05 10:00"),
    )
    facts.init_current_transactions(warehouse, tiny_bank.transactions(spark, *existing))
    parts_before = set(warehouse.parts(facts.CURRENT_TRANSACTIONS))
    texts = [HEADER, line(1, "7"), line(1), line(""), line(3, "much")]
    lines = [
        ("transactions_a", line_no, text, at("06 00:00"))
        for line_no, text in enumerate(texts, 1)
    ]
    merged = facts.merge_lines(
        warehouse, create_small_df(spark, lines, TRANSACTION_LINES.ddl)
    )
    assert collect_row_counts(
        merged, "transaction_date", "amount", "merge_action"
    ) == Counter(
        [
            (at("02 10:00"), Decimal("1.50"), "updated"),
            (at("05 10:00"), Decimal(10), "kept"),
        ]
    )
    unchanged_parts = parts_before.intersection(
        warehouse.parts(facts.CURRENT_TRANSACTIONS)
    )
    assert [part.section for part in unchanged_parts] == [march_date(5).toordinal()]
    assert collect_sorted_values(warehouse.read(facts.UNMERGED_LINES), "verdict") == [
        "bad_amount",
        "no_id",
    ]
    assert warehouse.read(facts.UNIDENTIFIED_TRANSACTIONS).count() == 1


def test_history_closes_row_on_its_snapshot_date_before_address_change(spark):
    addresses = {"moves": "xxy", "stays": "zzz", "returns": "pqp", "found": [None, "r"]}
    addresses["lost"] = ["s", None]
    snapshots = [
        (terminal, "POS", f"city of day {day}", address, march_date(day))
        for terminal, history in addresses.items()
        for day, address in enumerate(history, 1)
    ]
    history = build_address_history(
        create_small_df(spark, snapshots, TERMINAL_SNAPSHOTS.ddl)
    )

    def make_version(terminal, address, day, closed=False):
        end = march_date(day) if closed else date(5999, 12, 31)
        return (
            terminal,
            "POS",
            f"city of day {day}",
            address,
            march_date(day),
            end,
            int(closed),
        )

    assert collect_row_counts(history) == Counter(
        [
            make_version("moves", "x", 1),
            make_version("moves", "x", 2, closed=True),
            make_version("moves", "y", 3),
            make_version("stays", "z", 1),
            make_version("returns", "p", 1, closed=True),
            make_version("returns", "q", 2, closed=True),
            make_version("returns", "p", 3),
            make_version("found", None, 1, closed=True),
            make_version("found", "r", 2),
            make_version("lost", "s", 1),
            make_version("lost", None, 2),
        ]
    )


@pytest.mark.parametrize(
    "name",
    [
        "seed_holder_tables",
        "stage_terminal_workbooks",
        "load_transaction_facts",
        "load_transactions_lenient",
        "load_passport_blacklist",
        "load_terminal_history",
        "merge_transactions",
        "merge_passport_blacklist",
        "merge_current_terminals",
        "backfill_report_range",
        "incremental_fraud_report",
        "reused_file_names",
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    def run_and_collect_tables():
        JOBS[name](spark, odd_dir, warehouse_dir=str(tmp_path))
        warehouse = Warehouse(spark, str(tmp_path))
        tables = {
            table.name: collect_row_counts(warehouse.read(table))
            for table in warehouse.tables()
        }
        return tables | {
            "fraud_report": collect_row_counts(read_all_reports(warehouse))
        }

    first_run = run_and_collect_tables()
    assert any(first_run.values())
    assert run_and_collect_tables() == first_run
