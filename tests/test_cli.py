"""End-to-end CLI tests covering the first two nightly runs. All input files are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from cardwatch import cli
from cardwatch.loading.holders import HOLDER_TABLES
from cardwatch.plans.catalog import JOBS
from cardwatch.reports.export import read_export
from tests.support import tiny_bank
from tests.support.frames import at, march_date, collect_row_counts
from tests.support.odd_bank import HEADER
from tests.support.workbooks import TERMINAL_HEADER, build_workbook


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and a temporary warehouse."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", str(tmp_path / "warehouse")]
    )


@pytest.fixture
def master_dir(tmp_path):
    table_rows = tiny_bank.CARDS, tiny_bank.ACCOUNTS, tiny_bank.CLIENTS
    for table, rows in zip(HOLDER_TABLES, table_rows, strict=True):
        records = [[str(row.get(name, "")) for name in table.columns] for row in rows]
        text = "\n".join(map(",".join, [table.columns, *records]))
        (tmp_path / f"{table.name}.csv").write_text(text, encoding="utf-8")
    return tmp_path


def test_two_nightly_runs_end_to_end(
    spark, command, master_dir, landing_dir, tmp_path, capsys
):
    def run_nightly_batch(day: int, time: str, terminal: str) -> None:
        line = f"{day};2024-03-0{day} {time};9,99;plain;PAYMENT;SUCCESS;{terminal}"
        (landing_dir / f"transactions_0{day}032024.txt").write_text(
            f"{HEADER}\n{line}\n"
        )
        terminal_rows = [
            TERMINAL_HEADER,
            ("home", "POS", "Бор", "x"),
            ("away", "ATM", "Гай", f"y {day}"),
        ]
        (landing_dir / f"terminals_0{day}032024.xlsx").write_bytes(
            build_workbook(terminal_rows)
        )
        command(
            "run",
            "--landing",
            landing_dir,
            "--report-time",
            f"2024-03-0{day + 1} 06:00",
        )

    command("seed", "--master-data", master_dir)
    run_nightly_batch(1, "23:50:00", "home")
    blacklist_workbook = build_workbook(
        [("date", "passport"), ("2024-02-29", "P-plain")]
    )
    (landing_dir / "passport_blacklist_02032024.xlsx").write_bytes(blacklist_workbook)
    run_nightly_batch(2, "00:10:00", "away")
    assert "diff_town" in capsys.readouterr().out

    command("sql", "SELECT * FROM fraud_summary", "--output", tmp_path / "summary")
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "summary"))) == Counter(
        [
            (march_date(1), "invalid_or_blacklist_passport", at("03 06:00"), 1),
            (march_date(2), "invalid_or_blacklist_passport", at("03 06:00"), 1),
            (march_date(2), "diff_town", at("03 06:00"), 1),
        ]
    )
    command(
        "sql", "SELECT terminal_address FROM terminal_history WHERE deleted_flg = 1"
    )
    assert "y 1" in capsys.readouterr().out
    command("export", "--to", tmp_path / "exports")
    assert read_export(spark, str(tmp_path / "exports")).count() == 3
    command("compact")
    command("unused")
    assert "/staged_transactions/" in capsys.readouterr().out
    command("sql", "SELECT count(*) * 111 FROM fraud_report")
    assert "333" in capsys.readouterr().out


def test_run_and_export_fail_on_unseeded_warehouse(command, landing_dir, tmp_path):
    with pytest.raises(LookupError, match="seeded"):
        command("run", "--landing", landing_dir)
    with pytest.raises(LookupError, match="no report"):
        command("export", "--to", tmp_path / "exports")


def test_seed_rejects_master_data_with_swapped_columns(command, master_dir):
    (master_dir / "cards.csv").write_text(
        "account,card_num,create_dt,update_dt\na,c,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        command("seed", "--master-data", master_dir)


def test_job_writes_tables_to_specified_warehouse(command, odd_dir, capsys):
    command("job", "load_passport_blacklist", "--data", odd_dir)
    job_output = capsys.readouterr().out
    command("sql", "SELECT * FROM blocked_passports")
    assert "passport_num" in job_output
    assert capsys.readouterr().out == job_output
    with pytest.raises(SystemExit):
        command("job", "holder_chain", "--data", odd_dir)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in job_docs] == []
