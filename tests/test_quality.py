"""Tests for data quality checks with no reference SQL. Names and addresses are synthetic."""

from collections import Counter
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardwatch.plans import quality
from cardwatch.plans.quality_sql import FILE_LOAD_RECONCILIATION
from cardwatch.quality.addresses import detect_address_changes, build_location_history
from cardwatch.quality.clients import find_likely_duplicates
from cardwatch.quality.files import LOAD_LOG, upsert_load_log, find_duplicate_files
from cardwatch.session import create_small_df
from cardwatch.tables import CLIENTS, TERMINAL_SNAPSHOTS, TRANSACTION_LINES
from tests.support.brute_force import components, edit_distance
from tests.support.frames import (
    at,
    march_date,
    collect_row_counts,
    make_table_df,
    collect_sorted_values,
)
from tests.support.sql import query

HOME_ADDRESS = ("Ольховск", "ул. Луговая, д. 12а")


def snapshots(spark, histories: dict[str, list[tuple]]):
    """Build a snapshot DataFrame from each terminal's (day, city, address) tuples."""
    rows = [
        (terminal, "POS", city, address, march_date(day))
        for terminal, history in histories.items()
        for day, city, address in history
    ]
    return create_small_df(spark, rows, TERMINAL_SNAPSHOTS.ddl)


def test_distinguishes_relocations_from_spelling_changes(spark):
    verdicts = {
        ("Ольховск", "УЛ.  ЛУГОВАЯ Д.12А "): "respelled",
        ("Ольховск", "Луговая улица, дом 12-а"): "respelled",
        ("г. ОЛЬХОВСК", "ул. Луговая, 12 а"): "respelled",
        (
            "Ольховск",
            "ул. Луговая, д. 12а".translate(str.maketrans("уоа", "yoa")),
        ): "respelled",
        ("Ольховск", "ул. Лугавая, д. 12а"): "typo",
        ("Ольхвск", "ул. Луговая, д. 12а"): "typo",
        ("Ольховск", "ул. Луговая, д. 12"): "other_house",
        ("Ольховск", "ул. Луговая, д. 13а"): "other_house",
        ("Ольховск", "наб. Луговая, д. 12а"): "other_street",
        ("Ольховск", "ул. Полевая, д. 12а"): "other_street",
        ("Берёзовск", "ул. Луговая, д. 12а"): "other_city",
    }
    histories = {
        f"T{n}": [(1, *HOME_ADDRESS), (2, *location)]
        for n, location in enumerate(verdicts)
    }
    changes = detect_address_changes(snapshots(spark, histories)).collect()
    assert {(row.new_city, row.new_address): row.verdict for row in changes} == verdicts
    assert all(row.is_move == row.verdict.startswith("other") for row in changes)


def test_location_history_adds_versions_only_for_relocations(spark):
    city, address = HOME_ADDRESS
    new_location = (city, "пр. Речной, д. 1")
    noisy_rows = [
        (2, city, address.upper()),
        (3, None, None),
        (4, *HOME_ADDRESS),
        (4, *new_location),
        (5, city, " "),
    ]
    histories = {
        "restless": [
            (1, *HOME_ADDRESS),
            *noisy_rows,
            (6, *new_location),
            (8, *HOME_ADDRESS),
        ],
        "steady": [(2, *HOME_ADDRESS), (3, *HOME_ADDRESS)],
        None: [(1, *HOME_ADDRESS), (2, *new_location)],
    }
    open_end_date = date(5999, 12, 31)
    assert collect_row_counts(
        build_location_history(snapshots(spark, histories))
    ) == Counter(
        [
            ("restless", *HOME_ADDRESS, march_date(1), march_date(5)),
            ("restless", *new_location, march_date(6), march_date(7)),
            ("restless", *HOME_ADDRESS, march_date(8), open_end_date),
            ("steady", *HOME_ADDRESS, march_date(2), open_end_date),
        ]
    )


def brute_force_similar_pairs(data_dir: str) -> list[tuple]:
    """Compare all client pairs and return the IDs, edit distance and passports of similar ones."""
    sql = """SELECT client_id, passport_num, date_of_birth,
                    concat_ws(' ', last_name, first_name, patronymic)
             FROM bank_clients WHERE date_of_birth IS NOT NULL ORDER BY client_id"""
    clients = [
        (*fields, " ".join(filter(None, name.lower().replace("ё", "е").split(" "))))
        for *fields, name in query(data_dir, sql)
    ]
    return [
        (a[0], b[0], distance, a[1], b[1])
        for a, b in combinations([client for client in clients if client[3]], 2)
        if a[2] == b[2] and (distance := edit_distance(a[3], b[3])) <= 2
    ]


def test_similar_clients_match_brute_force(spark, any_dir):
    expected = Counter(
        (a, b, distance, passport is not None and passport == other_passport)
        for a, b, distance, passport, other_passport in brute_force_similar_pairs(
            any_dir
        )
    )
    assert expected
    assert collect_row_counts(quality.similar_clients(spark, any_dir)) == expected


def test_pairs_for_common_name_are_spread_across_partitions(spark):
    names = {f"{n:03d}": "Ольхин" if n % 9 else "Ольхина" for n in range(200)}
    clients = [
        {"client_id": n, "last_name": names[n], "date_of_birth": march_date(1)}
        for n in names
    ]
    pairs = find_likely_duplicates(make_table_df(spark, CLIENTS, clients), tile_size=20)
    rows = pairs.selectExpr("client_a", "client_b", "spark_partition_id()").collect()
    assert sorted(row[:2] for row in rows) == list(combinations(names, 2))
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 2


def test_duplicate_file_detection_compares_lines_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: lit(0))
    contents = ["aab", "abb", "baa", "bab", "ccc"]
    lines = [
        (f"transactions_{n}", line_no, text, at("01 00:00"))
        for n, content in enumerate(contents)
        for line_no, text in enumerate(content, 2)
    ]
    result = find_duplicate_files(
        create_small_df(spark, lines, TRANSACTION_LINES.ddl)
    ).orderBy("file_name")
    assert [row.original_file[-1] for row in result.collect()] == list("01014")


def test_problem_files_are_failed_batches_and_rejected_workbooks(spark, odd_dir):
    sql = f"SELECT file_name FROM ({FILE_LOAD_RECONCILIATION}) WHERE outcome = 'failed'"
    failed = [name for (name,) in query(odd_dir, sql)]
    rejected = [
        "passport_blacklist_wrong_02042024.xlsx",
        "passport_blacklist_zero_02042024.xlsx",
        "terminals_b 4+_31042024.xlsx",
        "terminals_cut_02042024.xlsx",
    ]
    problems = quality.problem_landing_files(spark, odd_dir)
    assert collect_sorted_values(problems, "file_name") == sorted(failed + rejected)


def test_load_log_upsert_keeps_latest_entry_per_file(spark, warehouse):
    for outcomes in [{"a": "loaded", "b": "failed"}, {"b": "loaded"}]:
        entries = [
            {"file_name": name, "outcome": outcome}
            for name, outcome in outcomes.items()
        ]
        log = upsert_load_log(warehouse, make_table_df(spark, LOAD_LOG, entries))
    assert collect_row_counts(log, "file_name", "outcome") == Counter(
        [("a", "loaded"), ("b", "loaded")]
    )
