"""A small synthetic bank dataset dense in edge cases: nulls, ties, duplicates and boundary values.

All names, numbers and corrupt files are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardwatch import tables
from cardwatch.tables import Table
from tests.support.workbooks import EXCEL_EPOCH, TERMINAL_HEADER, build_workbook

INPUT_TABLES = (
    tables.CARDS,
    tables.ACCOUNTS,
    tables.CLIENTS,
    tables.CARD_TRANSACTIONS,
    tables.PASSPORT_BLACKLIST,
    tables.TERMINAL_SNAPSHOTS,
    tables.CASE_VERDICTS,
    tables.TRANSACTION_LINES,
    tables.REDELIVERED_LINES,
    tables.WORKBOOK_FILES,
)
HEADER = ";".join(tables.OPERATION_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_FIRST_DAY, _STORED_DAYS = date(2024, 2, 27), 30
_PASSPORTS = [f"00{n:02d} 00000{n % 10}" for n in range(24)] + [
    "",
    "0001000001",
    " 0002 000002",
]
_PHONES = [f"+7 000 000-00-{n:02d}" for n in range(40)] + [
    "",
    "8 (000) 0000001",
    "0003 000003",
]
_CARDS = [f"0000 {n:04d}" for n in range(50)]
_TERMINALS = [f"P{n:02d}" for n in range(14)]
_CITIES = ["Бор", "бор", "Гай", "Нея", ""]
_ADDRESSES = [
    "ул. Луговая, д. 1",
    "УЛ. ЛУГОВАЯ, Д. 1",
    "пр. Речной, д. 2",
    "A & <B>",
    "",
]
_SURNAMES = [
    "Берёзов",
    "Березов",
    "БЕРЕЗОВА",
    " Ольхин  ",
    'O"Lee; Jr',
    "Two\nLines",
    "",
    "𝔸" * 70,
]
# Gaps between consecutive operations, in seconds, at and around each rule threshold.
_GAP_SECONDS = [
    0,
    0,
    1,
    1,
    30,
    60,
    399,
    400,
    400,
    1199,
    1200,
    1201,
    3599,
    3600,
    86399,
    86400,
    86401,
]
_LOAD_LAGS = [0] * 12 + [-2, 1, 2, 3, 3, 4, 9]
_EDGE_CASE_FIELDS = {
    0: ["9" * 40, "NA"],
    1: [" 2024-03-29 10:00:00 "],
    2: [" 7,5 ", "12.345", "-0,005", "007", "99999999,994"],
    3: ["𝔸" * 32],
}
_INVALID_FIELDS = {
    1: [
        "2024-02-30 10:00:00",
        "2024-03-29",
        "2024-03-29T10:00:00",
        "2024-03-29 24:00:00",
        " ",
    ],
    2: ["1e3", "+5", "5,", ",5", "1 000", "٣", "99999999,995", "1" * 45],
    4: ["X" * 33],
    6: ["P01;", "P01;surplus"],
}


def to_arrow_table(table: Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each input table to Parquet, padding short rows with nulls."""
    for table in INPUT_TABLES:
        arrow_table = to_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


class _FixtureRandom(random.Random):
    def pick(self, values, nulls: float = 0.06):
        return None if self.random() < nulls else self.choice(values)

    def day(self, nulls: float = 0.0, span: int = _STORED_DAYS) -> date | None:
        return self.pick([_FIRST_DAY + timedelta(days=n) for n in range(span)], nulls)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 20) + [self.choice(rows)] * 30
        )
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_master_data(rng: _FixtureRandom) -> dict[str, list[tuple]]:
    clients = [
        (
            f"VIP-{n}" if n % 7 == 6 else f"{n:03d}",
            "Я" * 129 if n == 5 else rng.pick(_SURNAMES),
            rng.pick(["Ия", "Ян", "Яна"]),
            rng.pick(["", "Ильич"], nulls=0.5),
            rng.pick([date(1901, 1, 1), date(1980, 5, 5)]),
            rng.pick(_PASSPORTS, nulls=0.1 if n else 0),
            rng.day(nulls=0.5, span=80),
            rng.pick(_PHONES),
        )
        for n in range(40)
    ]
    client_ids = [client[0] for client in clients] + ["unknown"]
    accounts = [
        (
            f"A{n}",
            rng.day(nulls=0.3, span=90),
            rng.pick(client_ids) if n else client_ids[0],
        )
        for n in range(36)
    ]
    account_ids = [account[0] for account in accounts] + ["unknown"]
    cards = [
        (card, rng.pick(account_ids) if n else account_ids[0])
        for n, card in enumerate(_CARDS[:-2])
    ]
    return {"bank_clients": clients, "accounts": accounts, "cards": cards}


def _generate_operations(
    rng: _FixtureRandom, days: list[date], bursts: int
) -> list[tuple]:
    """Generate bursts of operations, a third skewed to one card and many just before midnight."""
    operations = []
    for _ in range(bursts):
        card = _CARDS[0] if rng.random() < 0.33 else rng.choice([*_CARDS, "00000001"])
        start = rng.choice(["00:00", "01:50", "12:00", "23:00", "23:45", "23:59:59"])
        event_time = datetime.fromisoformat(f"{rng.choice(days)} {start}")
        terminals = rng.sample([*_TERMINALS, "p01", "unknown"], rng.randint(1, 3))
        amount = Decimal(rng.choice([90, 100, 100, 120, 9000]))
        burst_size = rng.randint(1, 8)
        reject_count, gaps = rng.choice(
            [
                (0, _GAP_SECONDS),
                (burst_size - 1, _GAP_SECONDS[:10]),
                (3, _GAP_SECONDS[2:9]),
            ]
        )
        for step in range(burst_size):
            result = "REJECT" if step < reject_count else "SUCCESS"
            field_choices = [
                [str(rng.randrange(20_000))],
                [event_time],
                [amount] * 30 + [Decimal("-5.50"), Decimal(0), Decimal("99999999.99")],
                [card],
                ["PAYMENT"] * 4 + ["WITHDRAW", "DEPOSIT", "payment"],
                [result] * 30 + ["REJECT ", "success"],
                terminals,
            ]
            operations.append(
                tuple(rng.pick(values, nulls=0.02) for values in field_choices)
            )
            event_time += timedelta(seconds=rng.choice(gaps))
            amount -= Decimal(rng.choice(["0", "0.01", "5", "10", "10", "10", "10"]))
    return operations


def _generate_transactions(rng: _FixtureRandom) -> list[tuple]:
    days = [
        _FIRST_DAY + timedelta(days=n) for n in range(_STORED_DAYS) if not 16 <= n <= 19
    ]
    operations = _generate_operations(rng, days, bursts=380)
    corrections = [
        (*row[:2], Decimal(1), *row[3:]) for row in rng.sample(operations, 30)
    ]
    rows = []
    for transaction_id, event_time, *rest in (
        operations + corrections + rng.sample(operations, 30)
    ):
        day = event_time.date() if event_time else rng.day()
        jitter = timedelta(microseconds=rng.choice([0] * 30 + [-1, 1]))
        load_dt = day + timedelta(days=rng.choice(_LOAD_LAGS))
        rows.append(
            (transaction_id, event_time and event_time + jitter, *rest, load_dt)
        )
    return rng.with_copies(rows)


def _state(rng: _FixtureRandom) -> tuple:
    return rng.pick(["POS", "ATM"]), rng.pick(_CITIES, 0.1), rng.pick(_ADDRESSES, 0.15)


def _generate_snapshots(rng: _FixtureRandom) -> list[tuple]:
    days = [_FIRST_DAY + timedelta(days=n) for n in range(2, _STORED_DAYS) if n % 9]
    rows = []
    for terminal in [*_TERMINALS, None, None]:
        state = _state(rng)
        change_rate = rng.choice([0, 0, 0.1, 0.3])
        for day in days[rng.choice([0, 0, 7]) : rng.choice([None, None, -5])]:
            if rng.random() < change_rate:
                state = tuple(map(rng.choice, zip(state, _state(rng))))
            if rng.random() < 0.9:
                rows.append((terminal, *state, day))
            if rng.random() < change_rate:
                rows.append((terminal, *_state(rng), day))
    return rng.with_copies(rows)


def _generate_csv_line(
    rng: _FixtureRandom, operation: tuple, overrides: dict[int, list[str]] | None = None
) -> str:
    fields = ["" if value is None else str(value) for value in operation[:7]]
    fields[1], fields[2] = fields[1][:19], fields[2].replace(".", ",")
    if overrides:
        position = rng.choice(list(overrides))
        fields[position] = rng.choice(overrides[position])
    return ";".join(fields)


def _generate_arrival_time(rng: _FixtureRandom) -> datetime:
    return datetime(2024, 4, 1, 6) + timedelta(
        hours=rng.choice([-50, -20, -1, 0, 0, 30, 60])
    )


def _generate_transaction_lines(
    rng: _FixtureRandom, existing_rows: list[tuple]
) -> list[tuple]:
    files = {}
    for n in range(8):
        day = date(2024, 3, 27) + timedelta(days=n // 2 * 2)
        operations = _generate_operations(rng, [day], bursts=8) + rng.sample(
            existing_rows, 6
        )
        lines = [_generate_csv_line(rng, row) for row in operations]
        lines += [
            _generate_csv_line(rng, row, _EDGE_CASE_FIELDS) for row in operations[-9:]
        ] + ["", " ", "7;", ";"]
        if n % 3 == 1:
            lines += [
                _generate_csv_line(rng, row, _INVALID_FIELDS) for row in operations
            ] + [HEADER]
        files[f"transactions_s{n % 2}_{day:%d%m%Y}.txt"] = rng.sample(lines, len(lines))
    first_file_lines = next(iter(files.values()))
    files |= {
        "transactions_again+50% [1]_27032024.text": first_file_lines[::-1],
        "transactions_piece_31022024.txt": first_file_lines[:9],
        "transactions_twice_27032024.txt": first_file_lines[:9] * 2,
        "transactions": [],
        "Transactions_s0_27032024.txt": first_file_lines,
    }
    return [
        (
            name,
            line_no,
            text,
            arrival_time - timedelta(days=line_no % 2 if lines else 0),
        )
        for name, lines in files.items()
        for arrival_time in [_generate_arrival_time(rng)]
        for line_no, text in enumerate([rng.choice(["", "\ufeff"]) + HEADER, *lines], 1)
    ]


def _generate_redelivered_file(rng: _FixtureRandom, lines: list[str]) -> list[str]:
    """Generate a redelivery with a random header and possibly duplicate, missing or bad lines."""
    columns = rng.sample(list(tables.OPERATION_COLUMNS), 7)
    header = rng.choice(
        [columns] * 5 + [["note", *columns], columns[1:], [*columns, columns[0]]]
    )
    variants = [
        lines,
        lines[::-1],
        lines[3:],
        lines + lines[:2],
        [],
        [*lines, "1;never"],
    ]
    records = [
        dict(zip(tables.OPERATION_COLUMNS, line.split(";")))
        for line in rng.choice(variants)
    ]
    decimal_sep = rng.choice(",.")
    rows = [
        [record.get(name, "").replace(",", decimal_sep) for name in header]
        for record in records
    ]
    return [rng.choice(["", "\ufeff"]) + ";".join(header), *map(";".join, rows), ""]


def _generate_redelivered_lines(
    rng: _FixtureRandom, original_lines: list[tuple]
) -> list[tuple]:
    file_names = sorted({row[0] for row in original_lines} | {"transactions_new.txt"})
    valid_lines = [
        text
        for name, line_no, text, _ in original_lines
        if name == original_lines[0][0] and line_no > 1
    ]
    return [
        (name, line_no, text, datetime(2024, 4, 1, 6) + timedelta(days=day))
        for name in file_names
        for day in range(-1, rng.randint(0, 5))
        for line_no, text in enumerate(
            _generate_redelivered_file(rng, list(filter(None, valid_lines))), 1
        )
    ]


def _generate_workbooks(rng: _FixtureRandom) -> list[tuple]:
    def generate_blacklist_row() -> tuple:
        day = rng.day()
        serial = (day - EXCEL_EPOCH).days
        date_values = [
            serial,
            serial,
            serial + 0.75,
            str(day),
            "2024-02-30",
            str(serial),
        ]
        return (
            rng.pick([*_PASSPORTS, "0099 000000"]),
            "remark",
            rng.pick(date_values, nulls=0.15),
        )

    files = {}
    for n, day in enumerate(
        ["20032024", "28032024", "28032024", "01042024", "31042024"]
    ):
        terminal_rows = [
            (rng.pick([*_TERMINALS, "P99"]), *_state(rng)) for _ in range(6)
        ]
        blacklist_rows = [
            ("passport", "note", "date"),
            *(generate_blacklist_row() for _ in range(4)),
            (),
        ]
        files[f"terminals_b {n}+_{day}.xlsx"] = build_workbook(
            [TERMINAL_HEADER, (), *terminal_rows], n % 2
        )
        files[f"passport_blacklist_б{n}%20_{day}.xlsx"] = build_workbook(
            blacklist_rows, n % 2
        )
    valid_workbook = build_workbook(
        [TERMINAL_HEADER, ("P01", "POS", "Нея", "never loaded")]
    )
    files |= {
        "terminals_cut_02042024.xlsx": valid_workbook[:200],
        "terminals_header_02042024.xlsx": build_workbook([TERMINAL_HEADER]),
        "passport_blacklist_wrong_02042024.xlsx": valid_workbook,
        "passport_blacklist_zero_02042024.xlsx": b"",
        "~$terminals_b0_02042024.xlsx": valid_workbook,
    }
    return [
        (name, content, _generate_arrival_time(rng)) for name, content in files.items()
    ]


def generate_edge_case_bank(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = _FixtureRandom(seed)
    transactions = _generate_transactions(rng)
    blocked_passports = rng.sample(_PASSPORTS, 8)
    blacklist_rows = [
        (rng.pick(blocked_passports), rng.day(nulls=0.2), rng.day()) for _ in range(22)
    ]
    reviewed_ids = [row[0] for row in rng.sample(transactions, 200)] + ["unknown"]
    rows_by_table = _generate_master_data(rng) | {
        "card_transactions": transactions,
        "passport_blacklist": rng.with_copies(blacklist_rows),
        "terminal_snapshots": _generate_snapshots(rng),
        "case_verdicts": [
            (case_id, rng.pick(reviewed_ids), rng.pick([True, False], nulls=0.15))
            for case_id in range(260)
        ],
        "transaction_lines": _generate_transaction_lines(rng, transactions),
        "workbook_files": _generate_workbooks(rng),
    }
    return rows_by_table | {
        "case_verdicts": [
            (*case, rng.day(nulls=0.1)) for case in rows_by_table["case_verdicts"]
        ],
        "redelivered_lines": _generate_redelivered_lines(
            rng, rows_by_table["transaction_lines"]
        ),
    }
