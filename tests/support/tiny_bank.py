"""A minimal synthetic bank dataset for tests that specify every row explicitly."""

from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardwatch import tables
from cardwatch.loading.holders import build_card_holders, with_block_dates
from cardwatch.session import create_small_df
from tests.support.frames import at, march_date, make_table_df
from tests.support.odd_bank import write_tables

CLIENTS = [
    {
        "client_id": "plain",
        "passport_num": "P-plain",
        "last_name": "Ольхин",
        "phone": "000",
    },
    {
        "client_id": "twin",
        "passport_num": "P-plain",
        "first_name": "Ия",
        "patronymic": "",
    },
    {
        "client_id": "expired",
        "passport_num": "P-expired",
        "passport_valid_to": march_date(1),
    },
    {"client_id": "blocked", "passport_num": "P-blocked"},
    {"client_id": "paperless", "passport_valid_to": march_date(1)},
]
# Each client has an account and a card named after their ID. One also has an expired account.
ACCOUNTS = [
    {"account": row["client_id"], "client": row["client_id"]} for row in CLIENTS
] + [
    {"account": "lapsed", "client": "plain", "valid_to": march_date(1)},
    {"account": "ownerless", "client": "nobody", "valid_to": march_date(1)},
]
CARDS = [{"card_num": row["account"], "account": row["account"]} for row in ACCOUNTS]
CITIES = [("home", "Бор"), ("away", "Гай")]


def master_data(spark: SparkSession) -> list[DataFrame]:
    table_rows = [
        (tables.CARDS, CARDS),
        (tables.ACCOUNTS, ACCOUNTS),
        (tables.CLIENTS, CLIENTS),
    ]
    return [make_table_df(spark, table, rows) for table, rows in table_rows]


def holders(spark: SparkSession) -> DataFrame:
    blocked_df = create_small_df(
        spark, [("P-blocked", march_date(1))], tables.BLOCKED_PASSPORTS.ddl
    )
    return with_block_dates(build_card_holders(*master_data(spark)), blocked_df)


def cities(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, CITIES, "terminal string, city string")


def make_operation(
    transaction_id: str | None,
    time: str | None,
    card: str | None = "plain",
    terminal: str | None = "home",
    amount: int | None = 10,
    result: str | None = "SUCCESS",
    loaded: int | None = None,
) -> dict:
    """Build a March 2024 operation. The load day, ``loaded``, defaults to the event day."""
    event_time = time and at(time)
    return {
        "transaction_id": transaction_id,
        "transaction_date": event_time,
        "amount": None if amount is None else Decimal(amount),
        "card_num": card,
        "oper_type": "PAYMENT",
        "oper_result": result,
        "terminal": terminal,
        "load_dt": march_date(loaded or (event_time.day if event_time else 1)),
    }


def make_rejected_operation(time: str, amount: int | None, **kwargs) -> dict:
    return make_operation(
        f"reject at {time}", time, amount=amount, result="REJECT", **kwargs
    )


def transactions(spark: SparkSession, *operations: dict) -> DataFrame:
    return make_table_df(spark, tables.CARD_TRANSACTIONS, operations)


def write(data_dir: Path, *operations: dict, verdicts: Sequence[tuple] = ()) -> str:
    """Write the dataset and the given operations to a new directory as job input tables."""
    data_dir.mkdir()
    master_tables = [
        (tables.CARDS, CARDS),
        (tables.ACCOUNTS, ACCOUNTS),
        (tables.CLIENTS, CLIENTS),
    ]
    rows = {
        table.name: [tuple(map(row.get, table.columns)) for row in records]
        for table, records in [*master_tables, (tables.CARD_TRANSACTIONS, operations)]
    }
    rows["passport_blacklist"] = [("P-blocked", march_date(1), march_date(1))]
    rows["terminal_snapshots"] = [
        (name, "POS", city, "x", march_date(1)) for name, city in CITIES
    ]
    return write_tables(data_dir, rows | {"case_verdicts": verdicts})
