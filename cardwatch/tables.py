"""Schemas of the tables shared by several jobs.

A table written by only one job is declared alongside that job.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from cardwatch.functions.money import AMOUNT_TYPE

TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table's name and its columns with their Spark SQL types.

    ``day_column`` partitions the table by that column's calendar date, so individual days can be
    read or overwritten. ``bucket_column`` hashes rows on that column into ``buckets`` buckets, so
    a few keys can be read without a full scan.
    """

    name: str
    columns: dict[str, str]
    day_column: str | None = None
    bucket_column: str | None = None
    buckets: int = 1

    def bucket(self) -> Column:
        """Return an expression for a row's bucket ID."""
        return pmod(xxhash64(self.bucket_column), lit(self.buckets))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def string_columns(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


# Operation columns, in the same order as in the processor's files.
OPERATION_COLUMNS = {
    "transaction_id": "string",
    "transaction_date": TIMESTAMP,
    "amount": AMOUNT_TYPE,
    **string_columns("card_num", "oper_type", "oper_result", "terminal"),
}
TERMINAL_STATE_COLUMNS = string_columns(
    "terminal_type", "terminal_city", "terminal_address"
)
LINE_ORIGIN_COLUMNS = {"file_name": "string", "line_no": "bigint"}
_AUDIT_DATE_COLUMNS = {"create_dt": "date", "update_dt": "date"}

# Master data.
CARDS = Table("cards", {**string_columns("card_num", "account"), **_AUDIT_DATE_COLUMNS})
ACCOUNTS = Table(
    "accounts",
    {
        "account": "string",
        "valid_to": "date",
        "client": "string",
        **_AUDIT_DATE_COLUMNS,
    },
)
CLIENTS = Table(
    "bank_clients",
    {
        **string_columns("client_id", "last_name", "first_name", "patronymic"),
        "date_of_birth": "date",
        "passport_num": "string",
        "passport_valid_to": "date",
        "phone": "string",
        **_AUDIT_DATE_COLUMNS,
    },
)

# Ingested feed data and investigators' verdicts.
CARD_TRANSACTIONS = Table("card_transactions", {**OPERATION_COLUMNS, "load_dt": "date"})
PASSPORT_BLACKLIST = Table(
    "passport_blacklist", {"passport": "string", "entry_dt": "date", "load_dt": "date"}
)
TERMINAL_SNAPSHOTS = Table(
    "terminal_snapshots",
    {"terminal_id": "string", **TERMINAL_STATE_COLUMNS, "effective_from": "date"},
)
CASE_VERDICTS = Table(
    "case_verdicts",
    {
        "case_id": "bigint",
        "transaction_id": "string",
        "is_fraud": "boolean",
        "decided_dt": "date",
    },
)

# Raw landing folder contents, stored as tables.
TRANSACTION_LINES = Table(
    "transaction_lines",
    {**LINE_ORIGIN_COLUMNS, "line_text": "string", "arrived_at": TIMESTAMP},
)
REDELIVERED_LINES = Table("redelivered_lines", TRANSACTION_LINES.columns)
WORKBOOK_FILES = Table(
    "workbook_files",
    {"file_name": "string", "file_bytes": "binary", "arrived_at": TIMESTAMP},
)

# Warehouse fact and dimension tables.
TRANSACTION_FACTS = Table(
    "transaction_facts",
    {**LINE_ORIGIN_COLUMNS, **OPERATION_COLUMNS},
    day_column="transaction_date",
)
BLOCKED_PASSPORTS = Table(
    "blocked_passports", {"passport_num": "string", "entry_dt": "date"}
)
_VERSION = {**TERMINAL_SNAPSHOTS.columns, "effective_to": "date", "deleted_flg": "int"}
TERMINAL_HISTORY = Table("terminal_history", _VERSION)
TERMINAL_VERSIONS = Table("terminal_versions", _VERSION)

# Fraud report and summary.
FRAUD_REPORT = Table(
    "fraud_report",
    {
        "event_dt": TIMESTAMP,
        **string_columns("passport", "fio", "phone", "event_type"),
        "report_dt": TIMESTAMP,
    },
)
FRAUD_SUMMARY = Table(
    "fraud_summary",
    {
        "event_date": "date",
        "type_fraud": "string",
        "report_dt": TIMESTAMP,
        "count_fraud_operation": "int",
    },
)
