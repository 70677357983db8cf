"""Excel workbook feeds for the passport blacklist and terminal snapshots."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, isnotnull, isnull, lit, when

from cardwatch.functions.clock import parse_date
from cardwatch.functions.text import file_date
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Change, overwrite
from cardwatch.sources.xlsx import read_sheets
from cardwatch.tables import (
    TERMINAL_SNAPSHOTS,
    TERMINAL_STATE_COLUMNS,
    Table,
    string_columns,
)

_ROW_LINEAGE_COLUMNS = {"file_name": "string", "row_no": "int"}
STAGED_BLACKLIST = Table(
    "staged_blacklist",
    {**_ROW_LINEAGE_COLUMNS, "passport": "string", "entry_dt": "date"},
)
STAGED_TERMINALS = Table(
    "staged_terminals", {**_ROW_LINEAGE_COLUMNS, **TERMINAL_SNAPSHOTS.columns}
)
REFUSED_FILES = Table("refused_files", string_columns("file_name", "reason"))

# Excel serial dates are day offsets from this date.
_EXCEL_EPOCH = date(1899, 12, 30)
_TERMINAL_HEADER = ("terminal_id", *TERMINAL_STATE_COLUMNS)


def _parse_date_cell(index: int) -> Column:
    text = col("cells")[index]
    serial = text.try_cast("double").try_cast("int")
    in_range = serial.between(
        (date.min - _EXCEL_EPOCH).days, (date.max - _EXCEL_EPOCH).days
    )
    date_from_serial = when(in_range, date_add(lit(_EXCEL_EPOCH), serial))
    return when(col("is_number")[index], date_from_serial).otherwise(parse_date(text))


def _blacklist_values() -> dict[str, Column]:
    return {"entry_dt": _parse_date_cell(0), "passport": col("cells")[1]}


def _terminal_values() -> dict[str, Column]:
    cells = {name: col("cells")[index] for index, name in enumerate(_TERMINAL_HEADER)}
    return {**cells, "effective_from": file_date(col("file_name"))}


class WorkbookReadResult(NamedTuple):
    """Parsed rows, accepted file names, and a pending change that records rejected files."""

    rows: DataFrame
    accepted: DataFrame
    refusals: Change


@dataclass(frozen=True)
class WorkbookFeed:
    """A feed's file name prefix, expected header and column mapping to its staging table."""

    prefix: str
    header: tuple[str, ...]
    values: Callable[[], dict[str, Column]]
    staging: Table
    dated_by_name: bool = False

    def read(self, files: DataFrame) -> WorkbookReadResult:
        """Parse this feed's workbooks in ``files`` (``file_name``, ``file_bytes``) once each."""
        feed_files = files.where(col("file_name").startswith(self.prefix))
        sheets = materialize(read_sheets(feed_files, self.header))
        if self.dated_by_name:
            date_error = when(isnull(file_date(col("file_name"))), "no_date_in_name")
            sheets = sheets.withColumn("refusal", coalesce(date_error, "refusal"))
        valid = sheets.where(isnull("refusal"))
        rows = valid.where(isnotnull("row_no")).withColumns(self.values())
        rejected = sheets.where(isnull("row_no") & isnotnull("refusal"))
        return WorkbookReadResult(
            rows.select(*self.staging.columns),
            valid.where(isnull("row_no")).select("file_name"),
            overwrite(
                REFUSED_FILES,
                rejected.withColumnRenamed("refusal", "reason"),
                self.prefix,
            ),
        )


BLACKLIST_FEED = WorkbookFeed(
    "passport_blacklist", ("date", "passport"), _blacklist_values, STAGED_BLACKLIST
)
TERMINAL_FEED = WorkbookFeed(
    "terminals",
    _TERMINAL_HEADER,
    _terminal_values,
    STAGED_TERMINALS,
    dated_by_name=True,
)
