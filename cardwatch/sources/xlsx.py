"""Read Excel workbooks as rows. Spark has no xlsx source, so each task parses its own files.

The format limits a sheet to about a million rows, which bounds the work per file.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHEET_ROW_SCHEMA = "file_name string, row_no int, cells array<string>, is_number array<boolean>, refusal string"
# Errors raised by the zip and XML readers for corrupt, encrypted or non-xlsx files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# Characters that are invalid in XML are escaped as _xHHHH_.
_ESCAPE_PATTERN = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_EMPTY_CELL = (None, False)


def _extract_text(element: ElementTree.Element) -> str:
    """Extract a string element's text, including rich text runs but not phonetic annotations."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += _ESCAPE_PATTERN.sub(
                lambda match: chr(int(match[1], 16)), child.text or ""
            )
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _first_sheet_and_strings(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    paths, shared_strings = {}, []
    for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = path
        if (
            rel.attrib["Type"].endswith("/sharedStrings")
            and path in workbook.namelist()
        ):
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(workbook.read(path))
            ]
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    [rel_id] = [value for name, value in sheet.attrib.items() if name.endswith("}id")]
    return paths[rel_id], shared_strings


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, bool]:
    cell_type, value = cell.get("t", "n"), None
    for child in cell:
        if child.tag.endswith("}is"):
            value = _extract_text(child)
        elif child.tag.endswith("}v") and child.text:
            value = shared_strings[int(child.text)] if cell_type == "s" else child.text
    return (value, cell_type == "n") if value else _EMPTY_CELL


def _iter_sheet_rows(
    content: bytes,
) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """Yield each row's number and its cells keyed by column number.

    A row or cell without an explicit reference takes the position after the previous one.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        path, shared_strings = _first_sheet_and_strings(workbook)
        row_no = 0
        for _, row in ElementTree.iterparse(workbook.open(path)):
            if not row.tag.endswith("}row"):
                continue
            row_no, column, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                cells[column] = _parse_cell(cell, shared_strings)
            row.clear()
            yield row_no, cells


def _parse_rows_by_header(
    content: bytes, columns: Sequence[str]
) -> tuple[list[dict], str | None]:
    """Return the rows with a value in any of ``columns``, or the file's rejection reason."""
    try:
        sheet_rows = _iter_sheet_rows(content)
        first_row_no, first_row = next(sheet_rows, (1, {}))
        header = {
            text: column
            for column, (text, _) in sorted(first_row.items(), reverse=True)
        }
        missing_columns = [
            name for name in columns if first_row_no != 1 or name not in header
        ]
        if missing_columns:
            return [], f"missing_columns: {', '.join(missing_columns)}"
        rows = []
        for row_no, cells in sheet_rows:
            values, is_number = zip(
                *(cells.get(header[name], _EMPTY_CELL) for name in columns)
            )
            if any(values):
                rows.append({"row_no": row_no, "cells": values, "is_number": is_number})
        return rows, None
    except _CORRUPT_FILE_ERRORS as error:
        return [], f"unreadable: {error}"


def read_sheets(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the first sheet of each workbook (``file_name``, ``file_bytes``).

    Row 1 must be a header containing all ``columns``, in any order. Each data row with a value in
    any of them yields its ``row_no``, its ``cells`` as strings in ``columns`` order, and per-cell
    ``is_number`` flags. Each file also yields one status row with a null ``row_no``, whose
    ``refusal`` is null on success and otherwise holds the rejection reason.
    """
    schema = StructType.fromDDL(_SHEET_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_workbooks(batches):
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows, rejection_reason = _parse_rows_by_header(content.as_py(), columns)
                file_metadata = {"file_name": name.as_py()}
                records = [
                    file_metadata | row
                    for row in [*rows, {"refusal": rejection_reason}]
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return files.select("file_name", "file_bytes").mapInArrow(parse_workbooks, schema)
