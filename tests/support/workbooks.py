"""A minimal XLSX writer and a simple reference reader for validating the library's parser."""

import io
import re
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

TERMINAL_HEADER = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
EXCEL_EPOCH = date(1899, 12, 30)


def build_xlsx_package(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX archive from XML fragments for its rows and shared strings."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="List" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}">'
        f"<sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(rows: Sequence[Sequence], shared: bool = False) -> bytes:
    """Build a single-sheet workbook of strings and numbers, omitting cells that are None."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip(ascii_uppercase, values)
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_data = "".join(
        render_row(row_no, values) for row_no, values in enumerate(rows, 1)
    )
    return build_xlsx_package(sheet_data, "".join(shared_strings))


def _extract_text(node, tag: str) -> str:
    return "".join(
        part.data for item in node.getElementsByTagName(tag) for part in item.childNodes
    )


def _read_named_columns(content: bytes, columns: Sequence[str]) -> list[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []
    shared_strings, grid = [], {}
    if "xl/sharedStrings.xml" in archive.namelist():
        items = minidom.parseString(
            archive.read("xl/sharedStrings.xml")
        ).getElementsByTagName("si")
        shared_strings = [_extract_text(item, "t") for item in items]
    sheet = minidom.parseString(archive.read("xl/worksheets/sheet1.xml"))
    for cell in sheet.getElementsByTagName("c"):
        letter, row_no = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        cell_type, text = cell.getAttribute("t") or "n", _extract_text(
            cell, "t"
        ) + _extract_text(cell, "v")
        if text:
            value = shared_strings[int(text)] or None if cell_type == "s" else text
            grid.setdefault(int(row_no), {})[letter] = (
                float(text) if cell_type == "n" else value
            )
    column_letters = {text: letter for letter, text in grid.pop(1, {}).items()}
    if not set(columns) <= set(column_letters):
        return []
    rows = [
        (row_no, *(cells.get(column_letters[name]) for name in columns))
        for row_no, cells in grid.items()
    ]
    return [row for row in rows if any(value is not None for value in row[1:])]


def _parse_date(text: str, date_format: str) -> date | None:
    try:
        parsed = datetime.strptime(text, date_format)
    except ValueError:
        return None
    return parsed.date() if parsed.strftime(date_format) == text else None


def expected_blacklist_rows(files: dict[str, bytes]) -> list[tuple]:
    """Return the expected staging rows for the passport blacklist workbooks in ``files``."""

    def parse_date_cell(cell) -> date | None:
        if isinstance(cell, float):
            return EXCEL_EPOCH + timedelta(days=int(cell))
        return _parse_date(cell or "", "%Y-%m-%d")

    return [
        (name, row_no, passport, parse_date_cell(cell))
        for name, content in files.items()
        if name.startswith("passport_blacklist")
        for row_no, cell, passport in _read_named_columns(content, ["date", "passport"])
    ]


def expected_terminal_rows(files: dict[str, bytes]) -> list[tuple]:
    """Return the expected staging rows for the terminal workbooks in ``files``."""
    return [
        (name, *row, file_date)
        for name, content in files.items()
        if name.startswith("terminals")
        and (
            file_date := _parse_date(
                name.rpartition("_")[2].rpartition(".")[0], "%d%m%Y"
            )
        )
        for row in _read_named_columns(content, TERMINAL_HEADER)
    ]
