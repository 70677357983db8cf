"""Tests for reading XLSX workbooks. The malformed files are synthetic."""

from collections import Counter
from datetime import date

from pyspark.sql.functions import isnotnull

from cardwatch.loading.workbooks import BLACKLIST_FEED, REFUSED_FILES, TERMINAL_FEED
from cardwatch.session import create_small_df
from cardwatch.sources.xlsx import read_sheets
from tests.support.frames import march_date, collect_row_counts, collect_sorted_values
from tests.support.workbooks import TERMINAL_HEADER, build_xlsx_package, build_workbook


def make_files_df(spark, contents: dict[str, bytes]):
    return create_small_df(
        spark, contents.items(), "file_name string, file_bytes binary"
    )


def test_reads_shared_inline_and_formula_string_cells(spark):
    shared_strings_xml = (
        "<si><t>name</t></si>"
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>a reading aid</t></rPh></si>"
    )
    rows_xml = (
        '<row r="1"><c r="AB1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="AB2" t="s"><v>1</v></c></row>'
        '<row r="5"><c r="B5"><v>1</v></c><c r="AB5" s="3"/></row>'
        '<row><c r="AA6"/><c t="inlineStr"><is><t> a&amp;b_x000D_ </t></is></c></row>'
        '<row r="9"><c r="AB9" t="str"><f>A1</f><v>computed</v></c></row>'
    )
    sheet_df = read_sheets(
        make_files_df(
            spark, {"a.xlsx": build_xlsx_package(rows_xml, shared_strings_xml)}
        ),
        ["name"],
    )
    cells_by_row = dict(
        sheet_df.where(isnotnull("row_no")).select("row_no", "cells").collect()
    )
    assert cells_by_row == {2: ["rich text"], 6: [" a&b\r "], 9: ["computed"]}


def test_parses_entry_dates_from_excel_serials_or_iso_strings(spark):
    cells = [
        45352,
        45352.99,
        "2024-03-02",
        "2024-02-30",
        "45352",
        "02.03.2024",
        1e30,
        0,
        None,
    ]
    workbook = build_workbook([("passport", "date"), *[("P", cell) for cell in cells]])
    blacklist_df = BLACKLIST_FEED.read(
        make_files_df(spark, {"passport_blacklist.xlsx": workbook})
    ).rows
    entry_dates = [row.entry_dt for row in blacklist_df.orderBy("row_no").collect()]
    assert entry_dates == [
        march_date(1),
        march_date(1),
        march_date(2),
        None,
        None,
        None,
        None,
        date(1899, 12, 30),
        None,
    ]


def test_invalid_workbooks_are_rejected_with_reason(spark, warehouse):
    row = ("T1", "POS", None, " here ")
    valid_workbook = build_workbook([TERMINAL_HEADER[::-1], row[::-1]], shared=True)
    contents = {
        "terminals_good_01032024.xlsx": valid_workbook,
        "terminals_bare_01032024.xlsx": build_workbook([TERMINAL_HEADER]),
        "terminals_cut_01032024.xlsx": valid_workbook[:-30],
        "terminals_torn_01032024.xlsx": build_xlsx_package("<row>"),
        "terminals_lower_01032024.xlsx": build_workbook([(), TERMINAL_HEADER, row]),
        "terminals_narrow_01032024.xlsx": build_workbook([TERMINAL_HEADER[:3], row]),
        "terminals_undated_30022024.xlsx": valid_workbook,
        "~$terminals_good_01032024.xlsx": b"lock",
    }
    result = TERMINAL_FEED.read(make_files_df(spark, contents))
    warehouse.commit(result.refusals)
    assert collect_row_counts(result.rows) == Counter(
        [("terminals_good_01032024.xlsx", 2, *row, march_date(1))]
    )
    assert collect_sorted_values(result.accepted, "file_name") == sorted(
        list(contents)[:2]
    )
    rejected_files = warehouse.read(REFUSED_FILES).collect()
    assert {
        name.split("_")[1]: reason.partition(":")[0] for name, reason in rejected_files
    } == {
        "cut": "unreadable",
        "torn": "unreadable",
        "lower": "missing_columns",
        "narrow": "missing_columns",
        "undated": "no_date_in_name",
    }
