"""Test Excel workbook parsing with synthetic cell data and simulated file corruption."""

from __future__ import annotations

from datetime import date

from cardsentry.schemas import (
    DROP_BLACKLIST,
    DROP_TERMINALS,
    INBOX_FILES,
    TERMINAL_COLUMNS,
)
from cardsentry.sources import workbooks
from cardsentry.sources.workbooks import MISSING_SHEET, UNREADABLE_WORKBOOK
from tests.drop_files import build_raw_workbook, workbook
from tests.support import to_multiset, make_df, collect_tuples

FILE_NAMES = {
    DROP_TERMINALS: "terminals_04032024.xlsx",
    DROP_BLACKLIST: "passport_blacklist_04032024.xlsx",
}


def read(spark, feed, *contents: bytes):
    files = (
        (f"{index:04}/{FILE_NAMES[feed]}", content)
        for index, content in enumerate(contents)
    )
    return workbooks.read(
        make_df(spark, INBOX_FILES, "path content", *files), feed
    ).orderBy("path")


def test_preserves_text_across_cell_types(spark):
    shared_strings_xml = (
        '<si><t xml:space="preserve"> 007 </t></si>'
        "<si><r><t>Оск</t></r><r><t>град</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c></row>
        <row r="2">
            <c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c>
            <c r="D2" t="inlineStr"><is><t>a &amp; b_x000D_</t></is></c>
        </row>
        <row r="3"><c r="A3"/><c r="E3"><v>1</v></c><c r="AA3"><v>1</v></c></row>
        <row><c><v>1.2345678E7</v></c><c t="str"><f>A1</f><v>made</v></c><c><v>1.5</v></c></row>
    """
    content = build_raw_workbook(
        {"notes": '<row r="2"><c><v>9</v></c></row>', "terminals": rows_xml},
        shared_strings_xml,
    )
    assert to_multiset(
        read(spark, DROP_TERMINALS, content), *TERMINAL_COLUMNS
    ) == to_multiset(
        [(" 007 ", None, "Оскград", "a & b\r"), ("12345678", "made", "1.5", None)]
    )


def test_parses_dates_from_serial_numbers_and_iso_strings(spark):
    day = date(2024, 3, 4)
    rows = [
        [day, "1"],
        ["2024-03-04", "2"],
        ["45355", "3"],
        ["04.03.2024", "4"],
        [day, None],
    ]
    parsed_df = read(spark, DROP_BLACKLIST, workbook("blacklist", rows))
    assert to_multiset(parsed_df, "entry_dt", "passport_num") == to_multiset(
        [(day, "1"), (day, "2"), (None, "3"), (None, "4"), (day, None)]
    )


def test_invalid_workbook_yields_one_error_row_and_no_data(spark):
    valid_xlsx = workbook("terminals", [["T1"]])
    malformed_xlsx = build_raw_workbook(
        {"terminals": '<row r="2"><c><v>1</v></c></row><row'}
    )
    files = [
        valid_xlsx[:-40],
        b"",
        b"plain text",
        malformed_xlsx,
        workbook("Terminals", []),
        valid_xlsx,
    ]
    assert collect_tuples(
        read(spark, DROP_TERMINALS, *files), "problem", "terminal_id"
    ) == [
        *[(UNREADABLE_WORKBOOK, None)] * 4,
        (MISSING_SHEET, None),
        (None, "T1"),
    ]


def test_single_byte_corruption_never_fails_job_or_alters_values(spark):
    valid_xlsx = workbook("terminals", [["T1"]])
    files = [
        valid_xlsx[:i] + bytes([byte ^ 85]) + valid_xlsx[i + 1 :]
        for i, byte in enumerate(valid_xlsx)
    ]
    outcomes = to_multiset(
        read(spark, DROP_TERMINALS, *files), "problem", "terminal_id"
    )
    assert outcomes.keys() == {(UNREADABLE_WORKBOOK, None), (None, "T1")}
    assert outcomes.total() == len(files)
