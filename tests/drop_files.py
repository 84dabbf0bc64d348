"""Drop file builders and simple reference parsers for tests."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from html import escape, unescape

from cardsentry.schemas import TERMINAL_COLUMNS, TRANSACTION_COLUMNS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_raw_workbook(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build an XLSX workbook from raw XML for its sheet rows and shared strings."""
    sheets_xml, rels_xml, parts = "", "", {}
    for sheet_id, (name, rows_xml) in enumerate(sheets.items(), 1):
        part = f"worksheets/sheet{sheet_id}.xml"
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="rId{sheet_id}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="{part}"/>'
        parts[part] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    if shared_strings is not None:
        part = "sharedStrings.xml"
        rels_xml += f'<Relationship Id="s" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/{part}"/>'
        parts[part] = f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
    parts["_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return content.getvalue()


def workbook(sheet_name: str, rows: Sequence[Sequence]) -> bytes:
    """Build a single-sheet XLSX workbook with a header and the given rows."""

    def build_cell(address: str, value) -> str:
        if isinstance(value, date):
            return f'<c r="{address}"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    xml = ""
    for row_num, row in enumerate([["header"], *rows], 1):
        cells = (
            build_cell(f"{col}{row_num}", v)
            for col, v in zip("ABCD", row)
            if v is not None
        )
        xml += f'<row r="{row_num}">{"".join(cells)}</row>'
    return build_raw_workbook({sheet_name: xml})


def build_transaction_file(rows: Sequence[Sequence]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["header"], *rows])
    return buffer.getvalue().encode()


def read_inbox(files: Sequence[Mapping]) -> dict[str, list[dict]]:
    """Parse the files into rows for the three drop tables, parse errors and file metadata."""
    tables = {
        name: [] for name in ("drop_transactions", "drop_terminals", "drop_blacklist")
    }
    tables |= {"problems": [], "files": []}
    for file in files:
        name = file["path"].rpartition("/")[2]
        for pattern, feed, parse in [
            ("transactions_%d%m%Y.txt", "drop_transactions", _parse_transactions),
            ("terminals_%d%m%Y.xlsx", "drop_terminals", _parse_terminals),
            ("passport_blacklist_%d%m%Y.xlsx", "drop_blacklist", _parse_blacklist),
        ]:
            night = _parse_day(name, pattern)
            if night:
                lineage = {"path": file["path"], "file_dt": night}
                tables["files"].append({**lineage, "feed": feed})
                for row in parse(file["content"]):
                    tables["problems" if "problem" in row else feed].append(
                        lineage | row
                    )
    return tables


def _parse_day(text: str, pattern: str) -> date | None:
    try:
        day = datetime.strptime(text, pattern).date()
    except ValueError:
        return None
    return day if day.strftime(pattern) == text else None


def _parse_transactions(content: bytes):
    for line in filter(None, re.split("\r?\n", content.decode())[1:]):
        fields = next(csv.reader([line], delimiter=";"))
        if len(fields) > 7:
            yield {"problem": "too many fields", "line": line}
        else:
            yield dict(
                zip(
                    TRANSACTION_COLUMNS,
                    [field or None for field in fields] + [None] * 7,
                )
            )


def _parse_terminals(content: bytes):
    for row in _read_sheet(content, "terminals"):
        yield (
            row
            if "problem" in row
            else dict(zip(TERMINAL_COLUMNS, map(row.get, "ABCD")))
        )


def _parse_blacklist(content: bytes):
    for row in _read_sheet(content, "blacklist"):
        day, passport = row.get("A", ""), row.get("B")
        if isinstance(day, int):
            day = str(date(1899, 12, 30) + timedelta(day))
        passport = passport and str(passport)
        values = {"entry_dt": _parse_day(day, "%Y-%m-%d"), "passport_num": passport}
        yield row if "problem" in row else values


def _read_sheet(content: bytes, sheet_name: str) -> list[dict]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return [{"problem": "unreadable workbook", "line": None}]
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {part: archive.read(part).decode() for part in archive.namelist()}
    sheet_names = re.findall('<sheet name="(.*?)"', parts["xl/workbook.xml"])
    if sheet_name not in sheet_names:
        return [{"problem": "missing sheet", "line": None}]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheet_xml = parts[f"xl/worksheets/sheet{sheet_names.index(sheet_name) + 1}.xml"]
    rows = {}
    for column, row_num, attrs, body in re.findall(
        r'(?s)<c r="(.)(\d+)"(.*?)>(.*?)</c>', sheet_xml
    ):
        value = re.sub("<.*?>", "", body)
        if 't="s"' in attrs:
            value = re.sub("<.*?>", "", shared_strings[int(value)])
        if value and row_num != "1":
            parsed_value = unescape(value) if "t=" in attrs else int(float(value))
            rows.setdefault(row_num, {})[column] = parsed_value
    return list(rows.values())
