"""Read terminal and blacklist drops: Excel workbooks with one flat data sheet each.

Spark distributes the files and casts the cells. Python only extracts each sheet, which the file
format limits to about a million rows. Input DataFrames have ``path`` and ``content`` columns. An
unreadable file produces a single output row with ``problem`` set.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from cardsentry.functions.file_names import file_date, is_drop_file
from cardsentry.functions.parsing import iso_day, serial_day
from cardsentry.schemas import DATE, DROP_BLACKLIST, DROP_TERMINALS, Feed
from cardsentry.session import task_count

SHEET_NAMES = {DROP_TERMINALS: "terminals", DROP_BLACKLIST: "blacklist"}

UNREADABLE_WORKBOOK = "unreadable workbook"
MISSING_SHEET = "missing sheet"

# Exceptions that the zip and XML libraries raise on corrupt input.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
ROWS_PER_BATCH = 10_000
SHEET_ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "problem": pa.string(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "is_number": pa.bool_()})),
    }
)

Cell = tuple[str, bool] | None

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Read the feed's workbooks from ``files_df``, mapping cells to columns by position."""
    columns = [
        (name, dtype) for name, dtype in feed.columns.items() if name != feed.day_column
    ]
    cast_exprs = {
        name: _cast_cell(col("cells")[idx], dtype)
        for idx, (name, dtype) in enumerate(columns)
    }
    return (
        _read_sheets(files_df, feed, len(cast_exprs))
        .withColumns(cast_exprs)
        .drop("cells")
    )


def _cast_cell(cell: Column, dtype: str) -> Column:
    """Parse dates from Excel serial numbers or ISO strings; leave other types as strings."""
    if dtype != DATE:
        return cell["text"]
    return when(cell["is_number"], serial_day(cell["text"])).otherwise(
        iso_day(cell["text"])
    )


def _read_sheets(files_df: DataFrame, feed: Feed, num_cols: int) -> DataFrame:
    sheet_name = SHEET_NAMES[feed]

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows += (
                    {"path": path, **row}
                    for row in _read_file(content.as_py(), sheet_name, num_cols)
                )
                if len(rows) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, SHEET_ROW_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, SHEET_ROW_SCHEMA)

    return (
        files_df.where(is_drop_file(col("path"), feed))
        .select("path", "content")
        .repartition(task_count(files_df.sparkSession), "path")
        .mapInArrow(parse_workbooks, from_arrow_schema(SHEET_ROW_SCHEMA))
        .withColumns(
            {"file_dt": file_date(col("path")), "line": lit(None).cast("string")}
        )
    )


def _read_file(content: bytes, sheet_name: str, num_cols: int) -> list[dict]:
    """Return all data rows or a single error row, so a corrupt sheet is never partially loaded."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            sheet_part, strings_part = _find_parts(workbook, sheet_name)
            if sheet_part is None:
                return [{"problem": MISSING_SHEET}]
            items = _iter_elements(workbook, strings_part, "si") if strings_part else ()
            shared_strings = [_decode_rich_text(item) for item in items]
            return [
                {"cells": cells}
                for cells in _iter_data_rows(
                    workbook, sheet_part, shared_strings, num_cols
                )
            ]
    except CORRUPT_WORKBOOK_ERRORS:
        return [{"problem": UNREADABLE_WORKBOOK}]


def _find_parts(
    workbook: zipfile.ZipFile, sheet_name: str
) -> tuple[str | None, str | None]:
    """Return the archive paths of the named sheet and the shared strings table."""
    parts_by_id, parts_by_type = {}, {}
    for rel in _iter_elements(workbook, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.get("Id")] = parts_by_type[
            posixpath.basename(rel.get("Type", ""))
        ] = part
    for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        if sheet.get("name") == sheet_name:
            rel_ids = [value for name, value in sheet.items() if name.endswith("}id")]
            return parts_by_id[rel_ids[0]], parts_by_type.get("sharedStrings")
    return None, None


def _iter_elements(workbook: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_data_rows(
    workbook: zipfile.ZipFile, part: str, shared_strings: list[str], num_cols: int
) -> Iterator[list[Cell]]:
    """Yield non-empty data rows. A row or cell without a reference follows the previous one."""
    row_number = 0
    for row in _iter_elements(workbook, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, col_idx = [None] * num_cols, -1
        for cell in row.iterfind("{*}c"):
            col_letters = cell.get("r", "").rstrip("0123456789")
            if len(col_letters) > 1:
                break
            col_idx = ord(col_letters) - ord("A") if col_letters else col_idx + 1
            if 0 <= col_idx < num_cols:
                cells[col_idx] = _parse_cell(cell, shared_strings)
        if row_number > 1 and any(cells):
            yield cells


def _parse_cell(cell: Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    text = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        text = "".join(map(_decode_rich_text, cell.iterfind("{*}is")))
    elif cell_type == "s" and text:
        text = shared_strings[int(text)]
    elif cell_type == "d":
        text = text.partition("T")[0]
    elif cell_type == "n" and text and float(text).is_integer():
        text = str(int(Decimal(text).to_integral_value()))
    return (text, cell_type == "n") if text else None


def _decode_rich_text(item: Element) -> str:
    """Concatenate a string's rich text runs and decode escapes such as ``_x000D_``."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(node.text or "" for node in text_nodes)
    if "_x" not in text:
        return text
    unescaped = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
