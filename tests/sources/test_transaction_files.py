"""Test transaction file parsing with synthetic edge cases and malformed lines."""

from __future__ import annotations

from datetime import date

import pytest

from cardsentry.schemas import DROP_TRANSACTIONS, INBOX_FILES, TRANSACTION_COLUMNS
from cardsentry.sources.drop_folder import DropFolder, parse_contents
from cardsentry.sources.transaction_files import TOO_MANY_FIELDS
from tests.support import (
    to_multiset,
    get_final_plan,
    make_df,
    collect_tuples,
    write_files,
)

NIGHT = date(2024, 3, 4)
FILE_NAME = "transactions_04032024.txt"

# Case name -> (file content, expected fields of each row).
CASES = {
    "mark and CRLF": ("﻿id;date\r\n007; a ;NaN\r\n".encode(), [["007", " a ", "NaN"]]),
    "no last line end": (b"header\n1;2;3;4;5;6;7", [list("1234567")]),
    "header like a row": (b"1;2\n1;2\n1;2\n", [["1", "2"]] * 2),
    "empty header": (b"\n1\n", [["1"]]),
    "empty and blank lines": (b"header\n\n\r\n \n;;\n", [[" "], []]),
    "quotes": (
        b'header\n"a;b";"say ""hi""";"";5" disk\n',
        [["a;b", 'say "hi"', None, '5" disk']],
    ),
    "open quote": (b'header\n"a;b\nc\n', [['"a', "b"], ["c"]]),
    "backslash": (b'header\n"a\\";b\n', [["a\\", "b"]]),
    "invalid bytes": (b"header\n\xff1\n", [["�1"]]),
    "only a header": (b"1;2;3;4;5;6;7;8", []),
    "no bytes": (b"", []),
}


@pytest.fixture(params=["table of contents", "folder"])
def read(request, spark, tmp_path):
    def read_files(files: dict[str, bytes]):
        if request.param == "folder":
            drop_folder = DropFolder(spark, write_files(tmp_path, files))
            return drop_folder.read([NIGHT]).rows[DROP_TRANSACTIONS]
        files_df = make_df(spark, INBOX_FILES, "path content", *files.items())
        return parse_contents(files_df, DROP_TRANSACTIONS)

    return read_files


def test_parses_lines_into_raw_fields(read):
    df = read({f"{case}/{FILE_NAME}": content for case, (content, _) in CASES.items()})
    assert to_multiset(
        df, "path", "file_dt", "problem", *TRANSACTION_COLUMNS
    ) == to_multiset(
        (f"{case}/{FILE_NAME}", NIGHT, None, *(fields + [None] * 7)[:7])
        for case, (_, expected_rows) in CASES.items()
        for fields in expected_rows
    )


def test_lines_with_too_many_fields_are_flagged_and_preserved(read):
    lines = ["1;2;3;4;5;6;7;", '"x";' * 30_000]
    df = read({FILE_NAME: "\n".join(["header", *lines]).encode()})
    assert to_multiset(df, "problem", "line") == to_multiset(
        (TOO_MANY_FIELDS, line) for line in lines
    )


def test_multi_partition_read_drops_only_header_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    ids = [f"{n:05}" for n in range(3000)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    input_dir = write_files(tmp_path, {FILE_NAME: "\n".join(["header", *ids]).encode()})
    df = DropFolder(session, input_dir).read([NIGHT]).rows[DROP_TRANSACTIONS]
    assert sorted(trans_id for (trans_id,) in collect_tuples(df, "trans_id")) == ids
    assert "Exchange" not in get_final_plan(df)
