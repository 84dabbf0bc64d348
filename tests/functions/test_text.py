"""Tests for string width checks, passport number normalization and drop file names."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import when

from cardsentry.functions import file_names, text
from cardsentry.schemas import DROP_FEEDS
from tests.support import evaluate_column_function


def test_width_counts_characters_excluding_trailing_spaces(spark):
    expected = {"abc": False, "abc  ": False, "ёж𝄞": False, " abc": True, "abc\t": True}
    assert (
        evaluate_column_function(
            spark, lambda value: text.exceeds_width(value, 3), expected
        )
        == expected
    )


def test_passport_normalization_restores_space_and_leading_zeros(spark):
    expected = dict.fromkeys(
        ["0012 034500", "0012034500", " 12 034 500"], "0012 034500"
    )
    expected |= dict.fromkeys(["00120345000", "0012-034500", " "])
    assert (
        evaluate_column_function(spark, text.usual_passport_form, expected) == expected
    )


def test_drop_files_require_exact_name_and_valid_date(spark):
    def parse_drop_date(path):
        return when(
            file_names.is_drop_file(path, *DROP_FEEDS), file_names.file_date(path)
        )

    expected = {
        "transactions_29022024.txt": date(2024, 2, 29),
        "office_01012020/passport_blacklist_04032024.xlsx": date(2024, 3, 4),
        "a/b/terminals_31122023.xlsx": date(2023, 12, 31),
        "terminals_31022024.xlsx": None,
        "terminals_01010000.xlsx": None,
        "terminals_4032024.xlsx": None,
        "terminals_04032024.txt": None,
        "Terminals_04032024.xlsx": None,
        "~$terminals_04032024.xlsx": None,
        "terminals_04032024.xlsx\n": None,
        "terminals_04032024.xlsx/notes.txt": None,
        "transactions_04032024.txt.part": None,
    }
    assert evaluate_column_function(spark, parse_drop_date, expected) == expected


def test_backup_path_uses_archive_under_parent_folder(spark):
    expected = {
        "transactions_04032024.txt": "archive/transactions_04032024finished.txt.backup",
        "a.b/terminals_04032024.xlsx": "a.b/archive/terminals_04032024finished.xlsx.backup",
    }
    assert evaluate_column_function(spark, file_names.backup_path, expected) == expected
