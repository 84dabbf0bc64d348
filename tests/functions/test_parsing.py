"""Tests for validating and parsing timestamp, amount and date strings."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import when

from cardsentry.functions import parsing
from tests.support import evaluate_column_function


def test_parses_timestamps(spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2024-02-26 5:00:05  ": datetime(2024, 2, 26, 5, 0, 5),
        # This hour falls in a DST gap in the session time zone.
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-02-29 10:00:00": None,
        "2024-02-26 24:00:00": None,
        "2024-02-26 10:00:60": None,
        "2024-02-26 10:00": None,
        "2024-02-26T10:00:00": None,
        "2024-02-26 10:00:00.5": None,
        "2024-02-26 10:00:00\n": None,
        "2024-2-26 10:00:00": None,
        "0000-01-01 00:00:00": None,
        "": None,
    }
    actual = evaluate_column_function(
        spark, lambda col: when(parsing.is_time(col), parsing.to_time(col)), expected
    )
    assert actual == expected


def test_parses_amounts(spark):
    expected = {
        "12,5": Decimal("12.5"),
        " +0012.50 ": Decimal("12.5"),
        "-12,3455": Decimal("-12.346"),
        "0,0005": Decimal("0.001"),
        "99999,9994": Decimal("99999.999"),
        "99999,9995": None,
        "-100000": None,
        "1 000,00": None,
        "1,000.00": None,
        "12,": None,
        ",5": None,
        "1e3": None,
        "١٢": None,
        "\t12": None,
        "NaN": None,
        "": None,
    }
    actual = evaluate_column_function(
        spark,
        lambda col: when(parsing.is_amount(col), parsing.to_amount(col)),
        expected,
    )
    assert actual == expected


def test_parses_iso_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-30": None,
        "2024-2-9": None,
        "2024-02-29 ": None,
        "29.02.2024": None,
    }
    assert evaluate_column_function(spark, parsing.iso_day, expected) == expected


def test_parses_excel_serial_dates(spark):
    expected = {
        "45355": date(2024, 3, 4),
        "45355.99": date(2024, 3, 4),
        "0": date(1899, 12, 30),
        "99999999": None,
        "1e30": None,
    }
    assert evaluate_column_function(spark, parsing.serial_day, expected) == expected
