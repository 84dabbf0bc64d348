"""String expressions for length checks, card numbers, passport numbers and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    overlay,
    replace,
    rtrim,
    when,
)


def stored_length(text: Column | str) -> Column:
    """Return the length excluding trailing spaces, which do not count towards a column's width."""
    return length(rtrim(text))


def exceeds_width(text: Column | str, width: int) -> Column:
    """Check if the string exceeds ``width``. The byte length check avoids decoding most values."""
    return (octet_length(text) > width) & (stored_length(text) > width)


def card_key() -> Column:
    """Right-trim ``card_num`` for comparison and display, as some systems pad it with spaces."""
    return rtrim("card_num").alias("card_num")


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces, returning null if the result is empty."""
    return nullif(replace(text, lit(" ")), lit(""))


def usual_passport_form(text: Column) -> Column:
    """Format a passport number of up to ten digits as ``0012 345678``; otherwise return null.

    Restores the leading zeros that numeric spreadsheet cells drop.
    """
    digits = remove_spaces(text)
    formatted = overlay(lpad(digits, 10, "0"), lit(" "), pos=5, len=0)
    return when(digits.rlike(r"\A[0-9]{1,10}\z"), formatted)


def full_name() -> Column:
    """Join last name, first name and patronymic with spaces; return null if any part is null."""
    space = lit(" ")
    return concat("last_name", space, "first_name", space, "patronymic")
