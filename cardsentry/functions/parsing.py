"""Parse dates, timestamps and amounts from strings. Invalid input yields null, never an error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, regexp_replace, replace, trim, when

from cardsentry.functions.times import date_literal
from cardsentry.schemas import AMOUNT, DATE, TIMESTAMP

# Accepted formats. Spark's casts alone would also accept "1e3" or a timestamp without seconds.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{1,2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"

# Day zero for Excel serial dates.
EXCEL_EPOCH = date(1899, 12, 30)


def to_time(text: Column) -> Column:
    """Parse a string validated by ``is_time`` as a timestamp."""
    return trim(text).try_cast(TIMESTAMP)


def to_amount(text: Column) -> Column:
    """Parse a string validated by ``is_amount``, rounding half away from zero to three decimals."""
    return replace(trim(text), lit(","), lit(".")).try_cast(AMOUNT)


def is_time(text: Column) -> Column:
    """Check for a valid ``YYYY-MM-DD HH:MM:SS`` timestamp; the hour may have one digit."""
    return text.rlike(rf"\A *{TIMESTAMP_PATTERN} *\z") & to_time(text).isNotNull()


def is_amount(text: Column) -> Column:
    """Check for a plain number, with optional decimal comma or point, that fits ``AMOUNT``."""
    return text.rlike(rf"\A *{AMOUNT_PATTERN} *\z") & to_amount(text).isNotNull()


def normalise_time(text: Column) -> Column:
    """Reformat a leading ``DD.MM.YYYY`` as ``YYYY-MM-DD``."""
    return regexp_replace(
        text, r"\A( *)([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$1$4-$3-$2"
    )


def normalise_amount(text: Column) -> Column:
    """Strip thousands separators from amounts like ``1.046,40``; leave other strings unchanged."""
    is_grouped = text.rlike(r"\A *[+-]?[0-9]{1,3}(?:[ .][0-9]{3})++,[0-9]+ *\z")
    return when(
        is_grouped, regexp_replace(text, "(?<=[0-9])[ .](?=[0-9])", "")
    ).otherwise(text)


def iso_day(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast(DATE))


def serial_day(number: Column) -> Column:
    """Convert an Excel serial number to a date, dropping the fractional time of day."""
    days = number.try_cast("double").try_cast("int")
    in_range = days.between(
        (date.min - EXCEL_EPOCH).days, (date.max - EXCEL_EPOCH).days
    )
    return when(in_range, date_add(date_literal(EXCEL_EPOCH), days))
