"""Row-level validation that separates loadable rows from those that would fail a load."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from cardsentry.functions.parsing import is_amount, is_time, to_amount, to_time
from cardsentry.functions.text import card_key, exceeds_width
from cardsentry.schemas import DROP_TRANSACTIONS, Feed

# String columns that must also parse as another type.
FORMAT_CHECKS = {DROP_TRANSACTIONS: {"trans_date": is_time, "amt": is_amount}}


@cache
def _violation_conditions(feed: Feed) -> dict[str, Column]:
    conditions = {}
    for name, width in feed.widths.items():
        value = col(name)
        is_invalid = exceeds_width(value, width)
        if is_parseable := FORMAT_CHECKS.get(feed, {}).get(name):
            is_invalid |= ~is_parseable(value)
        conditions[name] = value.isNotNull() & is_invalid
    return conditions


def is_malformed(feed: Feed) -> Column:
    """Return whether a string is too long or a timestamp or amount is unparseable. Nulls pass."""
    return reduce(or_, _violation_conditions(feed).values())


def well_formed(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that pass validation."""
    return df.filter(~is_malformed(feed))


def validate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``bad_columns``: the comma-separated invalid column names, or null for a valid row."""
    bad_columns = concat_ws(
        ",",
        *(
            when(is_invalid, name)
            for name, is_invalid in _violation_conditions(feed).items()
        ),
    )
    annotated = df.withColumn("bad_columns", bad_columns)
    return annotated.withColumn("bad_columns", nullif("bad_columns", lit("")))


def cast_transactions(df: DataFrame) -> DataFrame:
    """Cast the string columns of valid transactions to the fact table's types."""
    return df.withColumns(
        {
            "trans_date": to_time(col("trans_date")),
            "amt": to_amount(col("amt")),
            "card_num": card_key(),
        }
    )
