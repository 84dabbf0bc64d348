"""Built-in expressions on texts that several steps share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    regexp_extract_all,
    transform,
)

# Words are separated by ASCII white space only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, which unlike ``/`` stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if a lambda uses it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]
