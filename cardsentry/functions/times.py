"""Arithmetic on timestamps without a time zone.

Spark's ``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps that fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    extract,
    hour,
    lit,
    make_dt_interval,
    pmod,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_literal(day: date) -> Column:
    """Build a date literal. ``F.lit`` would convert it through the system time zone."""
    return expr(f"date'{day.isoformat()}'")


def time_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from the wall-clock time, dropping any time zone."""
    return expr(f"timestamp_ntz'{moment.replace(tzinfo=None).isoformat(' ')}'")


def epoch_micros(moment: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00:00."""
    elapsed = moment - time_literal(datetime(1970, 1, 1))
    return call_function("div", elapsed, expr("interval 1 microsecond"))


def whole_seconds(moment: Column) -> Column:
    """Round a timestamp half up to the nearest second."""
    shifted = moment + expr("interval 500 milliseconds")
    return shifted - make_dt_interval(secs=extract(lit("second"), shifted) % 1)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def time_bucket_start(micros: Column, bucket_micros: int) -> Column:
    """Floor epoch microseconds to the start of their time bucket of width ``bucket_micros``."""
    return micros - pmod(micros, lit(bucket_micros))
