"""Tests for timestamp arithmetic in a session time zone with a DST gap (2024-03-10 02:00-03:00)."""

from __future__ import annotations

from datetime import datetime, timedelta

from cardsentry.functions import times
from cardsentry.schemas import COUNT, TIMESTAMP
from tests.support import evaluate_column_function

TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 59, 59, 500_000),
    datetime(2024, 3, 10, 2, 30, 0, 499_999),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2024, 2, 26),
]


def test_half_a_second_rounds_up(spark):
    expected = {
        ts: (ts + timedelta(seconds=0.5)).replace(microsecond=0) for ts in TIMESTAMPS
    }
    assert (
        evaluate_column_function(spark, times.whole_seconds, TIMESTAMPS, TIMESTAMP)
        == expected
    )


def test_hour_start_truncates_to_wall_clock_hour(spark):
    expected = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS}
    assert (
        evaluate_column_function(spark, times.hour_start, TIMESTAMPS, TIMESTAMP)
        == expected
    )


def test_epoch_micros_uses_wall_clock_time(spark):
    timestamps = [*TIMESTAMPS, datetime.min, datetime.max]
    expected = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert (
        evaluate_column_function(spark, times.epoch_micros, timestamps, TIMESTAMP)
        == expected
    )


def test_time_bucket_start_rounds_down_including_negative_times(spark):
    expected = {-11: -20, -10: -10, -1: -10, 0: 0, 9: 0, 10: 10}
    assert (
        evaluate_column_function(
            spark, lambda col: times.time_bucket_start(col, 10), expected, COUNT
        )
        == expected
    )
