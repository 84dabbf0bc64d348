"""Detect bursts of transactions per card across files, updating them as late events arrive."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from cardsentry.operators.frames import collect_distinct_dates
from cardsentry.operators.sequences import merge_sessions, sessionize_events
from cardsentry.schemas import COUNT, DATE, TEXT, TIMESTAMP, Table
from cardsentry.storage.warehouse import (
    Update,
    Warehouse,
    get_partition_days,
    read_parts,
)
from cardsentry.streaming.job import StreamJob, append_new_rows, stage_transactions

CARD_EVENTS = Table(
    "card_events",
    {"trans_id": TEXT, "card_num": TEXT, "trans_date": TIMESTAMP, "day": DATE},
    day_column="day",
)
CARD_RUNS = Table(
    "card_runs",
    {"card_num": TEXT, "run_start": TIMESTAMP, "run_end": TIMESTAMP, "events": COUNT},
    day_column="day",
)
CARD_BURSTS = Table(
    "card_bursts",
    {
        "card_num": TEXT,
        "burst_start": TIMESTAMP,
        "burst_end": TIMESTAMP,
        "events": COUNT,
    },
    day_column="day",
)


def card_bursts(
    warehouse: Warehouse,
    arrivals: DataFrame,
    max_gap: timedelta = timedelta(seconds=120),
    min_events: int = 5,
) -> StreamJob:
    """Build a job that tracks card sessions with at least ``min_events`` transactions.

    Consecutive events in a session are at most ``max_gap`` apart. Sessions are partitioned by start
    date; the rare ones spanning more than two calendar days go to the null partition. New events
    are merged with sessions in the partitions they could affect; no others are read or rewritten.
    """
    max_gap_days = math.ceil(max_gap / timedelta(days=1))
    start_day = col("run_start").cast(DATE)
    partition_day = when(datediff(col("run_end").cast(DATE), start_day) <= 1, start_day)

    def detect_bursts(update: Update, batch_df: DataFrame) -> None:
        events_df = (
            stage_transactions(update, batch_df)
            .dropna(subset=["trans_id", "card_num", "trans_date"])
            .withColumn("day", col("trans_date").cast(DATE))
        )
        new_parts = append_new_rows(
            update, CARD_EVENTS, events_df, collect_distinct_dates(events_df, "day")
        )
        affected_days = {
            None,
            *_expand_days(
                get_partition_days(new_parts),
                before=max_gap_days + 1,
                after=max_gap_days,
            ),
        }
        new_events_df = read_parts(update.spark, CARD_EVENTS, new_parts)
        new_sessions_df = sessionize_events(
            new_events_df, ["card_num"], "trans_date", max_gap
        )
        sessions_df = merge_sessions(
            update.read_days(CARD_RUNS, affected_days).union(new_sessions_df),
            ["card_num"],
            max_gap,
        )
        update.replace(
            CARD_RUNS, sessions_df.withColumn("day", partition_day), affected_days
        )
        bursts_df = update.read_days(CARD_RUNS, affected_days).filter(
            col("events") >= min_events
        )
        bursts_df = bursts_df.withColumn("day", partition_day).toDF(
            *CARD_BURSTS.columns, "day"
        )
        update.replace(CARD_BURSTS, bursts_df, affected_days)

    return StreamJob("card_bursts", warehouse, arrivals, detect_bursts)


def _expand_days(days: Iterable[date], before: int, after: int) -> set[date]:
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
