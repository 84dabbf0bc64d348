"""Streaming jobs that maintain current terminal attributes and hourly transaction totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from cardsentry.functions.times import hour_start
from cardsentry.operators.frames import collect_distinct_dates
from cardsentry.operators.terminals import upsert_latest
from cardsentry.schemas import (
    COUNT,
    DATE,
    DROP_TERMINALS,
    REJECT,
    TERMINAL_COLUMNS,
    TEXT,
    TIMESTAMP,
    TOTAL,
    TRANSACTION_COLUMNS,
    Table,
)
from cardsentry.session import run_parallel
from cardsentry.storage.warehouse import (
    Update,
    Warehouse,
    get_partition_days,
    read_parts,
)
from cardsentry.streaming.job import (
    StreamJob,
    append_new_rows,
    stage_batch,
    stage_transactions,
)

CURRENT_TERMINALS = Table(
    "current_terminals", {**TERMINAL_COLUMNS, "first_listed": DATE, "last_listed": DATE}
)

HOURLY_MEASURES = {"transactions": COUNT, "rejected": COUNT, "total_amt": TOTAL}
HOURLY_TOTALS = Table(
    "terminal_hourly",
    {"terminal": TEXT, "hour_start": TIMESTAMP, **HOURLY_MEASURES},
    day_column="day",
)
COUNTED_TRANSACTIONS = Table(
    "terminal_hourly_counted", {**TRANSACTION_COLUMNS, "day": DATE}, day_column="day"
)
LATE_TRANSACTIONS = Table(
    "rej_late_transactions",
    {**TRANSACTION_COLUMNS, "file_dt": DATE},
    day_column="file_dt",
)


def current_terminals(warehouse: Warehouse, arrivals: DataFrame) -> StreamJob:
    """Upsert one row per terminal from incoming lists. Older lists never overwrite newer ones."""

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        terminals_df = stage_batch(update, DROP_TERMINALS, batch_df)
        update.replace(
            CURRENT_TERMINALS,
            upsert_latest(update.read(CURRENT_TERMINALS), terminals_df),
        )

    return StreamJob("current_terminals", warehouse, arrivals, upsert_batch)


def hourly_totals(
    warehouse: Warehouse, arrivals: DataFrame, max_days_late: int = 3
) -> StreamJob:
    """Aggregate distinct transactions by terminal and hour.

    Lateness is measured against each row's own file date rather than a watermark, so file arrival
    order does not affect which rows are rejected as late.
    """

    def aggregate_batch(update: Update, batch_df: DataFrame) -> None:
        rows = (
            stage_transactions(update, batch_df)
            .dropna(subset=["trans_id", "trans_date", "terminal"])
            .withColumn("day", col("trans_date").cast(DATE))
        )
        is_late = datediff("file_dt", "day") > max_days_late
        run_parallel(
            update.spark,
            partial(update.append, LATE_TRANSACTIONS, rows.filter(is_late)),
            partial(_update_hourly_totals, update, rows.filter(~is_late)),
        )

    return StreamJob("terminal_hourly", warehouse, arrivals, aggregate_batch)


def _update_hourly_totals(update: Update, rows: DataFrame) -> None:
    new_parts = append_new_rows(
        update, COUNTED_TRANSACTIONS, rows, collect_distinct_dates(rows, "day")
    )
    days = get_partition_days(new_parts)
    increments_df = read_parts(update.spark, COUNTED_TRANSACTIONS, new_parts).select(
        "terminal",
        hour_start(col("trans_date")).alias("hour_start"),
        lit(1).alias("transactions"),
        col("oper_result").eqNullSafe(REJECT).cast("int").alias("rejected"),
        col("amt").alias("total_amt"),
    )
    totals_df = (
        update.read_days(HOURLY_TOTALS, days)
        .unionByName(increments_df)
        .groupBy("terminal", "hour_start")
        .agg(*(F.sum(measure).alias(measure) for measure in HOURLY_MEASURES))
    )
    update.replace(
        HOURLY_TOTALS, totals_df.withColumn("day", col("hour_start").cast(DATE)), days
    )
