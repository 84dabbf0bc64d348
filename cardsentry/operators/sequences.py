"""Time-ordered window operations per key that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from cardsentry.functions.times import epoch_micros, time_bucket_start
from cardsentry.session import task_count

# Blocks are hash-partitioned across tasks, so more blocks give a more even distribution.
BLOCKS_PER_TASK = 4


def with_overlapping_spans(
    events: DataFrame, span_micros: int, lookback_micros: int
) -> DataFrame:
    """Bucket rows into time spans by ``micros``, so that a window can be partitioned by span.

    A row within ``lookback_micros`` of the next span is duplicated into it, with ``is_own`` false.
    """
    own_span, overlap_span = (
        time_bucket_start(col("micros") + offset, span_micros)
        for offset in (0, lookback_micros)
    )
    spans = explode(array_distinct(array(own_span, overlap_span)))
    return events.withColumn("span", spans).withColumn(
        "is_own", col("span") == own_span
    )


def sessionize_events(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions with ``run_start``, ``run_end`` and ``events``.

    Consecutive events in a session are at most ``max_gap`` apart. Events in the same time bucket of
    that width always share a session, so they are pre-aggregated before sorting. This limits each
    key to one row per bucket.
    """
    time_bucket = time_bucket_start(
        epoch_micros(col(time_col)), max(1, max_gap // timedelta(microseconds=1))
    )
    partial_sessions = events.groupBy(*keys, time_bucket).agg(
        F.min(time_col).alias("run_start"),
        F.max(time_col).alias("run_end"),
        count("*").alias("events"),
    )
    return merge_sessions(partial_sessions, keys, max_gap)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge sessions of the same key that overlap or are at most ``max_gap`` apart."""
    key_window = Window.partitionBy(*keys).orderBy("run_start")
    latest_end = F.max("run_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("is_apart", col("run_start") > latest_end + max_gap)
        .withColumn("run", count_if("is_apart").over(key_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("events").alias("events"),
        )
        .drop("run")
    )


def find_consecutive_matches(
    df: DataFrame, key: str, length: int, is_match: Callable[[list[Column]], Column]
) -> DataFrame:
    """Find matching sequences of ``length`` consecutive rows per key, as ``first`` and ``last``.

    Rows must be distinct, and are sorted by the non-key columns in column order. ``is_match``
    receives them as structs, oldest first.

    Rows are range-partitioned into equal-sized blocks regardless of key boundaries, so the load is
    balanced even if the data is skewed toward one key or timestamp. A match that crosses a block
    boundary contains only rows at the edges of their blocks, and is found by a second window over
    just those rows. The result does not depend on the block boundaries.
    """
    sort_columns = [key, *(name for name in df.columns if name != key)]
    recent = col("recent")
    is_edge = col("is_edge")

    def get_recent_rows(window: WindowSpec) -> Column:
        preceding_rows = (
            lag("row", offset).over(window) for offset in range(length - 1, 0, -1)
        )
        return array(*preceding_rows, col("row"))

    sequence = [recent[index] for index in range(length)]
    matches = (sequence[0][key] == sequence[-1][key]) & is_match(sequence)
    block_window = Window.partitionBy("block").orderBy(*sort_columns)
    ends_block = lead("block", length - 1).over(block_window).isNull()
    cross_block_window = Window.partitionBy(key, when(~is_edge, col("block"))).orderBy(
        *sort_columns
    )
    return (
        df.repartitionByRange(
            BLOCKS_PER_TASK * task_count(df.sparkSession), *sort_columns
        )
        .withColumns({"block": spark_partition_id(), "row": struct(*sort_columns)})
        .withColumns(
            {"recent": get_recent_rows(block_window), "ends_block": ends_block}
        )
        .withColumn("is_edge", sequence[0].isNull() | col("ends_block"))
        .filter(is_edge | matches)
        .withColumn(
            "recent",
            when(sequence[0].isNull(), get_recent_rows(cross_block_window)).otherwise(
                recent
            ),
        )
        .filter(matches)
        .select(sequence[0].alias("first"), sequence[-1].alias("last"))
    )
