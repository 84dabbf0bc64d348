"""Pre-publish data quality gates. Each records its failures and returns the nights it blocks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
)

from cardsentry.functions.file_names import parent_folder, is_drop_file
from cardsentry.functions.times import date_literal
from cardsentry.operators.frames import union_all
from cardsentry.plans import staging
from cardsentry.schemas import (
    BANK_FEEDS,
    DROP_FEEDS,
    HELD_NIGHTS,
    LOADED_FILES,
    REFUSED_NIGHTS,
    UNREADABLE_INPUT,
)
from cardsentry.storage.warehouse import Snapshot, Update, get_partition_days

EARLIER_NIGHT_HELD = "missing file"
BEHIND_ANOTHER = "an earlier night is held"


def reject_invalid_drops(update: Update, nights: Sequence[date]) -> list[date]:
    """Reject the nights that have any quarantined rows or files."""
    quarantines = [(feed.name, feed.rejects, "bad_columns") for feed in DROP_FEEDS]
    quarantines.append(("files", UNREADABLE_INPUT, "problem"))
    failures = (
        update.read_days(table, nights).select(
            *_rejection_columns(feed_name, reason_col), "file_dt"
        )
        for feed_name, table, reason_col in quarantines
    )
    return _reject_nights(update, union_all(failures))


def reject_invalid_extract(update: Update, nights: Sequence[date]) -> list[date]:
    """Reject all the given nights if any row of the bank extract is quarantined."""
    failures = (
        update.read(feed.rejects).select(*_rejection_columns(feed.name, "bad_columns"))
        for feed in BANK_FEEDS
    )
    return _reject_nights(
        update, union_all(failures).withColumn("file_dt", _explode_dates(nights))
    )


def hold_incomplete(
    update: Update, nights: Sequence[date], has_earlier_hold: bool
) -> list[date]:
    """Hold the nights from the first that lacks a file or has an unreadable workbook.

    An office that delivers any file of a night owes all three. Nothing of a held night stays
    staged.
    """
    failure_parts = update.write(
        HELD_NIGHTS, _find_missing_or_unreadable_files(update, nights)
    )
    hold_from = (
        date.min
        if has_earlier_hold
        else min(get_partition_days(failure_parts), default=date.max)
    )
    held_nights = [night for night in nights if night >= hold_from]
    staging.purge_nights(update, held_nights)
    update.add(HELD_NIGHTS, failure_parts)
    if complete_held_nights := sorted(
        {*held_nights} - {*get_partition_days(failure_parts)}
    ):
        reason = update.spark.sql(
            f"select null folder, null feed, '{BEHIND_ANOTHER}' problem"
        )
        update.append(
            HELD_NIGHTS,
            reason.withColumn("file_dt", _explode_dates(complete_held_nights)),
        )
    return held_nights


def find_blocking_offices(snapshot: Snapshot) -> DataFrame:
    """Return the ``folder`` and ``file_dt`` of the offices that are causing nights to be held."""
    return snapshot.read(HELD_NIGHTS).select("folder", "file_dt").dropna().distinct()


def _find_missing_or_unreadable_files(
    snapshot: Snapshot, nights: Sequence[date]
) -> DataFrame:
    path = col("path")
    feed_name = coalesce(
        *(when(is_drop_file(path, feed), feed.name) for feed in DROP_FEEDS)
    )
    folder = parent_folder(path).alias("folder")
    expected_feeds = lit([feed.name for feed in DROP_FEEDS])
    missing_files = (
        snapshot.read_days(LOADED_FILES, nights)
        .groupBy(folder, "file_dt")
        .agg(array_except(expected_feeds, collect_set(feed_name)).alias("absent"))
        .select("folder", explode("absent"), lit(EARLIER_NIGHT_HELD), "file_dt")
    )
    unreadable_files = snapshot.read_days(UNREADABLE_INPUT, nights).filter(
        col("line").isNull()
    )
    return unreadable_files.select(
        folder, feed_name.alias("feed"), "problem", "file_dt"
    ).union(missing_files)


def _rejection_columns(feed_name: str, reason_col: str) -> tuple[Column, Column]:
    return lit(feed_name).alias("feed"), col(reason_col).alias("reason")


def _explode_dates(dates: Sequence[date]) -> Column:
    return explode(array(*map(date_literal, dates)))


def _reject_nights(update: Update, failures: DataFrame) -> list[date]:
    failure_counts = failures.groupBy(failures.columns).agg(
        count("*").alias("row_count")
    )
    rejected_nights = get_partition_days(update.append(REFUSED_NIGHTS, failure_counts))
    update.discard(LOADED_FILES, rejected_nights)
    return rejected_nights
