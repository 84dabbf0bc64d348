"""Staging: validate incoming rows and route them to the staging or quarantine tables.

Both outputs come from a single read of the source, so concurrent changes to a database or directory
cannot duplicate a row across tables or lose it.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsentry.operators import validation
from cardsentry.operators.frames import collect_distinct_dates
from cardsentry.schemas import (
    DROP_FEEDS,
    HELD_NIGHTS,
    LATE_FILES,
    LOADED_FILES,
    REFUSED_NIGHTS,
    UNREADABLE_INPUT,
    Feed,
    Table,
)
from cardsentry.session import run_parallel
from cardsentry.sources.drops import Delivery
from cardsentry.storage.warehouse import Part, Snapshot, Update, get_partition_days

# Progress marker: the latest published night whose rows have been cleared from staging.
CLOSED_THROUGH = "closed_through"

# The staging, quarantine and audit tables written by an attempt to load a night.
INGESTION_TABLES = (
    *(table for feed in DROP_FEEDS for table in (feed.staging, feed.rejects)),
    *(LOADED_FILES, LATE_FILES, UNREADABLE_INPUT, REFUSED_NIGHTS, HELD_NIGHTS),
)


def stage_feed(update: Update, feed: Feed, rows: DataFrame) -> list[date]:
    """Overwrite the feed's staging table, and its reject partitions for the nights in ``rows``.

    Returns those nights. Bank tables are not partitioned by night, so all their rejects are replaced.
    """
    parts_by_table = _validate_and_write(update, feed, rows)
    nights = get_partition_days(chain(*parts_by_table.values()))
    clear(update, feed)
    update.discard(feed.rejects, nights if feed.day_column else None)
    for table, parts in parts_by_table.items():
        update.add(table, parts)
    return nights


def stage_more(update: Update, feed: Feed, rows: DataFrame) -> None:
    """Append rows to the staging and quarantine tables, for nights that arrive incrementally."""
    for table, parts in _validate_and_write(update, feed, rows).items():
        update.add(table, parts)


def stage_delivery(update: Update, delivery: Delivery) -> list[date]:
    """Run ``stage_more`` for every feed, record the files read, and return their nights."""

    def record_files() -> list[Part]:
        return (
            []
            if delivery.files is None
            else update.append(LOADED_FILES, delivery.files)
        )

    feed_tasks = (
        partial(stage_more, update, feed, rows) for feed, rows in delivery.rows.items()
    )
    loaded_file_parts, *_ = run_parallel(update.spark, record_files, *feed_tasks)
    return get_partition_days(loaded_file_parts)


def quarantine_rejects(update: Update, feed: Feed, rows: DataFrame) -> None:
    """Overwrite a drop feed's reject partitions for the nights in ``rows``, without staging."""
    malformed = _validate_rows(rows.filter(validation.is_malformed(feed)), feed)
    update.replace(feed.rejects, malformed, collect_distinct_dates(rows))


def clear(update: Update, feed: Feed) -> None:
    """Truncate the feed's staging table. Published nights can then no longer be loaded from it."""
    update.discard(feed.staging)
    if feed in DROP_FEEDS and update.nights:
        update.marks[CLOSED_THROUGH] = max(update.nights).isoformat()


def get_attempted_nights(snapshot: Snapshot) -> set[date]:
    """Return the nights that have any staging, quarantine or audit data."""
    return {night for table in INGESTION_TABLES for night in snapshot.days(table)}


def purge_nights(update: Update, nights: Collection[date]) -> None:
    """Drop the staging, quarantine and audit partitions for the given nights."""
    for table in INGESTION_TABLES:
        update.discard(table, nights)


def closed_through(snapshot: Snapshot) -> date | None:
    """Return the latest night that no longer accepts late-arriving files, if any."""
    marker = snapshot.marks.get(CLOSED_THROUGH)
    return date.fromisoformat(marker) if marker else None


def _validate_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    if "path" not in rows.columns:
        rows = rows.withColumn("path", lit(None))
    return validation.validate_rows(rows, feed)


def _validate_and_write(
    update: Update, feed: Feed, rows: DataFrame
) -> dict[Table, list[Part]]:
    routes = {feed.rejects: col("bad_columns").isNotNull(), feed.staging: lit(True)}
    if "problem" in rows.columns:
        routes = {UNREADABLE_INPUT: col("problem").isNotNull(), **routes}
    return update.write_routed(feed.name, _validate_rows(rows, feed), routes)
