"""Streaming version of the nightly job: updates the warehouse and reports as drop files arrive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsentry.functions.file_names import is_drop_file
from cardsentry.functions.times import date_literal
from cardsentry.operators.frames import collect_distinct_dates
from cardsentry.plans import corrections, loads, staging
from cardsentry.plans.nightly import record_latest_nights
from cardsentry.schemas import (
    DROP_BLACKLIST,
    DROP_FEEDS,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    LATE_FILES,
    Feed,
)
from cardsentry.session import run_parallel
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.sources.drops import TableSource
from cardsentry.storage.warehouse import Snapshot, Update, Warehouse, get_partition_days
from cardsentry.streaming import transactions
from cardsentry.streaming.folder import create_folder_job
from cardsentry.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Progress marker: a merged bank extract and the nights whose reports were written since that merge.
CURRENT_REPORTS = "current_reports"


def create_nightly_stream_job(
    warehouse: Warehouse,
    folder: DropFolder,
    bank: TableSource | None,
    run_time: Callable[[], datetime],
    files_per_batch: int,
) -> StreamJob:
    """Create a job that maintains the warehouse as if every file so far had arrived on time.

    Staging retains every night's terminal list and blacklist, because a late list changes the
    terminals of all later nights and a redelivered list replaces the previous one. Files for nights
    closed by the batch job stay in the folder and are recorded in ``LATE_FILES``. The bank's tables
    are merged whenever ``run_time`` changes.
    """

    def load_files(update: Update, files: DataFrame) -> None:
        _discard_unpublished_nights(update)
        before = update.frozen()
        files = _exclude_closed_nights(update, files)
        update.discard(DROP_TRANSACTIONS.staging)
        for feed in (DROP_TERMINALS, DROP_BLACKLIST):
            _remove_superseded_deliveries(update, feed, files)
        affected_nights = staging.stage_delivery(update, folder.read_files(files))
        record_latest_nights(update, affected_nights)
        if not affected_nights:
            return
        update.nights.update(affected_nights)
        terminal_merge_nights = _get_nights_from_earliest(
            update, _get_changed_nights(before, update, DROP_TERMINALS)
        )
        changes_df, *_ = run_parallel(
            update.spark,
            partial(
                transactions.load_staged,
                update,
                _filter_by_feed(files, DROP_TRANSACTIONS),
            ),
            partial(loads.merge_bank, update, bank, run_time()),
            partial(loads.merge_terminals, update, terminal_merge_nights),
            partial(
                loads.append_blacklist,
                update,
                _get_changed_nights(before, update, DROP_BLACKLIST),
            ),
        )
        _refresh_reports(
            before,
            update,
            _get_nights_from_earliest(update, affected_nights),
            changes_df,
        )

    warehouse.set_up()
    return create_folder_job(
        "nightly_deliveries", warehouse, folder, DROP_FEEDS, files_per_batch, load_files
    )


def _refresh_reports(
    before: Snapshot,
    update: Update,
    nights: Sequence[date],
    changes_df: DataFrame | None,
) -> None:
    """Rebuild each night's report once per merged bank extract, then correct it incrementally."""
    merged_extract = update.marks.get(loads.MERGED_EXTRACT)
    reported_extract, reported_nights = update.marks.get(CURRENT_REPORTS, (None, []))
    current_nights = (
        set(map(date.fromisoformat, reported_nights))
        if reported_extract == merged_extract
        else set()
    )
    if stale_nights := [night for night in nights if night not in current_nights]:
        loads.write_reports(update, stale_nights)
    corrections.correct_reports(
        before, update, sorted(current_nights.intersection(nights)), changes_df
    )
    update.marks[CURRENT_REPORTS] = merged_extract, sorted(
        map(date.isoformat, current_nights.union(nights))
    )


def _discard_unpublished_nights(update: Update) -> None:
    """Purge staged data for open nights the batch job rejected, since their files are reread."""
    last_closed = staging.closed_through(update) or date.min
    unpublished_nights = staging.get_attempted_nights(update) - update.nights
    staging.purge_nights(
        update, [night for night in unpublished_nights if night > last_closed]
    )


def _exclude_closed_nights(update: Update, files: DataFrame) -> DataFrame:
    if not (last_closed := staging.closed_through(update)):
        return files
    is_late = col("file_dt") <= date_literal(last_closed)
    for night in get_partition_days(update.append(LATE_FILES, files.filter(is_late))):
        log.warning("Drops for %s came after the night was closed; reload it.", night)
    return files.filter(~is_late)


def _remove_superseded_deliveries(update: Update, feed: Feed, files: DataFrame) -> None:
    redelivered_files = _filter_by_feed(files, feed).filter(col("delivery") > 1)
    if nights := collect_distinct_dates(redelivered_files):
        retained_df = update.read_days(feed.traced_staging, nights).join(
            redelivered_files, "path", "left_anti"
        )
        update.discard(feed.staging, nights)
        update.add(feed.staging, update.write(feed.traced_staging, retained_df))


def _filter_by_feed(files: DataFrame, feed: Feed) -> DataFrame:
    return files.filter(is_drop_file(col("path"), feed))


def _get_changed_nights(before: Snapshot, after: Snapshot, feed: Feed) -> list[date]:
    return get_partition_days(
        {*before.parts_of(feed.staging)} ^ {*after.parts_of(feed.staging)}
    )


def _get_nights_from_earliest(snapshot: Snapshot, nights: Sequence[date]) -> list[date]:
    """Return all warehouse nights on or after the earliest of ``nights``."""
    return sorted(night for night in snapshot.nights if nights and night >= min(nights))
