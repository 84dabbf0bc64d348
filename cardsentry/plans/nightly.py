"""The nightly job: stage, merge, append, report, publish, and only then mark drops as processed."""

from __future__ import annotations

import logging
from bisect import bisect
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import Enum
from functools import partial
from itertools import groupby

from cardsentry.operators import facts
from cardsentry.plans import gates, loads, staging
from cardsentry.schemas import DROP_FEEDS
from cardsentry.sources.drops import DropSource, TableSource
from cardsentry.storage.scratch import scratch_scope
from cardsentry.storage.warehouse import Snapshot, Update, Warehouse

log = logging.getLogger(__name__)

# Progress marker: the nights whose drops must be marked as processed after this publish.
LATEST_NIGHTS = "latest_nights"
# Progress marker: the pending nights for which the bank extract has already been merged.
BACKLOG = "backlog"


class LoadStep(Enum):
    """Steps of a nightly load, each of which leaves a different state if the job is interrupted."""

    WRITTEN = "written"
    PUBLISHED = "published"
    MARKED = "marked as processed"
    REFUSED = "refused"
    HELD = "held"


def log_step(night: date, step: LoadStep) -> None:
    log.info("Night %s: %s", night, step.value)


@dataclass(frozen=True)
class NightlyJob:
    """Loads nightly file drops into a warehouse. Safe to interrupt and restart at any point.

    Attributes:
        warehouse: The target warehouse, initialised on first use.
        drops: The source of the nightly file drops.
        bank: The source of cards, accounts and clients. If None, these dimensions are unchanged.
        strict: Whether a single invalid drop row or file rejects the whole night, which then stays
            pending. Otherwise the invalid input is only quarantined.
        strict_bank: Whether a single malformed client, account or card rejects the nights that the
            extract covers. Otherwise it is quarantined, and its dimension keeps the old values.
        hold_incomplete: Whether a missing file or unreadable workbook puts its night, and all
            later ones, on hold until the office delivers it or is exempted.
        nights_per_pass: Maximum number of backlog nights batched into one pass over the fact table.
            Each night is still published separately.
        on_step: Progress callback, invoked for each night at each load step.
    """

    warehouse: Warehouse
    drops: DropSource
    bank: TableSource | None = None
    strict: bool = False
    strict_bank: bool = False
    hold_incomplete: bool = False
    nights_per_pass: int = 14
    on_step: Callable[[date, LoadStep], None] = log_step

    def run_night(self, night: date, run_time: datetime) -> bool:
        """Load one night unless it is already loaded. Return False if it was rejected or held."""
        if night in self._resume():
            return True
        return self._work_off([night], run_time, facts.new_in_night)[night]

    def catch_up(self, run_time: datetime) -> dict[date, bool]:
        """Load all pending nights in date order, and return whether each was published.

        The bank extract is merged once for the whole backlog, even across restarts.
        """
        return self._work_off(self.unfinished_nights(), run_time, facts.new_in_backlog)

    def reload(self, since: date, run_time: datetime) -> list[date]:
        """Reload the published nights from ``since`` onwards, plus any pending nights in between.

        Use this for late-arriving files, a rejected night, or nights blocked by a null id. Each of
        these also affects later nights, so they are replaced together. No night is rejected or
        held, as a publish cannot be undone. The bank extract is merged only if it never has been.
        """
        finished = [night for night in self._resume() if night >= since]
        until = max(finished, default=since)
        skipped = (
            n for n in self.drops.waiting_nights(any_drop=True) if since <= n <= until
        )
        nights = sorted({*finished, *skipped})
        update = self.warehouse.update()
        if not nights:
            return []
        self.drops.offer_again(nights, update)
        with scratch_scope(update.spark):
            self._stage(update, nights)
            bank = None if loads.MERGED_EXTRACT in update.marks else self.bank
            loads.load_nights(update, nights, bank, run_time)
        self._publish(update, nights)
        return nights

    def unfinished_nights(self) -> list[date]:
        """Return the pending nights that are not yet loaded, in date order."""
        finished = self._resume()
        pending = self.drops.waiting_nights(any_drop=self.hold_incomplete)
        for night in self.drops.waiting_nights(any_drop=True) if finished else ():
            if night in finished:
                log.warning(
                    "Drops for %s came after the night was published; reload it.", night
                )
        return [night for night in pending if night not in finished]

    def _resume(self) -> set[date]:
        """Recover from any interrupted run, and return the published nights."""
        self.warehouse.set_up()
        mark_latest_processed(self.warehouse, self.drops)
        return self.warehouse.snapshot().nights

    def _work_off(
        self, pending: list[date], run_time: datetime, id_check: loads.IdCheck
    ) -> dict[date, bool]:
        snapshot, held = self.warehouse.snapshot(), []
        for is_resumed, group in groupby(
            pending, key=_get_backlog(snapshot).__contains__
        ):
            job = replace(self, bank=None) if is_resumed else self
            backlog = list(group)
            for nights in batch_nights(backlog, snapshot.nights, self.nights_per_pass):
                held += job._load(
                    nights, backlog, run_time, id_check, is_behind=bool(held)
                )
        published = self.warehouse.snapshot().nights
        return {night: night in published for night in pending}

    def _load(
        self,
        nights: list[date],
        backlog: list[date],
        run_time: datetime,
        id_check: loads.IdCheck,
        is_behind: bool,
    ) -> list[date]:
        """Load one batch of consecutive backlog nights, and return those put on hold."""
        update = self.warehouse.update()
        if any(published_night > nights[0] for published_night in update.nights):
            log.warning(
                "Reports after %s will lack its rows until it is reloaded.", nights[0]
            )
        with scratch_scope(update.spark):
            self._stage(update, nights)
            held = (
                gates.hold_incomplete(update, nights, is_behind)
                if self.hold_incomplete
                else []
            )
            accepted = self._admit(
                update, [n for n in nights if n not in held], run_time
            )
            if accepted:
                loads.load_nights(update, accepted, self.bank, run_time, id_check)
        rejected = [night for night in nights if night not in accepted + held]
        for night in accepted:
            remaining = {n for n in backlog if n > night and n not in rejected}
            _record_backlog(update, (_get_backlog(update) | remaining) - {night})
            self._publish(update, [night])
        if rejected or held:
            _record_backlog(update, _get_backlog(update).difference(rejected))
            update.publish()
            self._announce(rejected, LoadStep.REFUSED)
            self._announce(held, LoadStep.HELD)
        return held

    def _admit(
        self, update: Update, nights: list[date], run_time: datetime
    ) -> list[date]:
        """Apply the enabled data quality checks, and return the staged nights that pass."""
        rejected = gates.reject_invalid_drops(update, nights) if self.strict else []
        accepted = [night for night in nights if night not in rejected]
        if accepted and self.strict_bank:
            if not loads.merge_bank(update, self.bank, run_time, only_if_clean=True):
                gates.reject_invalid_extract(update, accepted)
                return []
        return accepted

    def _stage(self, update: Update, nights: Sequence[date]) -> None:
        """Overwrite the staged drops and any records from earlier attempts at these nights."""
        for feed in DROP_FEEDS:
            staging.clear(update, feed)
        staging.purge_nights(update, nights)
        staging.stage_delivery(update, self.drops.read(nights))

    def _publish(self, update: Update, nights: Sequence[date]) -> None:
        self._announce(nights, LoadStep.WRITTEN)
        update.nights.update(nights)
        record_latest_nights(update, nights)
        update.publish(through=max(nights))
        self._announce(nights, LoadStep.PUBLISHED)
        self.drops.mark_processed(nights, update)
        self._announce(nights, LoadStep.MARKED)

    def _announce(self, nights: Sequence[date], step: LoadStep) -> None:
        for night in nights:
            self.on_step(night, step)


def batch_nights(
    pending: Sequence[date], finished: Collection[date], size: int
) -> Iterator[list[date]]:
    """Split pending nights into batches of at most ``size`` that never span a finished night."""
    sorted_finished = sorted(finished)
    for _, group in groupby(pending, key=partial(bisect, sorted_finished)):
        nights = list(group)
        yield from (
            nights[start : start + size] for start in range(0, len(nights), size)
        )


def _get_backlog(snapshot: Snapshot) -> set[date]:
    return set(map(date.fromisoformat, snapshot.marks.get(BACKLOG, ())))


def _record_backlog(update: Update, nights: Collection[date]) -> None:
    update.marks[BACKLOG] = sorted(night.isoformat() for night in nights)


def record_latest_nights(update: Update, nights: Collection[date]) -> None:
    """Record which nights' drops to mark as processed. The marker is published with the data."""
    update.marks[LATEST_NIGHTS] = sorted(night.isoformat() for night in nights)


def mark_latest_processed(warehouse: Warehouse, drops: DropSource) -> None:
    """Mark the most recently published drops as processed, in case that run was interrupted."""
    snapshot = warehouse.snapshot()
    if nights := snapshot.marks.get(LATEST_NIGHTS):
        drops.mark_processed([date.fromisoformat(night) for night in nights], snapshot)
