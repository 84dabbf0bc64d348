"""Source interfaces for the nightly job, and a table-backed drop source."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from cardsentry.operators.frames import (
    collect_distinct_dates,
    filter_nights,
    exclude_nights,
    union_all,
)
from cardsentry.schemas import (
    DROP_BLACKLIST,
    DROP_FEEDS,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    Feed,
    Table,
)
from cardsentry.storage import paths
from cardsentry.storage.warehouse import Snapshot


class MissingDropsError(RuntimeError):
    """Previously loaded drops are missing, so reloading their night would lose data."""


class TableSource(Protocol):
    """Interface for table readers such as ``Database`` and ``ParquetTables``."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table with its declared schema."""


@dataclass(frozen=True)
class Delivery:
    """Raw rows for each drop feed, and their source ``files``, if any.

    Rows read from files include their source ``path``. Unreadable input is represented as a row
    with a ``problem`` and, for line-level errors, the raw ``line``.
    """

    rows: Mapping[Feed, DataFrame]
    files: DataFrame | None = None


class DropSource(Protocol):
    """Interface for drop sources, implemented by ``DropFolder`` and ``DropTables``."""

    def waiting_nights(self, any_drop: bool = False) -> list[date]:
        """Return the unprocessed nights that are ready to load, in date order.

        With ``any_drop``, include every unprocessed night that has at least one drop.
        """

    def read(self, nights: Sequence[date]) -> Delivery:
        """Read the drops for the given nights."""

    def mark_processed(self, nights: Collection[date], snapshot: Snapshot) -> None:
        """Mark these published nights as processed. This operation is idempotent."""

    def offer_again(self, nights: Collection[date], snapshot: Snapshot) -> None:
        """Make all drops for these nights available to reload, or raise ``MissingDropsError``."""


class DropTables:
    """A drop source backed by landing tables that another system populates, dated by ``file_dt``.

    The tables are never modified; each processed night gets a marker file in ``receipts``.
    """

    def __init__(self, tables: TableSource, receipts: str):
        self._rows = {feed: tables.read(feed) for feed in DROP_FEEDS}
        self._spark = self._rows[DROP_FEEDS[0]].sparkSession
        self._receipts = receipts

    def processed_nights(self) -> set[date]:
        return set(
            map(date.fromisoformat, paths.list_child_names(self._spark, self._receipts))
        )

    def waiting_nights(self, any_drop: bool = False) -> list[date]:
        return sorted(self._landed_nights(other_than=self.processed_nights()))

    def read(self, nights: Sequence[date]) -> Delivery:
        return Delivery(
            {feed: filter_nights(df, nights) for feed, df in self._rows.items()}
        )

    def mark_processed(self, nights: Collection[date], snapshot: Snapshot) -> None:
        marker_text = f"published in version {snapshot.version} of {snapshot.root}\n"
        for night in nights:
            with suppress(FileExistsError):
                paths.create_text_atomically(
                    self._spark, f"{self._receipts}/{night}", marker_text
                )

    def offer_again(self, nights: Collection[date], snapshot: Snapshot) -> None:
        missing_nights = set(nights)
        # A night only needs rows in one feed, so scan the largest last, for nights still missing.
        for feed in (DROP_TERMINALS, DROP_BLACKLIST, DROP_TRANSACTIONS):
            missing_nights.difference_update(
                collect_distinct_dates(filter_nights(self._rows[feed], missing_nights))
            )
            if not missing_nights:
                return
        raise MissingDropsError(f"the tables have no rows of {min(missing_nights)}")

    def _landed_nights(self, other_than: Collection[date]) -> set[date]:
        file_dates_df = union_all(df.select("file_dt") for df in self._rows.values())
        return set(collect_distinct_dates(exclude_nights(file_dates_df, other_than)))
