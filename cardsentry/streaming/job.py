"""Exactly-once streaming writes to the warehouse.

Drop files can arrive days late and out of order, and none may be lost, so no watermark would let
Spark's state store evict anything safely. The streams keep their state in warehouse tables
partitioned by day instead: a micro-batch reads and rewrites only the partitions it affects.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardsentry.operators import validation
from cardsentry.operators.frames import except_distinct
from cardsentry.plans import staging
from cardsentry.schemas import DROP_TRANSACTIONS, Feed, Table
from cardsentry.storage.scratch import scratch_scope
from cardsentry.storage.warehouse import Part, Update, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``arrivals`` to ``apply`` and publishes its writes atomically.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is
    detected and skipped. ``after_publish`` still runs on a replay, so it must be idempotent.
    """

    name: str
    warehouse: Warehouse
    arrivals: DataFrame
    apply: Callable[[Update, DataFrame], None]
    after_publish: Callable[[int], None] = lambda batch_id: None
    before_start: Callable[[], None] = lambda: None

    def drain(self) -> None:
        """Process all available input, resuming from the last checkpoint."""
        self.before_start()
        (
            self.arrivals.writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{self.name}")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def follow(self, poll_interval: timedelta | None) -> None:
        """Drain the stream once, then keep polling indefinitely if ``poll_interval`` is set."""
        self.drain()
        while poll_interval is not None:
            time.sleep(poll_interval.total_seconds())
            self.drain()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        update = self.warehouse.update()
        last_batch_key = f"last_batch_of_{self.name}"
        if batch_id > update.marks.get(last_batch_key, -1):
            with scratch_scope(update.spark):
                self.apply(update, batch_df)
            update.marks[last_batch_key] = batch_id
            update.publish()
            log.info(
                "Stream %s: batch %d is version %d", self.name, batch_id, update.version
            )
        elif batch_id < update.marks[last_batch_key]:
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than the warehouse"
            )
        self.after_publish(batch_id)


def stage_batch(update: Update, feed: Feed, batch_df: DataFrame) -> DataFrame:
    """Stage a batch, quarantine its malformed rows and return the valid ones."""
    staging.clear(update, feed)
    staging.stage_more(update, feed, batch_df)
    return update.read(feed.staging)


def stage_transactions(update: Update, batch_df: DataFrame) -> DataFrame:
    """Stage a batch of transactions and return the valid rows cast to their target types."""
    return validation.cast_transactions(
        stage_batch(update, DROP_TRANSACTIONS, batch_df)
    )


def append_new_rows(
    update: Update, table: Table, df: DataFrame, days: list[date]
) -> list[Part]:
    """Append the distinct rows not already in the table. All rows must fall on ``days``."""
    return update.append(table, except_distinct(df, update.read_days(table, days)))
