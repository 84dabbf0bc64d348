"""Input data access and default dates for the queries."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import terminals, validation
from cardsentry.operators.holders import HolderTables
from cardsentry.schemas import (
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    FACT_TRANSACTIONS,
    INBOX_FILES,
    Feed,
    Table,
)
from cardsentry.session import tune_session
from cardsentry.sources import replay
from cardsentry.sources.parquet_tables import ParquetTables
from cardsentry.storage.scratch import new_scratch_path
from cardsentry.storage.warehouse import Part, Warehouse, read_parts

# The last night loaded into the warehouse tables, and the first pending night.
LOADED_THROUGH = date(2024, 2, 25)
NEXT_NIGHT = LOADED_THROUGH + timedelta(days=1)

# Each night's load starts at this time on the following day.
NIGHTLY_START = time(1, 17)


def scheduled_run_time(night: date) -> datetime:
    """Return the scheduled start time of the job for the given night."""
    return datetime.combine(night + timedelta(days=1), NIGHTLY_START)


RUN_TIME = scheduled_run_time(NEXT_NIGHT)


class Dataset:
    """Reads query inputs from a directory of Parquet tables or a warehouse root.

    In a warehouse, reading a feed returns its latest delivery: the staged rows plus the rejects for
    the same nights.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        tune_session(spark)
        self.spark = spark
        self._plain = ParquetTables(spark, data_dir)
        self._published = Warehouse(spark, data_dir).snapshot()

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table as stored."""
        return read_parts(self.spark, table, self._parts_of(table))

    def stream(self, feed: Feed, num_batches: int) -> DataFrame:
        """Replay a drop table as a stream of approximately ``num_batches`` micro-batches."""
        return replay.as_stream(self.spark, feed, self._parts_of(feed), num_batches)

    def well_formed(self, feed: Feed) -> DataFrame:
        """Return the feed's rows that pass validation."""
        return validation.well_formed(self.read(feed), feed)

    def typed_transactions(self) -> DataFrame:
        """Return the valid incoming transactions, cast to the fact table's column types."""
        return validation.cast_transactions(self.well_formed(DROP_TRANSACTIONS))

    def fact(self) -> DataFrame:
        """Read the transaction fact table, without ``load_dt``."""
        return self.read(FACT_TRANSACTIONS).drop("load_dt")

    def holders(self, blacklist: bool = True) -> HolderTables:
        """Read the dimensions that join a card to its client, and optionally the blacklist."""
        return HolderTables.read_with(self.read, blacklist)

    def terminal_cities(self) -> DataFrame:
        """Return each terminal's city from the latest list that contains the terminal."""
        return terminals.current_cities(self.well_formed(DROP_TERMINALS))

    def new_warehouse(self, *tables: Table) -> Warehouse:
        """Create a warehouse seeded with the given tables, referencing their files in place."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        if tables:
            with warehouse.publishing() as update:
                for table in tables:
                    update.add(table, self._parts_of(table))
        return warehouse

    def _parts_of(self, table: Table) -> list[Part]:
        snapshot = self._published
        if not snapshot.version:
            return self._plain.parts_of(table)
        if table is INBOX_FILES:
            raise ValueError(
                f"{snapshot.root} is a warehouse, and holds no captured drop folder"
            )
        if not isinstance(table, Feed):
            return snapshot.parts_of(table)
        staged = snapshot.parts_of(table.staging)
        nights = {part.day for part in staged}
        return staged + [
            part for part in snapshot.parts_of(table.rejects) if part.day in nights
        ]
