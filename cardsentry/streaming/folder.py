"""Streaming ingestion of files from the drop folder.

Spark's file source identifies files by path only, and skips empty files and folders that start
with ``_`` or ``.``. Instead, the executors list the folder, files whose path, size and modification
time are new to the warehouse are appended to an arrival log, and the stream reads that log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from cardsentry.operators.frames import collect_distinct_dates
from cardsentry.plans.nightly import mark_latest_processed
from cardsentry.schemas import FILE_IDENTITY, LATE_FILES, LOADED_FILES, Feed, Table
from cardsentry.sources import parquet_tables
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.storage import paths
from cardsentry.storage.scratch import materialize, scratch_scope
from cardsentry.storage.warehouse import Snapshot, Update, Warehouse
from cardsentry.streaming.job import StreamJob

ARRIVAL_LOG = Table("arrivals", LATE_FILES.columns)


def create_folder_job(
    name: str,
    warehouse: Warehouse,
    folder: DropFolder,
    feeds: Sequence[Feed],
    files_per_batch: int,
    load_files: Callable[[Update, DataFrame], None],
) -> StreamJob:
    """Create a job that passes new files to ``load_files`` and archives them after publishing.

    Files are passed as ``LOADED_FILES`` rows, where ``delivery`` is the sequence number per path.
    """
    arrival_log_path = f"{warehouse.root}/streams/{name}_arrivals"
    paths.make_folder(warehouse.spark, arrival_log_path)

    def log_new_files() -> None:
        with scratch_scope(warehouse.spark):
            new_files = _filter_new_files(
                materialize(folder.waiting_files(feeds)), warehouse.snapshot()
            )
            if not new_files.isEmpty():
                sorted_files = new_files.select(*ARRIVAL_LOG.columns).orderBy(
                    "modified_ns", "path"
                )
                writer = sorted_files.write.option("maxRecordsPerFile", files_per_batch)
                writer.parquet(arrival_log_path, mode="append")

    def load_batch(update: Update, batch_df: DataFrame) -> None:
        # Skip files modified since they were logged; they will be logged again.
        unchanged_files = folder.waiting_files(feeds).join(
            batch_df, list(FILE_IDENTITY), "left_semi"
        )
        load_files(
            update, materialize(_filter_new_files(materialize(unchanged_files), update))
        )

    def archive_files(batch_id: int) -> None:
        mark_latest_processed(warehouse, folder)

    arrivals = parquet_tables.watch(
        warehouse.spark, ARRIVAL_LOG, arrival_log_path, files_per_batch=1
    )
    return StreamJob(
        name, warehouse, arrivals, load_batch, archive_files, log_new_files
    )


def _filter_new_files(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the files not yet loaded or recorded as late, with their ``delivery`` number."""
    nights = collect_distinct_dates(files)
    loaded_files, late_files = (
        snapshot.read_days(table, nights) for table in (LOADED_FILES, LATE_FILES)
    )
    seen_files = loaded_files.select(*FILE_IDENTITY).union(
        late_files.select(*FILE_IDENTITY)
    )
    return (
        files.join(seen_files, list(FILE_IDENTITY), "left_anti")
        .join(loaded_files.groupBy("path").count(), "path", "left")
        .select(*files.columns, (zeroifnull("count") + 1).cast("int").alias("delivery"))
    )
