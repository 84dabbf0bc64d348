"""Replay captured drops unchanged, so that a job can be rerun on its original input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import Feed
from cardsentry.sources import parquet_tables
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.storage import file_tree
from cardsentry.storage.scratch import new_scratch_path
from cardsentry.storage.warehouse import Part, read_parts

# A micro-batch's file names are held in memory, so larger inputs are split into more batches.
MAX_FILES_PER_BATCH = 100_000


def restore_folder(files_df: DataFrame) -> DropFolder:
    """Restore a drop folder that was captured as a table of files to a scratch location."""
    folder = new_scratch_path(files_df.sparkSession, "drops")
    file_tree.write_files(files_df, folder)
    return DropFolder(files_df.sparkSession, folder)


def as_stream(
    spark: SparkSession, feed: Feed, parts: list[Part], batches: int
) -> DataFrame:
    """Stream a stored drop table in approximately ``batches`` micro-batches.

    A single folder with enough files is streamed in place. Any other input, such as a single file,
    is first copied to scratch storage, partitioned by the feed's day column.
    """
    df = read_parts(spark, feed, parts)
    is_single_folder = len(parts) == 1 and parquet_tables.is_streamable_path(
        parts[0].path
    )
    if not is_single_folder or len(df.inputFiles()) < max(batches, 2):
        parts = [Part(new_scratch_path(spark, "arrivals"))]
        df.write.parquet(parts[0].path, partitionBy=feed.day_column)
        df = read_parts(spark, feed, parts)
    files_per_batch = get_files_per_batch(len(df.inputFiles()), batches)
    return parquet_tables.watch(spark, feed, parts[0].path, files_per_batch)


def get_files_per_batch(num_files: int, batches: int) -> int:
    """Return the batch size for the target batch count, capped at ``MAX_FILES_PER_BATCH``."""
    return min(max(1, math.ceil(num_files / batches)), MAX_FILES_PER_BATCH)
