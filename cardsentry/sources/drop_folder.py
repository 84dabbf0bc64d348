"""Drop folder source. Each office delivers three dated files per night to its own subfolder."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr

from cardsentry.functions.file_names import (
    backup_path,
    file_date,
    parent_folder,
    is_drop_file,
)
from cardsentry.operators.frames import collect_distinct_dates, filter_nights
from cardsentry.schemas import (
    DROP_FEEDS,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    LOADED_FILES,
    Feed,
)
from cardsentry.session import run_parallel
from cardsentry.sources import transaction_files, workbooks
from cardsentry.sources.drops import Delivery, MissingDropsError
from cardsentry.storage import file_tree, paths
from cardsentry.storage.scratch import materialize
from cardsentry.storage.warehouse import Snapshot

SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


class DropFolder:
    """A file-based drop source. Drops are identified by file name only; other files are ignored.

    Paths in the DataFrames are relative to the folder. ``excused`` holds the office ``folder`` and
    ``file_dt`` pairs whose files should not be loaded yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, excused: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)
        self._excused = excused

    def waiting_files(self, feeds: Sequence[Feed] = DROP_FEEDS) -> DataFrame:
        """List pending files with their ``path``, ``size_bytes``, ``modified_ns`` and ``file_dt``."""
        path = col("path")
        listing_df = file_tree.list_files(self.spark, self.folder, archives=False)
        files_df = listing_df.filter(is_drop_file(path, *feeds)).withColumn(
            "file_dt", file_date(path)
        )
        if self._excused is None:
            return files_df
        with_folder_df = files_df.withColumn("folder", parent_folder(path))
        return with_folder_df.join(
            self._excused, ["folder", "file_dt"], "left_anti"
        ).select(files_df.columns)

    def waiting_nights(self, any_drop: bool = False) -> list[date]:
        """Return the nights with a pending terminal list, which marks a night as ready to load.

        With ``any_drop``, return the nights with any pending drop file.
        """
        return collect_distinct_dates(
            self.waiting_files(DROP_FEEDS if any_drop else [DROP_TERMINALS])
        )

    def read(self, nights: Sequence[date]) -> Delivery:
        """Read the files from all offices for the given nights."""
        files_df = filter_nights(self.waiting_files(), nights).withColumn(
            "delivery", lit(1)
        )
        return self.read_files(materialize(files_df))

    def read_files(
        self, files_df: DataFrame, feeds: Sequence[Feed] = DROP_FEEDS
    ) -> Delivery:
        """Read exactly the files in a materialized listing, so no file is archived unread.

        Spark's readers are given explicit file paths. Given the folder, they would also list all
        archives and skip office folders whose names start with ``_`` or ``.``.
        """
        feed_flags = [
            is_drop_file(col("path"), feed).alias(feed.name) for feed in feeds
        ]
        file_rows = (
            files_df.filter(col("size_bytes") > 0).select("path", *feed_flags).collect()
        )
        scans = (
            partial(
                self._scan,
                feed,
                files_df,
                [row["path"] for row in file_rows if row[feed.name]],
            )
            for feed in feeds
        )
        return Delivery(dict(zip(feeds, run_parallel(self.spark, *scans))), files_df)

    def mark_processed(self, nights: Collection[date], snapshot: Snapshot) -> None:
        """Archive the files loaded for these nights. Files that arrived too late stay in place."""
        self.archive(snapshot.read_days(LOADED_FILES, nights))

    def offer_again(self, nights: Collection[date], snapshot: Snapshot) -> None:
        """Restore these nights' files from the archive, except those that have been redelivered."""
        loaded_df = snapshot.read_days(LOADED_FILES, nights)
        path = col("path")
        moves_df = loaded_df.select(
            backup_path(path).alias("path"), path.alias("target")
        )
        file_tree.move_files(moves_df, self.folder)
        if missing_file := loaded_df.join(
            self.waiting_files(), "path", "left_anti"
        ).first():
            raise MissingDropsError(
                f"{missing_file['path']} is no longer in the archive"
            )

    def archive(self, files_df: DataFrame) -> int:
        """Move the files to their backup paths, skipping any moved by an earlier attempt."""
        moves_df = files_df.withColumn("target", backup_path(col("path")))
        return file_tree.archive_files(moves_df, self.folder)

    def _scan(
        self, feed: Feed, files_df: DataFrame, relative_paths: Sequence[str]
    ) -> DataFrame:
        input_paths = [
            paths.escape_glob(f"{self.folder}/{path}") for path in relative_paths
        ]
        # Disable partition discovery so a folder such as "region=north" does not become a column.
        reader = self.spark.read.option("recursiveFileLookup", True)
        if feed is DROP_TRANSACTIONS:
            lines_df = transaction_files.read_file_lines(reader, input_paths)
            return transaction_files.parse_lines(self._with_relative_paths(lines_df))
        contents_df = reader.load(input_paths, format="binaryFile").select(
            "path", "content"
        )
        # Spark's readers skip zero-byte files, but these also count as corrupt workbooks.
        empty_files_df = files_df.filter(col("size_bytes") == 0).select(
            "path", lit(b"")
        )
        return workbooks.read(
            self._with_relative_paths(contents_df).union(empty_files_df), feed
        )

    def _with_relative_paths(self, df: DataFrame) -> DataFrame:
        root = re.sub(SCHEME_AND_HOST, "", self.folder).rstrip("/")
        absolute_path = regexp_replace("path", SCHEME_AND_HOST, "")
        return df.withColumn("path", substr(absolute_path, lit(len(root) + 2)))


def parse_contents(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a DataFrame of file ``path`` and ``content`` into feed rows in ``Delivery`` format."""
    if feed is DROP_TRANSACTIONS:
        return transaction_files.parse_lines(
            transaction_files.split_content_lines(files_df)
        )
    return workbooks.read(files_df, feed)
