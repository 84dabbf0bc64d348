"""List, write and move files in parallel on executors. File paths are relative to a root folder."""

from __future__ import annotations

import os
import posixpath
import sys
import zlib
from collections.abc import Iterator
from datetime import timezone
from itertools import count

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import task_count
from cardsentry.storage import paths

# Every listing task lists the root folder, so running thousands of them brings no benefit.
MAX_LISTING_TASKS = 256

# Empty marker subfolder that identifies a folder created for archived files.
ARCHIVE_MARKER = ".backups-only"

LISTING_SCHEMA = "path string, size_bytes bigint, modified_ns bigint"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    if folder.startswith("file:"):
        return arrow_fs.LocalFileSystem(), folder.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def list_files(spark: SparkSession, folder: str, archives: bool = True) -> DataFrame:
    """Recursively list ``path``, ``size_bytes`` and ``modified_ns`` of all files, even empty ones.

    If ``archives`` is false, folders created by ``archive_files`` are skipped.
    """
    folder = paths.qualify_path(spark, folder)
    num_tasks = min(task_count(spark), MAX_LISTING_TASKS)

    def walk_files(fs: arrow_fs.FileSystem, entry: arrow_fs.FileInfo) -> Iterator:
        if entry.is_file:
            yield entry
        elif archives or not _exists(fs, f"{entry.path}/{ARCHIVE_MARKER}"):
            for child in fs.get_file_info(arrow_fs.FileSelector(entry.path)):
                yield from walk_files(fs, child)

    def list_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        }
        fs, root = _resolve_filesystem(folder)
        for entry in fs.get_file_info(arrow_fs.FileSelector(root)):
            if zlib.crc32(entry.base_name.encode()) % num_tasks not in shard_ids:
                continue
            rows = [
                (posixpath.relpath(info.path, root), info.size, info.mtime_ns)
                for info in walk_files(fs, entry)
            ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), ["path", "size_bytes", "modified_ns"]
                )

    return spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
        list_shard, LISTING_SCHEMA
    )


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write rows of ``path``, ``modified_at`` and ``content`` as files and return the count."""
    paths.make_folder(files_df.sparkSession, folder)

    def write_file(fs: arrow_fs.FileSystem, root: str, row: dict) -> bool:
        target = _resolve_under_root(root, row["path"])
        fs.create_dir(posixpath.dirname(target))
        with fs.open_output_stream(target, compression=None) as stream:
            stream.write(row["content"])
        if isinstance(fs, arrow_fs.LocalFileSystem):
            mtime = row["modified_at"].replace(tzinfo=timezone.utc).timestamp()
            os.utime(target, (mtime, mtime))
        return True

    return _for_each_file(
        files_df.select("path", "modified_at", "content"), folder, write_file
    )


def move_files(moves_df: DataFrame, folder: str) -> int:
    """Move each ``path`` to its ``target`` unless the target exists, and return the number moved.

    A missing source is assumed to have been moved already, so task and job retries are idempotent.
    """

    def move_file(fs: arrow_fs.FileSystem, root: str, row: dict) -> bool:
        source = _resolve_under_root(root, row["path"])
        target = _resolve_under_root(root, row["target"])
        return not _exists(fs, target) and _move(fs, source, target)

    return _for_each_file(moves_df.select("path", "target"), folder, move_file)


def archive_files(moves_df: DataFrame, folder: str) -> int:
    """Move files like ``move_files``, but first rename any existing target with a numeric suffix.

    A file is skipped if its row has a ``size_bytes`` or ``modified_ns`` that no longer matches.
    """

    def archive_file(fs: arrow_fs.FileSystem, root: str, row: dict) -> bool:
        source = _resolve_under_root(root, row["path"])
        target = _resolve_under_root(root, row["target"])
        info = fs.get_file_info(source)
        stats = {"size_bytes": info.size, "modified_ns": info.mtime_ns}
        if not info.is_file or any(
            row.get(name) not in (None, stats[name]) for name in stats
        ):
            return False
        if not _exists(fs, posixpath.dirname(target)):
            fs.create_dir(f"{posixpath.dirname(target)}/{ARCHIVE_MARKER}")
        elif _exists(fs, target):
            backup_paths = (f"{target}.{suffix}" for suffix in count(1))
            _move(
                fs, target, next(path for path in backup_paths if not _exists(fs, path))
            )
        return _move(fs, source, target)

    columns = {"path", "target", "size_bytes", "modified_ns"}.intersection(
        moves_df.columns
    )
    return _for_each_file(moves_df.select(sorted(columns)), folder, archive_file)


def _exists(fs: arrow_fs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound


def _move(fs: arrow_fs.FileSystem, source: str, target: str) -> bool:
    try:
        fs.move(source, target)
    except FileNotFoundError:
        return False
    return True


def _resolve_under_root(root: str, path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} leads out of the folder")
    return f"{root}/{path}"


def _for_each_file(files_df: DataFrame, folder: str, action) -> int:
    spark = files_df.sparkSession
    folder = paths.qualify_path(spark, folder)

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(folder)
        for batch in batches:
            success_count = sum(action(fs, root, row) for row in batch.to_pylist())
            yield pa.RecordBatch.from_pydict({"done": [success_count]})

    counts_df = files_df.repartition(task_count(spark), "path").mapInArrow(
        apply_action, "done bigint"
    )
    return counts_df.agg(F.sum("done")).first()[0] or 0
