"""Test file discovery, archiving and streaming replay of stored drops."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PythonException

from cardsentry.schemas import DROP_BLACKLIST, INBOX_FILES
from cardsentry.sources import replay
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.sources.parquet_tables import ParquetTables
from cardsentry.storage import file_tree
from cardsentry.storage.scratch import materialize
from tests.support import (
    to_multiset,
    feb,
    read_files,
    make_df,
    collect_tuples,
    write_files,
)

DROP_FILES = {
    "a/terminals_05032024.xlsx": b"1",
    "b {x}/deep/terminals_28022024.xlsx": b"",
    "transactions_01012024.txt": b"333",
    "_x/.y/terminals_01012024.xlsx": b"5",
}
BACKUP_FILES = {
    "a/archive/terminals_05032024finished.xlsx.backup": b"1",
    "b {x}/deep/archive/terminals_28022024finished.xlsx.backup": b"",
    "archive/transactions_01012024finished.txt.backup": b"333",
    "_x/.y/archive/terminals_01012024finished.xlsx.backup": b"5",
}
UNRELATED_FILES = {"a/notes.txt": b"4", "a/_terminals_02012024.xlsx": b"6"}


@pytest.fixture
def folder(spark, tmp_path):
    return DropFolder(spark, write_files(tmp_path, DROP_FILES | UNRELATED_FILES))


def test_date_is_pending_once_terminals_file_arrives(folder):
    assert folder.waiting_nights() == [
        date(2024, 1, 1),
        date(2024, 2, 28),
        date(2024, 3, 5),
    ]


def test_retry_completes_partial_archive(spark, folder, tmp_path):
    files_df = make_df(spark, INBOX_FILES, "path", *((path,) for path in DROP_FILES))
    archived_counts = [
        folder.archive(df)
        for df in (files_df.filter("path like 'a/%'"), files_df, files_df)
    ]
    assert archived_counts == [1, 3, 0]
    assert read_files(tmp_path) == BACKUP_FILES | UNRELATED_FILES


def test_archive_preserves_existing_backups(folder, tmp_path):
    existing_backups = dict.fromkeys(BACKUP_FILES, b"earlier")
    write_files(tmp_path, existing_backups)
    assert folder.archive(folder.waiting_files()) == len(DROP_FILES)
    rotated_backups = {
        f"{path}.1": content for path, content in existing_backups.items()
    }
    assert read_files(tmp_path) == BACKUP_FILES | UNRELATED_FILES | rotated_backups


def test_listing_skips_archives_but_includes_office_named_archive(
    spark, folder, tmp_path
):
    folder.archive(folder.waiting_files())
    root_dir = write_files(tmp_path, {"c/archive/transactions_01012024.txt": b""})
    files_df = file_tree.list_files(spark, root_dir, archives=False)
    assert {path for (path,) in collect_tuples(files_df, "path")} - {
        *UNRELATED_FILES
    } == {"c/archive/transactions_01012024.txt"}


def test_archive_skips_file_that_grew_after_read(folder, tmp_path):
    files_df = materialize(folder.waiting_files())
    modified_path = "transactions_01012024.txt"
    write_files(tmp_path, {modified_path: DROP_FILES[modified_path] + b" and more"})
    assert folder.archive(files_df) == 3
    assert collect_tuples(folder.waiting_files(), "path") == [(modified_path,)]


def test_restore_folder_rejects_path_traversal(spark):
    files_df = make_df(spark, INBOX_FILES, "path content", ("a/../../outside.txt", b""))
    with pytest.raises(PythonException, match="leads out of the folder"):
        replay.restore_folder(files_df)


@pytest.mark.parametrize(
    "name, files, by",
    [
        ("single", 1, []),
        ("several", 4, []),
        ("dated", 1, ["file_dt"]),
        ("[glob]", 4, []),
    ],
)
def test_streams_all_rows_in_batches_for_any_file_layout(
    spark, tmp_path, name, files, by
):
    rows = ((str(n), feb(1 + n % 4)) for n in range(20))
    df = make_df(spark, DROP_BLACKLIST, "passport_num file_dt", *rows)
    (part,) = ParquetTables(spark, str(tmp_path / name)).parts_of(DROP_BLACKLIST)
    df.repartition(files).write.parquet(part.path, partitionBy=by)
    batches = []
    (
        replay.as_stream(spark, DROP_BLACKLIST, [part], batches=2)
        .writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_tuples(batch_df))
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "progress"))
        .awaitTermination()
    )
    assert len(batches) == 2
    assert to_multiset(batches[0] + batches[1]) == to_multiset(df)
