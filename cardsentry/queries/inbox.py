"""Queries to list, parse and archive the drop folder files captured in ``inbox_files``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from cardsentry.analytics import deliveries
from cardsentry.functions.file_names import backup_path, file_date, is_drop_file
from cardsentry.operators.frames import filter_nights, union_all
from cardsentry.queries.dataset import Dataset
from cardsentry.schemas import (
    DROP_BLACKLIST,
    DROP_FEEDS,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    INBOX_FILES,
    TEXT,
    UNREADABLE_INPUT,
    Feed,
    Table,
)
from cardsentry.sources import drop_folder, replay
from cardsentry.storage import file_tree

FIRST_INBOX_NIGHT = date(2024, 3, 4)


def drop_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivered files, one row per office folder and batch date.

    Files are classified by name only, so missing deliveries can be detected before a load.
    """
    files_df = Dataset(spark, data_dir).read(INBOX_FILES)
    return deliveries.file_inventory(
        files_df.withColumn("size_bytes", length("content"))
    )


DROP_FOLDER_INVENTORY_SQL = """
with named as (
    select *, regexp_extract(path, '[^/]*$') as name, regexp_extract(path, '^(.*)/', 1) as folder,
        try_strptime(regexp_extract(name, '[0-9]{8}'), '%d%m%Y')::date as report_dt
    from inbox_files
)
select folder, report_dt,
    bool_or(name like 'transactions%') as has_transactions,
    bool_or(name like 'terminals%') as has_terminals,
    bool_or(name like 'passport%') as has_blacklist,
    count(distinct name) = 3 as complete,
    sum(octet_length(content))::bigint as total_bytes, max(modified_at) as last_arrival
from named
where report_dt is not null and regexp_full_match(
    name, 'transactions_[0-9]{8}[.]txt|(terminals|passport_blacklist)_[0-9]{8}[.]xlsx')
group by folder, report_dt
"""


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all transaction files into seven raw string columns.

    Values are not cast or trimmed, so IDs keep their leading zeros. Lines with too many fields
    cannot be mapped to columns and are quarantined with their file path.
    """
    return _parse_readable_rows(Dataset(spark, data_dir), DROP_TRANSACTIONS)


def read_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all terminal workbooks as string columns, with the source file path and date.

    A workbook that is corrupt or lacks the expected sheet yields no rows and is quarantined by path.
    """
    return _parse_readable_rows(Dataset(spark, data_dir), DROP_TERMINALS)


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all blacklist workbook entries, with the source file path and date.

    Dates may be Excel serial numbers or text. A workbook that is corrupt or lacks the expected
    sheet yields no rows and is quarantined by path.
    """
    return _parse_readable_rows(Dataset(spark, data_dir), DROP_BLACKLIST)


def _parse_readable_rows(data: Dataset, feed: Feed) -> DataFrame:
    raw_table = Table(
        f"raw_{feed.name}", {"path": TEXT, **feed.columns}, feed.day_column
    )
    routes = {UNREADABLE_INPUT: col("problem").isNotNull(), raw_table: lit(True)}
    parsed_df = drop_folder.parse_contents(data.read(INBOX_FILES), feed)
    with data.new_warehouse().publishing() as update:
        for table, parts in update.write_routed(feed.name, parsed_df, routes).items():
            update.add(table, parts)
    data_cols = [name for name in feed.columns if name != "file_dt"]
    return update.read(raw_table).select(
        "path", col("file_dt").alias("report_dt"), *data_cols
    )


def unreadable_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what offices must send again: damaged workbooks, missing sheets, over-long lines."""
    files_df = Dataset(spark, data_dir).read(INBOX_FILES)
    return (
        union_all(drop_folder.parse_contents(files_df, feed) for feed in DROP_FEEDS)
        .filter(col("problem").isNotNull())
        .select("path", col("file_dt").alias("report_dt"), "problem", "line")
    )


def office_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed, malformed and unreadable rows of each delivered file.

    Identifies the offices whose files block loads in strict mode. Files with no rows are omitted.
    """
    files_df = Dataset(spark, data_dir).read(INBOX_FILES)
    return union_all(
        deliveries.office_quality(drop_folder.parse_contents(files_df, feed), feed)
        for feed in DROP_FEEDS
    )


def archive_processed_drops(
    spark: SparkSession, data_dir: str, batch_date: date = FIRST_INBOX_NIGHT
) -> DataFrame:
    """Archive one batch's files in a working copy of the drop folder and report on every file.

    Archiving prevents a batch from being reprocessed. Each row has a file's original path, final
    path and final size. Files for other dates and unrecognized files are left in place.
    """
    inbox_df = Dataset(spark, data_dir).read(INBOX_FILES)
    path = col("path")
    folder = replay.restore_folder(inbox_df)
    drops_df = inbox_df.filter(is_drop_file(path, *DROP_FEEDS))
    batch_df = filter_nights(
        drops_df.select(path, file_date(path).alias("file_dt")), [batch_date]
    )
    folder.archive(batch_df)

    # List the actual folder contents so that lost or duplicated files are visible in the result.
    listing_df = file_tree.list_files(spark, folder.folder).withColumnRenamed(
        "path", "final_path"
    )
    moves_df = batch_df.select(path, backup_path(path).alias("final_path"))
    moves_df = moves_df.join(
        inbox_df.select(path.alias("final_path")), "final_path", "left_anti"
    )
    return listing_df.join(moves_df, "final_path", "left").select(
        coalesce(path, "final_path").alias("path"),
        "final_path",
        path.isNotNull().alias("archived"),
        "size_bytes",
    )


ARCHIVE_PROCESSED_DROPS_SQL = f"""
with named as (
    select *, regexp_extract(path, '[^/]*$') as name,
        name in ('transactions_{FIRST_INBOX_NIGHT:%d%m%Y}.txt',
                 'terminals_{FIRST_INBOX_NIGHT:%d%m%Y}.xlsx',
                 'passport_blacklist_{FIRST_INBOX_NIGHT:%d%m%Y}.xlsx') as archived
    from inbox_files
)
select path,
    if(archived, left(path, length(path) - length(name)) || 'archive/'
        || replace(name, '.', 'finished.') || '.backup', path) as final_path,
    archived, octet_length(content) as size_bytes
from named
"""
