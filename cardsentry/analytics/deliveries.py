"""Completeness and data quality metrics for the files delivered by each office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from cardsentry.functions.file_names import file_date, parent_folder, is_drop_file
from cardsentry.operators import validation
from cardsentry.schemas import (
    DROP_BLACKLIST,
    DROP_FEEDS,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    Feed,
)

PRESENCE_FLAGS = {
    "has_transactions": DROP_TRANSACTIONS,
    "has_terminals": DROP_TERMINALS,
    "has_blacklist": DROP_BLACKLIST,
}


def file_inventory(files: DataFrame) -> DataFrame:
    """Report which of the three feeds arrived, total size and last arrival per office folder and date.

    ``files`` must have ``path``, ``size_bytes`` and ``modified_at`` columns.
    """
    path = col("path")
    presence_exprs = {
        name: F.max(is_drop_file(path, feed)) for name, feed in PRESENCE_FLAGS.items()
    }
    return (
        files.filter(is_drop_file(path, *DROP_FEEDS))
        .groupBy(
            parent_folder(path).alias("folder"), file_date(path).alias("report_dt")
        )
        .agg(
            *(expr.alias(name) for name, expr in presence_exprs.items()),
            least(*presence_exprs.values()).alias("complete"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_arrival"),
        )
    )


def office_quality(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Count a feed's well-formed, malformed and unreadable rows per office folder and file date.

    An oversized line or an entire corrupt workbook counts as one unreadable row.
    """
    status_conditions = {
        "unreadable": col("problem").isNotNull(),
        "malformed": validation.is_malformed(feed),
        "well_formed": lit(True),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in status_conditions.items())
    )
    return (
        parsed.withColumn("verdict", status)
        .groupBy("path", "file_dt")
        .agg(
            *(
                count_if(col("verdict") == name).alias(name)
                for name in status_conditions
            )
        )
        .select(
            parent_folder(col("path")).alias("folder"),
            col("file_dt").alias("report_dt"),
            lit(feed.name).alias("feed"),
            *reversed(status_conditions),
        )
    )
