"""Streaming load of the transaction fact table, with the same result as an in-order load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, when, zeroifnull

from cardsentry.operators import facts, validation
from cardsentry.operators.frames import collect_distinct_dates, union_all
from cardsentry.operators.lookup import Lookup
from cardsentry.plans import loads, staging
from cardsentry.plans.nightly import record_latest_nights
from cardsentry.schemas import (
    COUNT,
    DATE,
    DROP_TRANSACTIONS,
    FACT_TRANSACTIONS,
    TEXT,
    TOTAL,
    Table,
)
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.storage.warehouse import Snapshot, Update, Warehouse, read_parts
from cardsentry.streaming.folder import create_folder_job
from cardsentry.streaming.job import StreamJob, stage_batch

# Streamed rows are stored with lineage columns, which readers of the base fact schema do not see.
LINEAGE_COLUMNS = {"path": TEXT, "delivery": "int"}
FACT_WITH_LINEAGE = FACT_TRANSACTIONS.with_columns(**LINEAGE_COLUMNS)
TRANSACTION_DELIVERIES = Table(
    "transaction_deliveries",
    {**LINEAGE_COLUMNS, "offered_rows": COUNT, "file_dt": DATE},
    "file_dt",
)

# Exceeds the calendar's range in days, so the delivery number takes precedence over the date.
DAYS_PER_DELIVERY = 10_000_000


def from_rows(warehouse: Warehouse, arrivals: DataFrame) -> StreamJob:
    """Load a stream of raw transaction rows."""

    def load_rows(update: Update, batch_df: DataFrame) -> None:
        stage_batch(update, DROP_TRANSACTIONS, batch_df)
        load_staged(update)

    return StreamJob("transactions", warehouse, arrivals, load_rows)


def from_folder(
    warehouse: Warehouse, folder: DropFolder, files_per_batch: int
) -> StreamJob:
    """Load the transaction files that arrive in a folder, and archive each once it is stored."""

    def load_files(update: Update, files: DataFrame) -> None:
        update.discard(DROP_TRANSACTIONS.staging)
        delivery = folder.read_files(files, [DROP_TRANSACTIONS])
        record_latest_nights(update, staging.stage_delivery(update, delivery))
        load_staged(update, files)

    feeds = [DROP_TRANSACTIONS]
    return create_folder_job(
        "transaction_deliveries", warehouse, folder, feeds, files_per_batch, load_files
    )


def get_delivery_totals(snapshot: Snapshot) -> DataFrame:
    """Return the valid row count and current fact table totals per ``path`` and ``delivery``."""
    deliveries_df = snapshot.read(TRANSACTION_DELIVERIES)
    loaded_df = snapshot.read_days(
        FACT_WITH_LINEAGE, snapshot.days(TRANSACTION_DELIVERIES)
    ).dropna(subset="path")
    return (
        union_all([deliveries_df, loaded_df])
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            F.sum("offered_rows").alias("offered_rows"),
            count("trans_id").alias("loaded_rows"),
            zeroifnull(F.sum("amt")).cast(TOTAL).alias("loaded_amt"),
        )
    )


def load_staged(update: Update, files: DataFrame | None = None) -> DataFrame | None:
    """Merge staged rows into the fact table, keeping the best-ranked rows per transaction ID.

    Rows rank by earliest delivery, then earliest night. A late file can therefore supersede rows
    from a later night; only partitions that lose rows are rewritten. Returns the inserted and
    deleted rows, with a ``change`` of 1 or -1, or None if nothing could be loaded.
    """
    staged_df = validation.cast_transactions(
        update.read(DROP_TRANSACTIONS.traced_staging)
    )
    if files is not None:
        counts_df = staged_df.groupBy("path").agg(count("*").alias("offered_rows"))
        update.append(
            TRANSACTION_DELIVERIES, files.join(counts_df, "path", "left").fillna(0)
        )
        staged_df = Lookup(files.select(*LINEAGE_COLUMNS), ["path"]).join(staged_df)
    else:
        staged_df = staged_df.withColumn("delivery", lit(1))
    nights = update.days(DROP_TRANSACTIONS.staging)
    fact_df = update.read(FACT_WITH_LINEAGE)
    if not nights:
        return None
    if facts.has_null_id(fact_df):
        loads.record_blocked_nights(update, nights, True)
        return None

    incoming_df = staged_df.dropna(subset="trans_id").withColumnRenamed(
        "file_dt", "load_dt"
    )
    conflicts = Lookup(
        _find_conflicting_ids(
            incoming_df, facts.prefilter_by_ids(fact_df, incoming_df)
        ),
        ["trans_id"],
    )
    has_best_rank = col("best_claim").isNull() | (col("best_claim") == _dedup_rank())
    nights_to_rewrite = collect_distinct_dates(conflicts.rows, "losing_dt")
    existing_df = conflicts.join(
        update.read_days(FACT_WITH_LINEAGE, nights_to_rewrite), "left"
    )
    new_parts = update.write(
        FACT_WITH_LINEAGE, conflicts.join(incoming_df, "left").filter(has_best_rank)
    )
    rewritten_parts = (
        update.write(FACT_WITH_LINEAGE, existing_df.filter(has_best_rank))
        if nights_to_rewrite
        else []
    )
    update.discard(FACT_TRANSACTIONS, nights_to_rewrite)
    update.add(FACT_TRANSACTIONS, rewritten_parts + new_parts)
    inserted_df = read_parts(update.spark, FACT_WITH_LINEAGE, new_parts).withColumn(
        "change", lit(1)
    )
    return union_all(
        [inserted_df, existing_df.filter(~has_best_rank).withColumn("change", lit(-1))]
    )


def _dedup_rank() -> Column:
    """Return a row's deduplication rank. Lower takes precedence; historical rows rank first."""
    delivery = coalesce("delivery", lit(1)).cast("long")
    return zeroifnull(delivery * DAYS_PER_DELIVERY + unix_date("load_dt"))


def _find_conflicting_ids(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return IDs whose rows differ in rank, with the best rank and any superseded load date."""
    existing_df = existing_df.withColumns(
        {"stored_claim": _dedup_rank(), "stored_dt": col("load_dt")}
    )
    return (
        union_all([incoming_df, existing_df])
        .groupBy("trans_id")
        .agg(
            F.min(_dedup_rank()).alias("best_claim"),
            F.max(_dedup_rank()).alias("worst_claim"),
            when(
                F.max("stored_claim") > F.min(_dedup_rank()), F.max("stored_dt")
            ).alias("losing_dt"),
        )
        .filter(col("best_claim") < col("worst_claim"))
        .drop("worst_claim")
    )
