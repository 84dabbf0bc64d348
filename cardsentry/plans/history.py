"""Migration of historical tables from a legacy warehouse."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cardsentry.operators.frames import union_all
from cardsentry.schemas import (
    DATE,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    HISTORY_TABLES,
    TOTAL,
    Table,
)
from cardsentry.session import run_parallel
from cardsentry.sources.drops import TableSource
from cardsentry.sources.parquet_tables import ParquetTables
from cardsentry.storage.warehouse import Update, Warehouse

BUSINESS_TIME_COLUMNS = {FACT_TRANSACTIONS: "trans_date", FACT_BLACKLIST: "entry_dt"}


def business_day(table: Table) -> Column | None:
    """Return the business date column of a fact table, or None for a dimension."""
    return (
        col(BUSINESS_TIME_COLUMNS[table]).cast(DATE)
        if table in BUSINESS_TIME_COLUMNS
        else None
    )


def attach_history(warehouse: Warehouse, source: ParquetTables) -> None:
    """Register the source tables in place. No data is copied, so they must remain unchanged."""
    with warehouse.publishing() as update:
        for table in HISTORY_TABLES:
            _clear_previous_import(update, table)
            update.add(table, source.parts_of(table))


def import_history(warehouse: Warehouse, source: TableSource) -> None:
    """Copy the tables unchanged, partitioning facts by day and replacing any previous import."""

    def copy_table(update: Update, table: Table) -> None:
        df = _read_legacy_table(source, table).withColumn("load_dt", lit(None))
        day = business_day(table)
        if day is not None:
            # Rebalance to write a few evenly sized files per day and split skewed days.
            df = df.withColumn("day", day).hint("rebalance", "day")
        _clear_previous_import(update, table)
        update.append_history(table, df, day)

    with warehouse.publishing() as update:
        run_parallel(
            update.spark,
            *(partial(copy_table, update, table) for table in HISTORY_TABLES),
        )


def control_totals(source: TableSource) -> DataFrame:
    """Return row counts and amount totals per table and day, to reconcile a copy to its source."""

    def compute_totals(table: Table) -> DataFrame:
        day = business_day(table)
        amount = F.sum("amt") if "amt" in table.columns else lit(None)
        return (
            _read_legacy_table(source, table)
            .groupBy(
                lit(table.name).alias("table_name"),
                (lit(None) if day is None else day).cast(DATE).alias("day"),
            )
            .agg(count("*").alias("row_count"), amount.cast(TOTAL).alias("total_amt"))
        )

    return union_all(map(compute_totals, HISTORY_TABLES))


def diff_control_totals(source: TableSource, target: TableSource) -> DataFrame:
    """Return the control totals found on only one ``side``. Empty if source and target match."""
    totals = union_all(
        control_totals(tables).withColumn("side", lit(side))
        for side, tables in (("source", source), ("copy", target))
    )
    return (
        totals.groupBy(totals.drop("side").columns)
        .agg(when(count("*") == 1, F.min("side")).alias("side"))
        .filter(col("side").isNotNull())
    )


def _read_legacy_table(source: TableSource, table: Table) -> DataFrame:
    """Read a table using the legacy schema, which has no ``load_dt`` column."""
    columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name != "load_dt"
    }
    return source.read(replace(table, columns=columns))


def _clear_previous_import(update: Update, table: Table) -> None:
    """Discard a whole dimension, or only the history of a fact table, keeping its nightly loads."""
    if table in BUSINESS_TIME_COLUMNS:
        update.discard_history(table)
    else:
        update.discard(table)
