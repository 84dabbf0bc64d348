"""Load status and row counts, computed from the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lit,
    zeroifnull,
)

from cardsentry.functions.times import date_literal
from cardsentry.operators.dimensions import DIMENSIONS
from cardsentry.operators.frames import union_all
from cardsentry.plans import gates, loads
from cardsentry.schemas import (
    DATE,
    DROP_BLACKLIST,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    FACT_TRANSACTIONS,
    HELD_NIGHTS,
    LATE_FILES,
    REFUSED_NIGHTS,
    REP_FRAUD,
    TEXT,
    UNREADABLE_INPUT,
    WAREHOUSE_TABLES,
    Table,
)
from cardsentry.storage.warehouse import Snapshot, read_parts


def row_counts(snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Return one row per warehouse table, with its row count in each named snapshot."""
    spark = next(iter(snapshots.values())).spark
    table_names = _values_to_df(
        spark, (lit(table.name) for table in WAREHOUSE_TABLES), TEXT
    )
    rows_by_snapshot = {
        name: union_all(
            snapshot.read(table).select(lit(table.name).alias("value"))
            for table in WAREHOUSE_TABLES
        )
        for name, snapshot in snapshots.items()
    }
    return count_values(
        "table_name", {"declared": table_names, **rows_by_snapshot}
    ).drop("declared")


def night_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the malformed and appended row counts and the load status of each attempted night.

    A ``blocked`` night was published without its transactions because the fact table has a null id.
    """
    metric_inputs = {
        "bad_transactions": snapshot.read(DROP_TRANSACTIONS.rejects).select("file_dt"),
        "bad_terminals": snapshot.read(DROP_TERMINALS.rejects).select("file_dt"),
        "bad_blacklist": snapshot.read(DROP_BLACKLIST.rejects).select("file_dt"),
        "unreadable": snapshot.read(UNREADABLE_INPUT).select("file_dt"),
        "published": _values_to_df(
            snapshot.spark, map(date_literal, snapshot.nights), DATE
        ),
        "appended_rows": snapshot.read_days(FACT_TRANSACTIONS, snapshot.nights).select(
            "load_dt"
        ),
        "refused": snapshot.read(REFUSED_NIGHTS).select("file_dt"),
        "held": snapshot.read(HELD_NIGHTS).select("file_dt"),
        "blocked": _values_to_df(
            snapshot.spark, map(date_literal, loads.blocked_nights(snapshot)), DATE
        ),
        "late_files": snapshot.read(LATE_FILES).select("file_dt"),
    }
    flags = {
        name: col(name) > 0 for name in ("published", "refused", "held", "blocked")
    }
    return count_values("file_dt", metric_inputs).withColumns(flags)


def hold_outcomes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count, per night, the files causing a hold in ``before`` and the rows stored in ``after``."""
    held = before.read(HELD_NIGHTS)
    is_missing = col("problem") == gates.EARLIER_NIGHT_HELD
    metric_inputs = {
        "published": _values_to_df(after.spark, map(date_literal, after.nights), DATE),
        "missing_files": held.filter(is_missing).select("file_dt"),
        "unreadable_files": held.filter(~is_missing & col("feed").isNotNull()).select(
            "file_dt"
        ),
        "held": held.select("file_dt"),
        "appended_rows": after.read_days(FACT_TRANSACTIONS, after.nights).select(
            "load_dt"
        ),
        "report_rows": after.read(REP_FRAUD).select("report_dt"),
    }
    return (
        count_values("report_dt", metric_inputs)
        .withColumn("held", col("held") > 0)
        .drop("published")
    )


def extract_outcome(snapshot: Snapshot, night: date) -> DataFrame:
    """Return, per table, the last extract's reject count, the night's status and the row count."""
    rejected = union_all(
        snapshot.read(dim.feed.rejects).select(lit(dim.table.name).alias("table_name"))
        for dim in DIMENSIONS
    )
    bad_rows = zeroifnull("count").alias("bad_rows")
    return (
        row_counts({"row_count": snapshot})
        .join(rejected.groupBy("table_name").count(), "table_name", "left")
        .select(
            "table_name",
            bad_rows,
            lit(night in snapshot.nights).alias("published"),
            "row_count",
        )
    )


def night_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the rows added and removed for each night, by transaction id and by alert type.

    Data directories are immutable, so those shared by both snapshots are not read.
    """

    def diff_table(kind: str, table: Table, key: str) -> DataFrame:
        old_parts = set(before.parts_of(table))
        new_parts = set(after.parts_of(table))
        signed_rows = union_all(
            read_parts(after.spark, table, parts).withColumn("sign", lit(sign))
            for sign, parts in ((1, new_parts - old_parts), (-1, old_parts - new_parts))
        )
        net_change = col("net")
        return (
            signed_rows.groupBy(*table.columns)
            .agg(F.sum("sign").alias("net"))
            .filter(net_change != 0)
            .groupBy(col(table.day_column).alias("night"), key)
            .agg(
                F.sum(greatest(net_change, lit(0))).alias("rows_added"),
                F.sum(greatest(-net_change, lit(0))).alias("rows_removed"),
            )
            .withColumn("kind", lit(kind))
        )

    diffs = diff_table("id", FACT_TRANSACTIONS, "trans_id"), diff_table(
        "report", REP_FRAUD, "event_type"
    )
    return union_all(diffs).select(
        "kind", "night", "trans_id", "event_type", "rows_added", "rows_removed"
    )


def _values_to_df(
    spark: SparkSession, values: Iterable[Column], data_type: str
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        explode(array(*values).cast(f"array<{data_type}>"))
    )


def count_values(key: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each value in each of the named single-column DataFrames."""
    tagged = (df.toDF(key).withColumn("tag", lit(name)) for name, df in dfs.items())
    counts = (count_if(col("tag") == name).alias(name) for name in dfs)
    return union_all(tagged).groupBy(key).agg(*counts)
