"""Transformations of the nightly full terminal snapshots. ``snapshots`` holds their valid rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    when,
)

from cardsentry.functions.times import date_literal
from cardsentry.operators.frames import union_all
from cardsentry.operators.joins import skew_join
from cardsentry.schemas import TIMESTAMP

TRACKED_COLUMNS = ("terminal_type", "terminal_city", "terminal_address")


def merge_terminal_lists(
    current: DataFrame, snapshots: DataFrame, as_of: Sequence[date]
) -> DataFrame:
    """Return the terminal dimension after each ``as_of`` night, with rows tagged by that date.

    Each night inserts the rows with new or null ids. All rows of an id are then updated to the
    greatest snapshot values that differ from at least one of them. These are always among a night's
    two greatest values, so only those two are kept and all nights are merged in a single pass.
    """
    inserts = snapshots.withColumn("create_dt", col("file_dt").cast(TIMESTAMP))
    combined = union_all([current, inserts]).withColumn(
        "values", struct(*TRACKED_COLUMNS)
    )
    file_dt = col("file_dt")
    first_entry = col("timeline")[0]

    def apply_snapshot(state: Column, entry: Column) -> Column:
        differs = state["has_rivals"] | (entry["greatest"] != state["values"])
        new_values = when(differs, entry["greatest"]).otherwise(entry["second"])
        should_update = (entry["file_dt"] <= col("as_of")) & new_values.isNotNull()
        updated_state = _state_struct(
            new_values, lit(False), entry["file_dt"].cast(TIMESTAMP)
        )
        return when(should_update, updated_state).otherwise(state)

    initial_state = _state_struct(
        col("values"), first_entry["second"].isNotNull(), col("update_dt")
    )
    return (
        skew_join(combined, _build_timelines(combined), ["terminal_id"], "left")
        .filter(
            file_dt.isNull()
            | col("terminal_id").isNull()
            | (file_dt == first_entry["file_dt"])
        )
        .withColumn("as_of", explode(array(*map(date_literal, as_of))))
        .filter(file_dt.isNull() | (file_dt <= col("as_of")))
        .withColumn(
            "state",
            coalesce(
                aggregate("timeline", initial_state, apply_snapshot), initial_state
            ),
        )
        .select(
            "terminal_id", "state.values.*", "create_dt", "state.update_dt", "as_of"
        )
    )


def _state_struct(values: Column, has_conflicts: Column, update_dt: Column) -> Column:
    return struct(
        values.alias("values"),
        has_conflicts.alias("has_rivals"),
        update_dt.alias("update_dt"),
    )


def _build_timelines(df: DataFrame) -> DataFrame:
    """Collect one entry per night for each id, by date, with the undated current values first."""
    rank_window = Window.partitionBy("terminal_id", "file_dt").orderBy(desc("values"))
    entry = struct("file_dt", "greatest", "second")
    return (
        df.filter(col("terminal_id").isNotNull())
        .select("terminal_id", "file_dt", "values")
        .distinct()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .groupBy("terminal_id", "file_dt")
        .agg(
            F.max("values").alias("greatest"),
            when(count("*") == 2, F.min("values")).alias("second"),
        )
        .groupBy("terminal_id")
        .agg(sort_array(collect_list(entry)).alias("timeline"))
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build each terminal's SCD Type 2 history, which the dimension does not retain."""
    date_window = Window.partitionBy("terminal_id").orderBy("file_dt")
    starts_version = ~col("values").eqNullSafe(lag("values").over(date_window))
    version_window = Window.partitionBy("terminal_id").orderBy("version_no")
    return (
        snapshots.filter(col("terminal_id").isNotNull())
        .groupBy("terminal_id", "file_dt")
        .agg(F.max(struct(*TRACKED_COLUMNS)).alias("values"))
        .withColumn("starts_version", starts_version)
        .withColumn(
            "version_no", count_if("starts_version").over(date_window).cast("int")
        )
        .groupBy("terminal_id", "version_no", "values")
        .agg(
            F.min("file_dt").alias("valid_from"), F.max("file_dt").alias("last_listed")
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "terminal_id",
            "version_no",
            "values.*",
            "valid_from",
            "valid_to",
            "last_listed",
        )
    )


def upsert_latest(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots, keeping the latest values per terminal regardless of arrival order."""
    incoming = snapshots.filter(col("terminal_id").isNotNull()).withColumns(
        {"first_listed": col("file_dt"), "last_listed": col("file_dt")}
    )
    return (
        current.unionByName(incoming.select(current.columns))
        .groupBy("terminal_id")
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max(struct("last_listed", *TRACKED_COLUMNS)).alias("latest"),
        )
        .select("terminal_id", "first_listed", "latest.*")
        .select(current.columns)
    )


def current_cities(snapshots: DataFrame) -> DataFrame:
    """Return each ``terminal`` and its lowercase ``city`` from its latest snapshot, if not null."""
    latest = F.max(struct("file_dt", "terminal_city"))
    return (
        snapshots.groupBy(col("terminal_id").alias("terminal"))
        .agg(lower(latest["terminal_city"]).alias("city"))
        .dropna()
    )


def with_city_as_of_day(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the ``city`` of each row's ``terminal`` as of its ``day``, using an as-of join.

    Snapshot and input rows are sorted together per terminal, so aggregate facts by day first.
    """
    # Wrap the city in a struct so that a null city still overrides earlier snapshots.
    city_struct = struct(lower(F.max("terminal_city")).alias("city"))
    daily_cities = (
        snapshots.dropna(subset="terminal_id")
        .groupBy(col("terminal_id").alias("terminal"), col("file_dt").alias("day"))
        .agg(city_struct.alias("listing"))
    )
    as_of_window = Window.partitionBy("terminal").orderBy("day")
    return (
        union_all([totals, daily_cities])
        .withColumn(
            "city", last("listing", ignorenulls=True).over(as_of_window)["city"]
        )
        .filter(col("listing").isNull())
        .drop("listing")
    )
