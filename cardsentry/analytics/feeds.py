"""Profiling of incoming feeds: column widths, late arrivals, resends and load reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    first,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardsentry.functions.sketches import distinct_estimate, distinct_sketch
from cardsentry.functions.text import card_key, full_name, stored_length
from cardsentry.functions.times import date_literal
from cardsentry.operators import facts, validation
from cardsentry.operators.frames import union_all
from cardsentry.operators.lookup import Lookup
from cardsentry.schemas import (
    BANK_CLIENTS,
    DATE,
    DROP_TRANSACTIONS,
    FULL_NAME_WIDTH,
    TOTAL,
    TRANSACTION_COLUMNS,
    Feed,
)


def width_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Report each text column's declared width, the number of rows exceeding it and the maximum length.

    Includes the client's full name, as three valid name parts can still overflow the report column.
    """
    widths = dict(feed.widths)
    if feed is BANK_CLIENTS:
        df, widths["fio"] = df.withColumn("fio", full_name()), FULL_NAME_WIDTH
    metrics = {
        name: {
            "width": lit(width),
            "too_long": count_if(col(name) > width),
            "max_length": F.max(name),
        }
        for name, width in widths.items()
    }
    lengths = df.select(*(stored_length(name).alias(name) for name in widths))
    return _aggregate_and_unpivot(lengths, [], metrics).select(
        lit(feed.name).alias("table_name"), "*"
    )


def column_profile(df: DataFrame, feed: Feed) -> DataFrame:
    """Profile each text column by file date: row and null counts, lengths and approximate distinct count."""
    metrics = {
        name: {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(name),
            "min_length": F.min(length(name)),
            "max_length": F.max(length(name)),
            "distinct_values": distinct_estimate(distinct_sketch(col(name))),
        }
        for name in feed.widths
    }
    return _aggregate_and_unpivot(df, ["file_dt"], metrics)


def _aggregate_and_unpivot(
    df: DataFrame, keys: list[str], metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in a single pass, then unpivot to one row per group and column."""
    metric_structs = [
        struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for column, exprs in metrics.items()
    ]
    aggregated = df.groupBy(*keys).agg(array(*metric_structs).alias("columns"))
    return aggregated.select(*keys, inline("columns"))


def late_arrivals(typed_rows: DataFrame) -> DataFrame:
    """Return the row count, total amount and cumulative share of rows by file date and days late."""
    days_late = datediff("file_dt", col("trans_date").cast(DATE)).alias("days_late")
    dated_row_count = F.sum(when(col("days_late").isNotNull(), col("row_count")))
    window = Window.partitionBy("file_dt")
    cumulative_share = dated_row_count.over(
        window.orderBy("days_late")
    ) / dated_row_count.over(window)
    return (
        typed_rows.groupBy("file_dt", days_late)
        .agg(F.count("*").alias("row_count"), F.sum("amt").alias("total_amt"))
        .withColumn("cumulative_share", cumulative_share)
    )


def reconciliation(raw_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Count raw transaction rows per file date by status: malformed, null ID, already loaded, resent or new."""
    is_malformed = col("is_malformed")
    validated = raw_rows.withColumn(
        "is_malformed", validation.is_malformed(DROP_TRANSACTIONS)
    )
    incoming = validation.cast_transactions(validated).select(
        when(~is_malformed, col("trans_id")).alias("trans_id"),
        "file_dt",
        is_malformed,
        "amt",
    )
    existing_ids = facts.prefilter_by_ids(fact, raw_rows).select("trans_id")
    # Each ID aggregates to at most one row per file date, plus a null-dated row if already loaded.
    id_totals = (
        union_all([incoming, existing_ids])
        .groupBy("trans_id", "file_dt", is_malformed)
        .agg(F.count("*").alias("rows"), F.sum("amt").alias("amt"))
    )
    first_dt = first("file_dt").over(Window.partitionBy("trans_id").orderBy("file_dt"))
    status_conditions = {
        "malformed": is_malformed,
        "null_id": col("trans_id").isNull(),
        "known": col("first_dt").isNull(),
        "resent": col("first_dt") < col("file_dt"),
        "new": lit(True),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in status_conditions.items())
    )
    status_counts = {
        name: when(col("fate") == name, col("rows")).otherwise(0)
        for name in status_conditions
    }
    is_new = col("fate") == "new"
    return (
        id_totals.withColumn("first_dt", first_dt)
        .filter(col("file_dt").isNotNull())
        .withColumn("fate", status)
        .groupBy("file_dt")
        .agg(
            F.sum("rows").alias("total_rows"),
            *(
                F.sum(count).alias(f"{name}_rows")
                for name, count in status_counts.items()
            ),
            count_if(is_new).alias("new_ids"),
            zeroifnull(F.sum(when(is_new, col("amt")))).cast(TOTAL).alias("new_amt"),
        )
    )


def id_check_dry_run(raw_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Count well-formed rows and those passing the ID check, treating each file date as the only load."""
    is_well_formed = col("is_offered")
    validated = raw_rows.withColumn(
        "is_offered", ~validation.is_malformed(DROP_TRANSACTIONS)
    )
    incoming = validated.select("trans_id", "file_dt", is_well_formed)
    if facts.is_empty(fact):
        passes_check = is_well_formed
    elif facts.has_null_id(fact):
        passes_check = lit(False)
    else:
        existing_ids = facts.prefilter_by_ids(fact, incoming).select(
            "trans_id", lit(True).alias("is_known")
        )
        incoming = Lookup(existing_ids.distinct(), ["trans_id"]).join(incoming, "left")
        passes_check = (
            is_well_formed & col("trans_id").isNotNull() & col("is_known").isNull()
        )
    return incoming.groupBy("file_dt").agg(
        count_if(is_well_formed).alias("offered_rows"),
        count_if(passes_check).alias("passed_rows"),
    )


def conflicting_resends(typed_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Return resent transactions that match none of their ID's original rows: corrections the load drops.

    A transaction version conflicts if and only if it was first seen later than its ID was.
    """
    loaded = facts.with_sentinel_file_date(facts.prefilter_by_ids(fact, typed_rows))
    resent_ids = Lookup(facts.find_resent_ids(typed_rows, loaded), ["trans_id"])
    deliveries = resent_ids.join(
        union_all([typed_rows, loaded.withColumn("card_num", card_key())])
    )
    is_original_in_fact = col("first_dt") == date_literal(facts.SENTINEL_FILE_DATE)
    return (
        deliveries.groupBy(*TRANSACTION_COLUMNS, "first_dt")
        .agg(collect_set("file_dt").alias("nights"))
        .filter(array_min("nights") > col("first_dt"))
        .select(
            *TRANSACTION_COLUMNS,
            explode("nights").alias("file_dt"),
            when(is_original_in_fact, "fact").otherwise("drop").alias("original_in"),
        )
    )
