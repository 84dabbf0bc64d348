"""Exact and approximate transaction aggregates, used as a baseline for setting fraud limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    rtrim,
    sequence,
    spark_partition_id,
    when,
)

from cardsentry.functions.sketches import distinct_estimate, distinct_sketch
from cardsentry.functions.text import card_key
from cardsentry.operators.terminals import with_city_as_of_day
from cardsentry.schemas import COUNT, DATE, SUCCESS, TOTAL, TRANSACTION_COLUMNS

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Frequent-item sketches are merged in groups, so that no single task has to merge them all.
SKETCH_GROUPS = 256
TRACKED_PER_HEAVY_ITEM = 24


def city_turnover(transactions: DataFrame, terminal_snapshots: DataFrame) -> DataFrame:
    """Aggregate distinct successful transactions by day, type and terminal city as of that day."""
    per_terminal = (
        transactions.filter(
            (col("oper_result") == SUCCESS) & col("trans_date").isNotNull()
        )
        .select(*TRANSACTION_COLUMNS)
        .distinct()
        .groupBy("terminal", col("trans_date").cast(DATE).alias("day"), "oper_type")
        .agg(count("*").alias("transactions"), F.sum("amt").alias("total_amt"))
    )
    return (
        with_city_as_of_day(per_terminal, terminal_snapshots)
        .groupBy("day", "city", "oper_type")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("total_amt").cast(TOTAL).alias("total_amt"),
        )
    )


def card_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and an HLL sketch of cards per ``load_dt`` and ``day``."""
    return (
        transactions.dropna(subset=["card_num", "trans_date"])
        .select("load_dt", card_key(), col("trans_date").cast(DATE).alias("day"))
        .groupBy("load_dt", "day")
        .agg(
            count("*").alias("transactions"),
            distinct_sketch(col("card_num")).alias("cards"),
        )
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day active cards from the sketches alone.

    A day may have several sketches, so each nightly load only appends sketches of its own rows.
    """
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            F.sum(when(is_same_day, col("transactions"))).alias("transactions"),
            distinct_estimate(hll_union_agg(when(is_same_day, col("cards")))).alias(
                "cards_day"
            ),
            distinct_estimate(hll_union_agg("cards")).alias("cards_week"),
        )
        .filter(col("transactions").isNotNull())
    )


def amount_quantiles(fact: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate amount quantiles per terminal and type, within a relative ``rank_error``."""
    estimates = percentile_approx("amt", list(QUANTILES.values()), int(1 / rank_error))
    return (
        fact.filter(col("amt").isNotNull())
        .groupBy("terminal", "oper_type")
        .agg(
            count("*").alias("row_count"),
            F.max("amt").alias("max_amt"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(fact: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find cards and terminals that account for at least ``1 / inverse_support`` of transactions.

    Only sketches are shuffled. Their summed counts are accurate to a quarter of that threshold, so
    a cutoff at 75% of it gives no false negatives and reports no item below half the threshold.
    """
    item_cols = {"card": rtrim("card_num"), "terminal": col("terminal")}
    capacity = lit(TRACKED_PER_HEAVY_ITEM * inverse_support)
    return (
        fact.groupBy(spark_partition_id() % SKETCH_GROUPS)
        .agg(
            *(
                call_function("approx_top_k", c, capacity, capacity)
                for c in item_cols.values()
            )
        )
        .toDF("group", *item_cols)
        .unpivot("group", list(item_cols), "kind", "counts")
        .select("kind", inline("counts"))
        .groupBy("kind", "item")
        .agg(F.sum("count").alias("estimate"))
        .withColumn("total_rows", lit(fact.count()).cast(COUNT))
        .filter(col("item").isNotNull())
        .filter(col("estimate") >= 0.75 * col("total_rows") / inverse_support)
    )
