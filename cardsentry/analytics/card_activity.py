"""Fraud signals derived from each card's transaction sequence."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    when,
)

from cardsentry.functions.text import card_key
from cardsentry.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    time_bucket_start,
)
from cardsentry.operators.frames import union_all
from cardsentry.operators.joins import may_be_hot
from cardsentry.operators.lookup import Lookup
from cardsentry.operators.sequences import (
    find_consecutive_matches,
    with_overlapping_spans,
)
from cardsentry.schemas import REJECT, SUCCESS, TOTAL
from cardsentry.storage.scratch import materialize

# Warehouse timestamps have one-second precision. With one row per card and second, these time
# bucket sizes bound the rows in a window partition, regardless of the card's volume.
VELOCITY_SPAN = 7 * MICROS_PER_DAY
HOP_SPAN = MICROS_PER_DAY


def _card_transactions(fact: DataFrame) -> DataFrame:
    has_card_and_time = col("card_num").isNotNull() & col("trans_date").isNotNull()
    return fact.filter(has_card_and_time).withColumn("card_num", card_key())


def _with_epoch_micros(rows: DataFrame) -> DataFrame:
    return rows.withColumn("micros", epoch_micros(col("trans_date")))


def velocity(fact: DataFrame) -> DataFrame:
    """Compute trailing 1h and 24h activity and the previous transaction time per card and timestamp.

    Regular cards need a single shuffle. Only hot keys are pre-aggregated by timestamp and split
    into time buckets, which costs extra shuffles but spreads the skewed data across many tasks.
    """
    transactions = _card_transactions(fact).select("card_num", "trans_date", "amt")
    is_hot = may_be_hot(transactions, ["card_num"])
    # Repartition first to keep the derived columns out of the shuffle.
    regular = _with_epoch_micros(
        transactions.filter(~is_hot).repartition("card_num")
    ).withColumns(
        {
            "uses": lit(1),
            "amounts": col("amt").isNotNull().cast("int"),
            "thousandths": _to_thousandths(col("amt")),
            "is_own": lit(True),
        }
    )
    hot = _timestamp_totals_by_bucket(transactions.filter(is_hot))
    return union_all(
        [
            _trailing_velocity(regular, "card_num"),
            _trailing_velocity(hot, "card_num", "span"),
        ]
    )


def _to_thousandths(amount: Column) -> Column:
    return (amount * 1000).cast("bigint")


def _trailing_velocity(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute velocity metrics for each timestamp flagged ``is_own``, partitioned by ``keys``.

    Each trailing total is the difference of two running totals. A sliding frame would be
    re-aggregated for every row, which is quadratic for a card that is used every second.
    """
    window = Window.partitionBy(*keys).orderBy("micros")

    def trailing_sum(column: str, lookback_micros: int) -> Column:
        before_lookback = window.rangeBetween(
            Window.unboundedPreceding, -lookback_micros
        )
        return F.sum(column).over(window) - coalesce(
            F.sum(column).over(before_lookback), lit(0)
        )

    amount = trailing_sum("thousandths", MICROS_PER_DAY).cast("decimal(18,0)") * expr(
        "0.001"
    )
    # Rows sharing a timestamp get the same totals, but only the first gets the previous timestamp.
    is_first_at_timestamp = ~col("previous_dt").eqNullSafe(col("trans_date"))
    return (
        rows.select(
            "card_num",
            "trans_date",
            trailing_sum("uses", MICROS_PER_HOUR).alias("count_1h"),
            trailing_sum("uses", MICROS_PER_DAY).alias("count_24h"),
            when(trailing_sum("amounts", MICROS_PER_DAY) > 0, amount)
            .cast(TOTAL)
            .alias("amt_24h"),
            lag("trans_date").over(window).alias("previous_dt"),
            "is_own",
        )
        .filter(col("is_own") & is_first_at_timestamp)
        .drop("is_own")
    )


def _timestamp_totals_by_bucket(uses: DataFrame) -> DataFrame:
    """Aggregate by card and timestamp, replicating the totals into each time bucket that needs them."""
    timestamp_totals = materialize(
        uses.groupBy("card_num", "trans_date").agg(
            count("*").alias("uses"),
            count("amt").alias("amounts"),
            _to_thousandths(F.sum("amt")).alias("thousandths"),
        )
    )
    bucketed = with_overlapping_spans(
        _with_epoch_micros(timestamp_totals), VELOCITY_SPAN, MICROS_PER_DAY
    )
    return union_all([bucketed, _carry_forward_last_transaction(timestamp_totals)])


def _carry_forward_last_transaction(uses: DataFrame) -> DataFrame:
    """Carry each time bucket's last transaction time forward to the card's next non-empty bucket."""
    bucket = time_bucket_start(epoch_micros(col("trans_date")), VELOCITY_SPAN).alias(
        "span"
    )
    last_transactions = uses.groupBy("card_num", bucket).agg(
        F.max("trans_date").alias("trans_date")
    )
    next_bucket = lead("span").over(Window.partitionBy("card_num").orderBy("span"))
    return _with_epoch_micros(
        last_transactions.withColumn("span", next_bucket).dropna(subset="span")
    )


def city_hops(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Return transactions whose card was used in another city at the same time or up to an hour earlier."""
    visit_keys = ["card_num", "trans_date", "city"]
    transactions = _card_transactions(fact).select(
        "trans_id", "card_num", "trans_date", "terminal"
    )
    with_city = materialize(
        Lookup(cities, ["terminal"]).join_in_one_scan(transactions).drop("terminal")
    )
    visits = _with_epoch_micros(with_city.select(visit_keys).distinct())
    window = Window.partitionBy("card_num", "span").orderBy("micros", "city")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    micros = col("micros")
    # The latest transaction in another city is the one just before the most recent city change.
    prev_city_micros = when(
        lag("city").over(window) != col("city"), lag(micros).over(window)
    )
    is_hop = (micros - F.max("left_at").over(running_window) <= MICROS_PER_HOUR) | col(
        "is_tied"
    )
    hops = (
        with_overlapping_spans(visits, HOP_SPAN, MICROS_PER_HOUR)
        .withColumns(
            {
                "left_at": prev_city_micros,
                "is_tied": lead(micros).over(window) == micros,
            }
        )
        .withColumn("is_hop", is_hop)
        .filter(col("is_own") & col("is_hop"))
    )
    return (
        Lookup(hops.select(visit_keys), visit_keys)
        .join(with_city, "left_semi")
        .select("trans_id", "card_num", col("trans_date").alias("event_dt"), "city")
        .distinct()
    )


def amount_probing(
    fact: DataFrame,
    num_rejections: int = 3,
    max_duration: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Detect limit probing: rapid consecutive rejections followed by a success, with decreasing amounts."""

    def is_probing(sequence: list[Column]) -> Column:
        conditions = [
            *(attempt["oper_result"] == REJECT for attempt in sequence[:-1]),
            sequence[-1]["oper_result"] == SUCCESS,
            *(earlier["amt"] > later["amt"] for earlier, later in pairwise(sequence)),
            sequence[-1]["trans_date"] <= sequence[0]["trans_date"] + max_duration,
        ]
        return reduce(and_, conditions)

    attempts = (
        _card_transactions(fact)
        .dropna(subset=["trans_id", "amt"])
        .select("card_num", "trans_date", "trans_id", "amt", "oper_result")
    )
    candidates = _filter_near_rejections(
        attempts, num_rejections, max_duration
    ).distinct()
    return find_consecutive_matches(
        candidates, "card_num", num_rejections + 1, is_probing
    ).select(
        "last.trans_id",
        "last.card_num",
        col("last.trans_date").alias("event_dt"),
        "last.amt",
        col("first.trans_date").alias("first_try_dt"),
        col("first.amt").alias("first_try_amt"),
    )


def _filter_near_rejections(
    attempts: DataFrame, num_rejections: int, max_duration: timedelta
) -> DataFrame:
    """Prefilter to attempts with enough nearby rejections to form a sequence, reducing the rows to sort.

    A sequence fits in two adjacent time buckets of size ``max_duration``. Qualifying bucket pairs
    are kept in full, so dropping the rest neither splits a sequence nor creates a false one.
    """
    bucket_size = max(1, max_duration // timedelta(microseconds=1))
    bucketed = attempts.withColumn(
        "slot", time_bucket_start(epoch_micros(col("trans_date")), bucket_size)
    )
    bucket = col("slot")
    pair_start = col("pair_start")
    candidate_buckets = (
        bucketed.filter(col("oper_result") == REJECT)
        .select(
            "card_num", explode(array(bucket - bucket_size, bucket)).alias("pair_start")
        )
        .groupBy("card_num", "pair_start")
        .count()
        .filter(col("count") >= num_rejections)
        .select(
            "card_num",
            explode(array(pair_start, pair_start + bucket_size)).alias("slot"),
        )
    )
    return (
        Lookup(candidate_buckets, ["card_num", "slot"])
        .join(bucketed, "left_semi")
        .select(attempts.columns)
    )
