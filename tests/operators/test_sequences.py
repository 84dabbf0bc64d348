"""Test sequence operations on a hot card whose rows are split into blocks and time buckets."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardsentry.analytics import card_activity
from cardsentry.operators import joins, sequences
from cardsentry.queries.activity import CARD_VELOCITY_SQL, card_velocity
from cardsentry.schemas import FACT_TRANSACTIONS
from tests.event_log import job_group, recording
from tests.support import (
    to_multiset,
    feb,
    make_df,
    rows_to_dicts,
    run_sql,
    collect_tuples,
    write_tables,
)

START = feb(1, "00:00:00")


def test_finds_consecutive_matches_across_block_boundaries(spark):
    def all_below_threshold(window):
        return (
            (window[0]["value"] < 7)
            & (window[1]["value"] < 7)
            & (window[2]["value"] < 7)
        )

    df = spark.range(200).selectExpr(
        "least(id div 5, 9) as key", "id", "id * id % 11 as value"
    )
    sorted_rows = sorted(collect_tuples(df))
    windows = zip(sorted_rows, sorted_rows[1:], sorted_rows[2:])
    expected = [
        (a[1], c[1])
        for a, b, c in windows
        if a[0] == c[0] and max(a[2], b[2], c[2]) < 7
    ]
    matches_df = sequences.find_consecutive_matches(df, "key", 3, all_below_threshold)
    assert to_multiset(
        matches_df.selectExpr("first.id as first_id", "last.id as last_id")
    ) == to_multiset(expected)


def test_gap_equal_to_timeout_does_not_end_session(spark):
    times = [
        START + timedelta(seconds=seconds)
        for seconds in (0, 0, 120, 239, 360, 361, 9000)
    ]
    events_df = make_df(
        spark, FACT_TRANSACTIONS, "card_num trans_date", *(("a", ts) for ts in times)
    )
    sessions_df = sequences.sessionize_events(
        events_df, ["card_num"], "trans_date", timedelta(seconds=120)
    )
    assert sorted(collect_tuples(sessions_df, "run_start", "run_end", "events")) == [
        (times[0], times[3], 4),
        (times[4], times[5], 2),
        (times[6], times[6], 1),
    ]


def test_velocity_matches_reference_across_time_bucket_boundaries(spark):
    rng = random.Random(0)
    offsets = [*(rng.randrange(16 * 48) for _ in range(400)), 9000]
    transactions = [
        (START + timedelta(minutes=30 * n), rng.choice([None, Decimal(-n)]))
        for n in offsets
    ]

    def compute_velocity(as_of):
        last_day = [
            amount
            for ts, amount in transactions
            if timedelta(0) <= as_of - ts < timedelta(1)
        ]
        last_hour = [
            ts
            for ts, _ in transactions
            if timedelta(0) <= as_of - ts < timedelta(hours=1)
        ]
        amounts = [amount for amount in last_day if amount is not None]
        previous_ts = max((ts for ts, _ in transactions if ts < as_of), default=None)
        return (
            "a",
            as_of,
            len(last_hour),
            len(last_day),
            sum(amounts) if amounts else None,
            previous_ts,
        )

    fact_df = make_df(
        spark,
        FACT_TRANSACTIONS,
        "card_num trans_date amt",
        *(("a", *row) for row in transactions),
    )
    assert to_multiset(card_activity.velocity(fact_df)) == to_multiset(
        map(compute_velocity, {ts for ts, _ in transactions})
    )


@pytest.mark.parametrize("hot", [[], ["a"], ["a", " a", ""]])
def test_velocity_is_independent_of_hot_key_selection(
    spark, tmp_path, monkeypatch, hot
):
    rng = random.Random(1)
    times = [
        START + timedelta(hours=n, microseconds=n % 5 // 4) for n in (*range(400), 9000)
    ]
    cards = ["a", "a  ", " a", "", " ", None]
    amounts = [None, Decimal("-0.001"), Decimal(99_999)]
    rows = [(rng.choice(cards), ts, rng.choice(amounts)) for ts in [*times, None] * 2]
    fact_rows = rows_to_dicts("card_num trans_date amt", *rows, *rows[::7])
    data_dir = write_tables(tmp_path, {"fact_transactions": fact_rows})
    monkeypatch.setattr(
        card_activity, "may_be_hot", lambda *_: col("card_num").isin(hot)
    )
    assert to_multiset(card_velocity(spark, data_dir)) == to_multiset(
        run_sql(data_dir, CARD_VELOCITY_SQL)
    )


def test_velocity_is_empty_for_empty_input(spark):
    assert not collect_tuples(card_activity.velocity(make_df(spark, FACT_TRANSACTIONS)))


def make_hourly_transactions(spark, card: str, hour: str):
    return spark.range(0, 40_000, 1, 4).selectExpr(
        f"string({card}) as card_num",
        f"timestamp_ntz'{START}' + make_dt_interval(0, int({hour})) as trans_date",
        "cast(1 as decimal(8,3)) as amt",
    )


def test_velocity_shuffles_unskewed_rows_once_and_preaggregates_hot_card(
    spark, tmp_path
):
    fact_df = make_hourly_transactions(
        spark, card="if(id % 2 = 0, 0, id % 1000)", hour="id div 100"
    )
    with recording(spark, tmp_path / "log") as event_log, job_group(spark, "velocity"):
        assert card_activity.velocity(fact_df).toArrow().num_rows == 20_000 + 400
    assert 20_000 < sum(event_log.shuffled_rows("velocity")) < 23_000


def test_detects_all_hot_cards_when_count_exceeds_max_salted_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    fact_df = make_hourly_transactions(spark, card="id % 3", hour="0")
    assert fact_df.filter(~joins.may_be_hot(fact_df, ["card_num"])).isEmpty()


def test_detects_amount_probing_regardless_of_start_time(spark):
    rows, expected = [], []
    for card in range(40):
        start = START + timedelta(seconds=97 * card)
        step = timedelta(seconds=400 + card % 4 // 3)
        for attempt, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"]):
            rows.append(
                (
                    str(attempt),
                    str(card),
                    start + attempt * step,
                    Decimal(9 - attempt),
                    result,
                )
            )
        if card % 5 == 0:
            rows.append(("between", str(card), start + step / 2, Decimal(1), None))
        elif 3 * step <= timedelta(minutes=20):
            expected.append((str(card), start))
    fact_df = make_df(
        spark, FACT_TRANSACTIONS, "trans_id card_num trans_date amt oper_result", *rows
    )
    assert to_multiset(
        card_activity.amount_probing(fact_df), "card_num", "first_try_dt"
    ) == to_multiset(expected)
