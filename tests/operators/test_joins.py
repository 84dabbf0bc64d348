"""Test that joins match a plain join and stay balanced when a third of the rows share a key."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_date

from cardsentry.operators import joins
from cardsentry.operators.holders import HolderTables, join_holder_chains
from cardsentry.operators.lookup import Lookup
from tests.support import to_multiset, get_final_plan, collect_tuples

ROW_COUNT = 24_000


def make_skewed_fact_df(spark, value_expr: str = "id"):
    key_expr = "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else string(id % 997) end"
    return spark.range(0, ROW_COUNT, 1, 24).selectExpr(
        f"{key_expr} as key", f"{value_expr} as value"
    )


def make_dimension_df(spark):
    key_expr = "case when id < 2 then 'hot' when id = 2 then null else string(id) end"
    return spark.range(0, 800, 1, 1).selectExpr(f"{key_expr} as key", "id as detail")


def session_with_threshold(spark, threshold: str):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_join_strategies_match_plain_join(spark, how):
    expected = to_multiset(
        make_skewed_fact_df(spark).join(make_dimension_df(spark), "key", how)
    )
    for threshold in ("1m", "2kb", "-1"):
        session = session_with_threshold(spark, threshold)
        lookup = Lookup(make_dimension_df(session), ["key"])
        assert to_multiset(lookup.join(make_skewed_fact_df(session), how)) == expected
        assert (
            to_multiset(lookup.join_in_one_scan(make_skewed_fact_df(session), how))
            == expected
        )
    assert (
        to_multiset(
            joins.skew_join(
                make_skewed_fact_df(session), make_dimension_df(session), ["key"], how
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "threshold, broadcast_by, is_salted",
    [("1m", ["key"], False), ("2kb", ["word"], True), ("-1", [], True)],
)
def test_lookup_respects_broadcast_threshold(spark, threshold, broadcast_by, is_salted):
    session = session_with_threshold(spark, threshold)
    plan = get_final_plan(
        Lookup(make_dimension_df(session), ["key"]).join(make_skewed_fact_df(session))
    )
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == broadcast_by
    assert ("salt" in plan) == is_salted


def test_lookup_rejects_column_types_without_size_estimate(spark):
    with pytest.raises(TypeError, match="cannot measure"):
        Lookup(make_dimension_df(spark).withColumn("nested", array("key")), ["key"])


@pytest.mark.parametrize("value", ["id", "'all copies'"])
def test_salting_distributes_hot_key_across_buckets(shuffling_spark, value):
    salted_df = joins.SaltedRows(
        make_skewed_fact_df(shuffling_spark, value), ["key"]
    ).rows
    bucket_sizes = collect_tuples(salted_df.groupBy("key", "salt").count())
    assert max(size for *_, size in bucket_sizes) < ROW_COUNT / 8
    assert {key for key, salt, _ in bucket_sizes if salt} == {"hot"}


@pytest.mark.parametrize(
    "value", ["struct(array(map('n', id)))", "parse_json(string(id))"]
)
def test_salted_join_preserves_unhashable_columns(shuffling_spark, value):
    fact_df = make_skewed_fact_df(shuffling_spark, value)
    dim_df = make_dimension_df(shuffling_spark)
    salted_df = joins.SaltedRows(fact_df, ["key"]).join(dim_df)
    expected_df = fact_df.join(dim_df, "key")
    projection = "key", "to_json(value)", "detail"
    assert to_multiset(salted_df.selectExpr(*projection)) == to_multiset(
        expected_df.selectExpr(*projection)
    )


@pytest.fixture
def session(spark):
    """Return a session in which AQE can treat a partition of a few kilobytes as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_holder_join_splits_skewed_client_id_across_tasks(session):
    clients_df = make_skewed_fact_df(session, "sha(string(id))").selectExpr(
        "key as client_id",
        *(
            f"value as {name}"
            for name in ("last_name", "first_name", "patronymic", "phone")
        ),
        "value as passport_num",
        "current_date as passport_valid_to",
    )
    owners_df = make_dimension_df(session).selectExpr(
        "string(detail) as account_num", "key as client"
    )
    accounts_df = owners_df.withColumn("valid_to", current_date())
    cards_df = session.range(900).selectExpr(
        "string(id) as card_num", "string(id) as account_num"
    )
    holders_df = join_holder_chains(HolderTables(cards_df, accounts_df, clients_df))
    assert len(re.findall(r"skew=true\).*Inner", get_final_plan(holders_df))) == 2
    account_clients_df = accounts_df.join(
        clients_df, col("client") == col("client_id"), "left"
    )
    expected_df = cards_df.join(account_clients_df, "account_num", "left")
    assert to_multiset(holders_df, "card_num", "phone") == to_multiset(
        expected_df, "card_num", "phone"
    )


def test_aqe_splits_hot_key_in_join_between_aggregations(session):
    fact_df = make_skewed_fact_df(session, "sha(string(id))")
    counts_df = make_dimension_df(session).groupBy("key").count()
    aggregated_df = (
        joins.skew_join(fact_df, counts_df, ["key"]).groupBy("key").agg(F.max("value"))
    )
    assert "skew=true" in get_final_plan(aggregated_df)
