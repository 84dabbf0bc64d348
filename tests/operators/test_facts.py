"""Test which incoming rows are appended to the fact tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardsentry.operators import facts
from cardsentry.schemas import DROP_BLACKLIST, DROP_TRANSACTIONS, FACT_TRANSACTIONS
from tests.event_log import recording
from tests.support import to_multiset, feb, get_final_plan, make_df, collect_tuples


def offered(spark, *rows):
    return make_df(spark, DROP_TRANSACTIONS, "trans_id file_dt", *rows).select(
        "trans_id", "file_dt"
    )


def make_fact_df(spark, *ids):
    return make_df(
        spark, FACT_TRANSACTIONS, "trans_id", *((trans_id,) for trans_id in ids)
    )


@pytest.mark.parametrize("loaded", [[], ["1", "1", "9"], ["9", None], ["a"]])
def test_nightly_load_matches_sql_not_in_semantics(spark, loaded):
    source_df = offered(
        spark, *((trans_id, feb(26)) for trans_id in ("1", "01", "1 ", "2", "2", None))
    )
    fact_df = make_fact_df(spark, *loaded)
    not_in_sql = (
        "select * from {rows} where trans_id not in (select trans_id from {fact})"
    )
    assert to_multiset(facts.new_in_night(source_df, fact_df)) == to_multiset(
        spark.sql(not_in_sql, rows=source_df, fact=fact_df)
    )


def test_backlog_loads_each_id_from_its_earliest_file_date(shuffling_spark):
    earliest_rows = [("2", feb(26)), ("2", feb(26)), ("3", feb(28))]
    source_df = offered(
        shuffling_spark, ("2", feb(27)), ("1", feb(26)), (None, feb(26)), *earliest_rows
    )
    new_df = facts.new_in_backlog(source_df, make_fact_df(shuffling_spark, "1"))
    assert to_multiset(new_df) == to_multiset(earliest_rows)
    assert "Broadcast" not in get_final_plan(new_df)


def test_null_id_in_fact_table_is_detected_and_logged(spark, caplog):
    assert facts.has_null_id(make_fact_df(spark, "1", None))
    assert "null trans_id" in caplog.text


def test_blacklist_filter_keeps_only_entries_matching_file_date(spark):
    rows = (
        ("passport", day, feb(26)) for day in (feb(25), feb(26), feb(26), feb(27), None)
    )
    blacklist_df = make_df(
        spark, DROP_BLACKLIST, "passport_num entry_dt file_dt", *rows
    )
    assert (
        collect_tuples(facts.filter_same_day_entries(blacklist_df))
        == [("passport", feb(26))] * 2
    )


def test_deduplication_keeps_one_whole_row_per_id_and_sorts_nulls_last(spark):
    noon = feb(1, "12:00:00")
    columns = "trans_id trans_date amt card_num"
    rows = [
        ("1", None, Decimal(1), "a"),
        ("1", noon, Decimal(7), "b "),
        ("1", noon, Decimal(7), "b"),
        ("1", noon, None, "a"),
        ("2", None, None, "c "),
        (None, noon, None, None),
    ]
    deduplicated_df = facts.deduplicate_by_id(
        make_df(spark, FACT_TRANSACTIONS, columns, *rows)
    )
    assert sorted(
        collect_tuples(deduplicated_df, *columns.split(), "copies", "versions")
    ) == [
        ("1", noon, Decimal(7), "b", 4, 3),
        ("2", None, None, "c", 1, 1),
    ]


def test_prefilter_stays_selective_when_large_batch_resends_a_few_old_ids(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")

    def make_ids_df(*bounds: int):
        return session.range(*bounds).selectExpr("lpad(string(id), 6, '0') as trans_id")

    resent_df = make_ids_df(0, 100_000, 200)
    candidates = to_multiset(
        facts.prefilter_by_ids(
            make_ids_df(100_000), resent_df.union(make_ids_df(100_000, 110_000))
        )
    )
    assert not to_multiset(resent_df) - candidates
    assert candidates.total() < 1000


def test_prefilter_is_deterministic_for_large_batch(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    fact_df = session.range(20_000).selectExpr("lpad(string(id), 5, '0') as trans_id")
    batch_df = fact_df.filter("trans_id like '%0'")
    first, second, third = (
        to_multiset(facts.prefilter_by_ids(fact_df, batch_df)) for _ in range(3)
    )
    assert first == second == third


def test_prefilter_finds_id_range_and_old_ids_in_one_scan_of_large_batch(
    spark, tmp_path
):
    session = spark.newSession()
    batch_dir = str(tmp_path / "night")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    session.range(5000).selectExpr("string(id) as trans_id").write.parquet(batch_dir)
    with recording(spark, tmp_path / "log") as event_log:
        candidates_df = facts.prefilter_by_ids(
            make_fact_df(session, "0", "999", "a"), session.read.parquet(batch_dir)
        )
    assert event_log.rows_scanned(batch_dir) == 5000
    assert sorted(collect_tuples(candidates_df, "trans_id")) == [("0",), ("999",)]


@pytest.mark.parametrize("threshold", ["10m", "10", "0", "-1"])
@pytest.mark.parametrize("ids", [[], [None], ["", "1", "1", None, "5", "5", "я"]])
def test_edge_case_ids_load_consistently_across_broadcast_thresholds(
    spark, threshold, ids
):
    session = spark.newSession()
    loaded_ids = ("", "5", "я")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [(trans_id, feb(26)) for trans_id in ids]
    new_df = facts.first_deliveries(
        offered(session, *rows), make_fact_df(session, *loaded_ids)
    )
    assert to_multiset(new_df) == to_multiset(
        row for row in rows if row[0] not in (None, *loaded_ids)
    )
