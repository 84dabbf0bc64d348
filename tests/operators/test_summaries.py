"""Test sketches and Bloom filters at cardinalities too high for them to represent exactly."""

from __future__ import annotations

from collections import Counter

import pytest

from cardsentry.analytics import traffic
from cardsentry.functions.sketches import distinct_estimate, distinct_sketch
from cardsentry.operators.bloom import BloomFilter
from tests.support import read_files, collect_tuples


def make_numbers_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("string(id) as number")


@pytest.mark.parametrize("key_count", [0, 30, 20_000])
def test_saved_bloom_filter_is_compact_and_matches_all_keys_with_few_false_positives(
    spark, tmp_path, key_count
):
    keys_df = make_numbers_df(spark, 0, key_count)
    BloomFilter.of(keys_df, key_count).write(str(tmp_path))
    assert sum(map(len, read_files(tmp_path).values())) <= 4 * key_count + 1000
    loaded_filter = BloomFilter.read(spark, str(tmp_path))
    assert loaded_filter.screen(keys_df, ["number"]).count() == key_count
    assert (
        loaded_filter.screen(make_numbers_df(spark, -50_000, 0), ["number"]).count()
        <= 500
    )


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    def estimate(df) -> int:
        return df.agg(distinct_estimate(distinct_sketch(df["number"]))).first()[0]

    unique_df = make_numbers_df(spark, 0, 200_000)
    assert estimate(unique_df) == pytest.approx(200_000, rel=0.03)
    assert estimate(unique_df.union(unique_df).repartition(3)) == estimate(unique_df)


def test_detects_heavy_hitters_among_many_rare_items(spark):
    row_count, session = 200_000, spark.newSession()
    # Disable partition coalescing so some tasks have no sketch, as happens on a large cluster.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    card_expr = "if(id % 3 = 0, 'hot', if(id % 7 = 0, 'warm ' || bigint(sqrt(id % 9000)), string(id)))"
    fact_df = session.range(row_count).selectExpr(
        f"{card_expr} as card_num", "string(null) as terminal"
    )
    counts = Counter(item for (item,) in collect_tuples(fact_df, "card_num"))
    estimates = dict(collect_tuples(traffic.heavy_hitters(fact_df), "item", "estimate"))
    assert estimates.keys() >= {
        item for item, count in counts.items() if count >= row_count / 1000
    }
    assert estimates == pytest.approx(
        {item: counts[item] for item in estimates}, abs=row_count / 2000
    )
