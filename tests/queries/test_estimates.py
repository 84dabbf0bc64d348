"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cardsentry.queries.sql_terms import REPORT_DT, is_blacklisted
from cardsentry.schemas import TRANSACTION_COLUMNS
from tests.support import read_rows, run_sql, collect_tuples


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture
def fact(data_dir):
    rows = read_rows(data_dir, "fact_transactions")
    return [
        row | {"card_num": row["card_num"] and row["card_num"].rstrip(" ")}
        for row in rows
    ]


@pytest.mark.parametrize("query", ["approx_active_cards"])
def test_active_cards(query, result, fact):
    cards_by_day = defaultdict(list)
    for row in fact:
        if row["card_num"] is not None and row["trans_date"]:
            cards_by_day[row["trans_date"].date()].append(row["card_num"])

    def get_weekly_active_cards(day):
        return {
            card
            for offset in range(7)
            for card in cards_by_day.get(day - timedelta(offset), ())
        }

    assert sorted(collect_tuples(result)) == [
        (
            day,
            len(cards),
            approx_estimate(len(set(cards))),
            approx_estimate(len(get_weekly_active_cards(day))),
        )
        for day, cards in sorted(cards_by_day.items())
    ]


@pytest.mark.parametrize("query", ["approx_amount_quantiles"])
def test_amount_quantiles(query, result, fact):
    groups = defaultdict(list)
    for row in fact:
        if row["amt"] is not None:
            groups[row["terminal"], row["oper_type"]].append(row["amt"])
    assert len(result) == len(groups)
    for terminal, oper_type, count, max_amount, *estimates in collect_tuples(result):
        amounts = sorted(groups.pop((terminal, oper_type)))
        assert (count, max_amount) == (len(amounts), amounts[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@pytest.mark.parametrize("query", ["approx_heavy_hitters"])
def test_heavy_hitters(query, result, fact):
    columns = {"card": "card_num", "terminal": "terminal"}
    items = ((kind, row[column]) for row in fact for kind, column in columns.items())
    counts = Counter(item for item in items if item[1] is not None)
    estimates = {
        (kind, item): estimate for kind, item, estimate, _ in collect_tuples(result)
    }
    assert len(estimates) == len(result)
    assert set(result["total_rows"].to_pylist()) <= {len(fact)}
    assert estimates.keys() >= {
        item for item, count in counts.items() if count >= len(fact) / 1000
    }
    for item, estimate in estimates.items():
        assert counts[item] >= len(fact) / 2000
        assert abs(estimate - counts[item]) <= len(fact) / 2000


@pytest.mark.parametrize("query", ["approx_drop_profile"])
def test_drop_profile(query, result, data_dir):
    column_values = defaultdict(list)
    for row in read_rows(data_dir, "drop_transactions"):
        for name in TRANSACTION_COLUMNS:
            column_values[row["file_dt"], name].append(row[name])

    def profile_column(values: list) -> tuple:
        lengths = [len(value) for value in values if value is not None]
        length_range = min(lengths, default=None), max(lengths, default=None)
        return (
            len(values),
            values.count(None),
            *length_range,
            approx_estimate(len(set(values) - {None})),
        )

    assert sorted(collect_tuples(result)) == [
        (*key, *profile_column(column_values[key])) for key in sorted(column_values)
    ]


@pytest.mark.parametrize("query", ["blacklist_prescreen"])
def test_prescreen_has_no_false_negatives_and_few_false_positives(
    query, result, data_dir
):
    reference_sql = f"""
        select client_id, passport_num, {is_blacklisted(REPORT_DT, passport="k.passport_num")}
        from bank_clients k where client_id is not null and passport_num is not null
    """
    candidates = set(collect_tuples(run_sql(data_dir, reference_sql)))
    flagged = set(collect_tuples(result))
    assert len(flagged) == len(result)
    assert (
        {candidate for candidate in candidates if candidate[2]} <= flagged <= candidates
    )
    assert sum(not confirmed for *_, confirmed in flagged) <= len(candidates) / 100 + 5
