"""Tests for history import, rerunning individual steps and warehouse maintenance."""

from __future__ import annotations

import pytest

from cardsentry.analytics.traffic import estimate_active_cards
from cardsentry.operators.rules import INVALID_PASSPORT, EXPIRED_CONTRACT
from cardsentry.plans import history, loads, maintenance, staging
from cardsentry.schemas import (
    DIM_ACCOUNTS,
    DROP_BLACKLIST,
    DROP_TRANSACTIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    REP_FRAUD,
)
from tests.support import to_multiset, feb, make_df, collect_tuples


def make_fact_df(spark, *rows):
    return make_df(
        spark, FACT_TRANSACTIONS, "trans_id card_num trans_date load_dt", *rows
    )


def test_history_import_is_idempotent_and_partitioned_by_day(warehouse, bank):
    history.import_history(warehouse, bank)
    history.import_history(warehouse, bank)
    update = warehouse.update()
    assert collect_tuples(
        update.read_history(FACT_TRANSACTIONS, [feb(20)]), "trans_id"
    ) == [("old",)]
    update.discard_history(FACT_TRANSACTIONS, [feb(20)])
    expected_diff = ("fact_transactions", feb(20), 1, None, "source")
    assert collect_tuples(history.diff_control_totals(bank, update)) == [expected_diff]


def test_appending_nights_is_idempotent(with_history, bank):
    append_by_feed = {
        DROP_TRANSACTIONS: loads.append_transactions,
        DROP_BLACKLIST: loads.append_blacklist,
    }
    for feed, append in [*append_by_feed.items()] * 2:
        with with_history.publishing() as update:
            append(update, staging.stage_feed(update, feed, bank.read(feed)))
    staging.quarantine_rejects(update, DROP_TRANSACTIONS, bank.read(DROP_TRANSACTIONS))
    tables = (FACT_TRANSACTIONS, FACT_BLACKLIST, DROP_TRANSACTIONS.rejects)
    assert [update.read(table).count() for table in tables] == [5, 3, 1]


def test_report_overwrites_only_requested_date_and_rules(spark, with_history):
    expired_accounts_df = make_df(
        spark,
        DIM_ACCOUNTS,
        "account_num valid_to client",
        ("account", feb(1), "client"),
    )
    blacklist_df = make_df(
        spark, FACT_BLACKLIST, "passport_num entry_dt", ("passport", feb(21))
    )
    with with_history.publishing() as update:
        update.replace(DIM_ACCOUNTS, expired_accounts_df)
        update.append(FACT_BLACKLIST, blacklist_df)
    maintenance.backfill_reports(with_history, [feb(19), feb(20), feb(21)])
    maintenance.report(with_history, feb(21), [INVALID_PASSPORT])
    maintenance.report(with_history, feb(22), [EXPIRED_CONTRACT])
    assert to_multiset(
        with_history.read(REP_FRAUD), "report_dt", "event_type"
    ) == to_multiset(
        [
            (feb(21), INVALID_PASSPORT),
            *((feb(day), EXPIRED_CONTRACT) for day in (20, 21, 22)),
        ]
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_unblock_removes_null_ids_and_rewrites_only_affected_partitions(
    spark, warehouse, by_day
):
    history_rows = [
        (trans_id, "a", feb(day, "10:00:00"), None)
        for trans_id, day in (("1", 1), (None, 1), ("2", 2))
    ]
    nightly_rows = [
        (trans_id, "a", None, feb(day))
        for trans_id, day in (("3", 26), (None, 26), ("4", 27))
    ]
    with warehouse.publishing() as update:
        day = history.business_day(FACT_TRANSACTIONS) if by_day else None
        update.append_history(
            FACT_TRANSACTIONS, make_fact_df(spark, *history_rows), day
        )
        update.append(FACT_TRANSACTIONS, make_fact_df(spark, *nightly_rows))
    assert to_multiset(maintenance.unblock_transactions(warehouse)) == to_multiset(
        make_fact_df(spark, history_rows[1], nightly_rows[1])
    )
    snapshot = warehouse.snapshot()
    assert to_multiset(snapshot.read(FACT_TRANSACTIONS)) == to_multiset(
        make_fact_df(spark, *history_rows[::2], *nightly_rows[::2])
    )
    unchanged_parts = set(snapshot.parts_of(FACT_TRANSACTIONS)) & set(
        update.parts_of(FACT_TRANSACTIONS)
    )
    assert {part.day for part in unchanged_parts} == (
        {feb(2), feb(27)} if by_day else {feb(27)}
    )


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, with_history
):
    with with_history.publishing() as update:
        for batch_days in ([26, 27], [27, 28], [27, 28]):
            batch_df = make_fact_df(
                spark, *(("1", None, None, feb(day)) for day in batch_days)
            )
            update.append(FACT_TRANSACTIONS, batch_df)
    maintenance.compact(with_history)
    snapshot = with_history.snapshot()
    assert to_multiset(snapshot.read(FACT_TRANSACTIONS)) == to_multiset(
        update.read(FACT_TRANSACTIONS)
    )
    parts = snapshot.parts_of(FACT_TRANSACTIONS)
    assert [part.day for part in parts] == [None, feb(26), feb(27), feb(28)]
    assert parts[:2] == update.parts_of(FACT_TRANSACTIONS)[:2]


def test_sketches_refresh_incrementally_from_fact_table(spark, with_history):
    def load_and_refresh(*cards: str) -> list[tuple]:
        fact_df = make_fact_df(
            spark, *((card, card, feb(26, "10:00:00"), feb(26)) for card in cards)
        )
        with with_history.publishing() as update:
            update.replace(FACT_TRANSACTIONS, fact_df, [feb(26)])
        return sorted(
            collect_tuples(
                estimate_active_cards(maintenance.refresh_card_sketches(with_history))
            )
        )

    assert load_and_refresh() == [(feb(20), 1, 1, 1)]
    (history_part,) = with_history.snapshot().parts_of(maintenance.CARD_SKETCHES)
    assert load_and_refresh("x", "y")[1:] == [(feb(26), 2, 2, 3)]
    assert load_and_refresh("card ")[1:] == [(feb(26), 1, 1, 1)]
    assert load_and_refresh() == [(feb(20), 1, 1, 1)]
    assert with_history.snapshot().parts_of(maintenance.CARD_SKETCHES) == [history_part]
