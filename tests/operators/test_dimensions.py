"""Test dimension upserts against a two-step reference: insert new keys, then update changes."""

from __future__ import annotations

from datetime import datetime, time

import pytest

from cardsentry.operators import dimensions
from cardsentry.operators.dimensions import ACCOUNTS, CARDS
from cardsentry.operators.terminals import TRACKED_COLUMNS, merge_terminal_lists
from cardsentry.schemas import (
    BANK_CARDS,
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_TERMINALS,
    DROP_TERMINALS,
)
from tests.awkward import NIGHTS, RandomDataGenerator
from tests.support import to_multiset, feb, get_final_plan, make_df, rows_to_dicts

OLD, NEW, NEWER = (datetime(year, 1, 1) for year in (2020, 2023, 2024))
ACCOUNT_COLUMNS = " ".join(DIM_ACCOUNTS.columns)
TERMINAL_COLUMNS = " ".join(DIM_TERMINALS.columns)


def insert_new(target: list[dict], source: list[dict], key: str) -> list[dict]:
    existing_keys = {row[key] for row in target} - {None}
    return target + [row for row in source if row[key] not in existing_keys]


def overwrite_changed(
    target: list[dict], source: list[dict], key: str, columns: list[str]
):
    def has_changes(src: dict) -> bool:
        matches = [
            row for row in target if row[key] == src[key] and row[key] is not None
        ]
        return any(
            row[c] != src[c] for row in matches for c in columns if c != "update_dt"
        )

    def sort_key(src: dict) -> list:
        return [(src[name] is not None, src[name]) for name in columns]

    sorted_changes = sorted(filter(has_changes, source), key=sort_key)
    updates = {
        src[key]: {name: src[name] for name in columns} for src in sorted_changes
    }
    return [row | updates.get(row[key], {}) for row in target]


def merge_accounts(spark, target: list[tuple], source: list[tuple]):
    dfs = (
        make_df(spark, DIM_ACCOUNTS, ACCOUNT_COLUMNS, *rows)
        for rows in (target, source)
    )
    return to_multiset(dimensions.merge(*dfs, ACCOUNTS))


def test_account_merge_preserves_create_dt_and_ignores_timestamp_only_changes(spark):
    target = [
        ("changed", feb(1), "a", OLD, OLD),
        ("restamped", None, "a", OLD, None),
        ("gone", feb(1), "a", OLD, None),
        (None, feb(1), "a", OLD, None),
    ]
    source = [
        ("changed", None, "a", NEW, None),
        ("restamped", None, "a", NEW, NEW),
        ("new", feb(2), "b", NEW, NEWER),
        (None, feb(1), "a", OLD, None),
    ]
    expected = [("changed", None, "a", OLD, None), *target[1:], *source[2:]]
    assert merge_accounts(spark, target, source) == to_multiset(expected)


def test_card_merge_ignores_key_padding_and_sets_update_dt_to_run_time(spark):
    target = [("1 ", "a", OLD), ("2", "a", OLD)]
    source = [
        ("1", "a ", NEW.replace(microsecond=499_999)),
        ("2  ", "a", NEW),
        ("3 ", "a", NEW),
    ]
    source_df = make_df(spark, BANK_CARDS, "card_num account create_dt", *source)
    merged_df = dimensions.merge(
        make_df(spark, DIM_CARDS, "card_num account_num create_dt", *target),
        dimensions.prepare_for_merge(source_df, run_time=NEWER),
        CARDS,
    )
    expected = [("1", "a ", NEW, NEWER), ("2", "a", OLD, None), ("3", "a", NEW, NEWER)]
    assert to_multiset(merged_df) == to_multiset(expected)


@pytest.mark.parametrize("hot_keys", [[], [None, *map(str, range(20))]])
def test_merge_matches_reference_with_duplicate_keys_on_both_sides(
    shuffling_spark, hot_keys
):
    rng = RandomDataGenerator(1)

    def make_account() -> tuple:
        key = rng.mostly(str(rng.randrange(120)), None)
        timestamps = rng.stamps(False).values()
        return key, rng.mostly(feb(1), None), rng.one("a", "b", None), *timestamps

    def add_skew(rows) -> list[tuple]:
        return [
            row
            for row in map(tuple, rows)
            for _ in range(1000 if row[0] in hot_keys else 1)
        ]

    target, source = ([make_account() for _ in range(250)] for _ in range(2))
    source_dicts = rows_to_dicts(ACCOUNT_COLUMNS, *source)
    after_insert = insert_new(
        rows_to_dicts(ACCOUNT_COLUMNS, *target), source_dicts, "account_num"
    )
    expected = overwrite_changed(
        after_insert, source_dicts, "account_num", ["update_dt", "valid_to", "client"]
    )
    dfs = (
        make_df(shuffling_spark, DIM_ACCOUNTS, ACCOUNT_COLUMNS, *add_skew(rows))
        for rows in (target, source)
    )
    merged_df = dimensions.merge(*dfs, ACCOUNTS)
    assert to_multiset(merged_df) == to_multiset(add_skew(map(dict.values, expected)))
    plan = get_final_plan(merged_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert ("BroadcastHashJoin" in plan) == bool(hot_keys)


@pytest.mark.parametrize("done", [0, 2])
def test_single_pass_terminal_merge_matches_sequential_nightly_merges(spark, done):
    rng = RandomDataGenerator(2)
    pending_rows = []
    snapshots = [[]]
    for night in NIGHTS:
        midnight = datetime.combine(night, time.min)
        ids = (rng.mostly(str(rng.randrange(40)), None) for _ in range(50))
        terminals = [
            (key, rng.mostly("POS", None), rng.one("a", "b", None), "1") for key in ids
        ]
        pending_rows += [(*row, night) for row in terminals if night >= NIGHTS[done]]
        source = rows_to_dicts(
            TERMINAL_COLUMNS, *((*row, midnight, None) for row in terminals)
        )
        after_insert = insert_new(snapshots[-1], source, "terminal_id")
        updates = [row | {"update_dt": midnight} for row in source]
        snapshots.append(
            overwrite_changed(
                after_insert, updates, "terminal_id", [*TRACKED_COLUMNS, "update_dt"]
            )
        )

    merged_df = merge_terminal_lists(
        make_df(
            spark, DIM_TERMINALS, TERMINAL_COLUMNS, *map(dict.values, snapshots[done])
        ),
        make_df(spark, DROP_TERMINALS, " ".join(DROP_TERMINALS.columns), *pending_rows),
        NIGHTS[done:],
    )
    expected = zip(NIGHTS[done:], snapshots[done + 1 :], strict=True)
    assert to_multiset(merged_df) == to_multiset(
        (*row.values(), night) for night, rows in expected for row in rows
    )
