"""Tests for replaying rejected transactions. The malformed values are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardsentry.plans import quarantine, staging
from cardsentry.queries import transactions
from cardsentry.schemas import DROP_TRANSACTIONS, FACT_TRANSACTIONS
from tests.support import (
    to_multiset,
    feb,
    make_df,
    rows_to_dicts,
    run_sql,
    collect_tuples,
    write_tables,
)

COLUMNS = "trans_id trans_date amt file_dt"
EXPECTED_OUTCOMES = {
    ("a", " 26.02.2024 9:00:00 ", "1.046,40", feb(26)): "loaded",
    ("a", None, "-1 046,4 ", feb(26)): "loaded",
    ("a", None, "2.000,00", feb(27)): "resent",
    ("b", "30.02.2024 10:00:00", "1", feb(26)): "malformed",
    ("b", None, "+1.000,5", feb(27)): "loaded",
    ("c", None, "100.000,00", feb(26)): "malformed",
    ("d", None, "1,046.40", feb(26)): "malformed",
    ("e", None, "1.04,40", feb(26)): "malformed",
    ("f", None, "    1.046,40", feb(26)): "malformed",
    ("old", None, "1.046,40", feb(26)): "known",
    (None, None, "1.046,40", feb(26)): "no_id",
}


def test_replay_loads_repaired_rows_once_and_preserves_raw_values(spark, with_history):
    with with_history.publishing() as update:
        staging.stage_feed(
            update,
            DROP_TRANSACTIONS,
            make_df(spark, DROP_TRANSACTIONS, COLUMNS, *EXPECTED_OUTCOMES),
        )
    rerun_outcomes = [
        "known" if initial in ("loaded", "resent") else initial
        for initial in EXPECTED_OUTCOMES.values()
    ]
    for outcomes in (EXPECTED_OUTCOMES.values(), rerun_outcomes):
        records = collect_tuples(
            quarantine.replay_rejected(with_history), *COLUMNS.split(), "outcome"
        )
        assert to_multiset(records) == to_multiset(
            (*row, outcome) for row, outcome in zip(EXPECTED_OUTCOMES, outcomes)
        )
        loaded_df = with_history.read(FACT_TRANSACTIONS).filter("load_dt is not null")
        assert to_multiset(loaded_df, "trans_id", "trans_date", "amt", "load_dt") == {
            ("a", feb(26, "09:00:00"), Decimal("1046.4"), feb(26)): 1,
            ("a", None, Decimal("-1046.4"), feb(26)): 1,
            ("b", None, Decimal("1000.5"), feb(27)): 1,
        }


@pytest.mark.parametrize("stored_ids", [["old"], ["old", None]])
def test_replay_query_matches_reference_sql_for_all_outcomes(
    spark, tmp_path, stored_ids
):
    tables = {
        "drop_transactions": rows_to_dicts(COLUMNS, *EXPECTED_OUTCOMES) * 2,
        "fact_transactions": [{"trans_id": trans_id} for trans_id in stored_ids],
    }
    folder = write_tables(tmp_path, tables)
    result = transactions.replay_rejected_transactions(spark, folder).toArrow()
    assert to_multiset(result) == to_multiset(
        run_sql(folder, transactions.REPLAY_REJECTED_TRANSACTIONS_SQL)
    )
    assert (("blocked",) in to_multiset(result, "outcome")) == (None in stored_ids)
