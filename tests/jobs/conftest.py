"""Fixtures for a synthetic single-client bank, small enough to verify job results by hand."""

from __future__ import annotations

import pytest

from cardsentry.plans.history import attach_history
from cardsentry.sources.parquet_tables import ParquetTables
from tests.support import feb, rows_to_dicts, write_tables


@pytest.fixture(scope="session")
def bank(spark, tmp_path_factory):
    """Tables for one client: contract valid through Feb 27, passport blacklisted from Feb 28."""
    client_rows = rows_to_dicts("client_id passport_num", ("client", "passport"))
    tables = {
        "dim_clients": client_rows,
        "dim_accounts": rows_to_dicts("account_num client", ("account", "client")),
        "dim_cards": rows_to_dicts("card_num account_num", ("card  ", "account")),
        "fact_transactions": rows_to_dicts(
            "trans_id trans_date card_num",
            ("old", feb(20, "10:00:00"), "card"),
            ("undated", None, None),
        ),
        "fact_blacklist": rows_to_dicts("passport_num entry_dt", ("other", feb(26))),
        "bank_clients": client_rows,
        "bank_accounts": rows_to_dicts(
            "account valid_to client", ("account", feb(27), "client")
        ),
        "bank_cards": rows_to_dicts(
            "card_num account", ("card ", "account"), (None, None)
        ),
        "drop_transactions": rows_to_dicts(
            "trans_id trans_date amt card_num file_dt",
            ("old", "2024-02-26 10:00:00", "1", "card", feb(26)),
            ("a", "2024-02-26 10:00:00", "1", "card", feb(26)),
            ("b", "2024-02-27 10:00:00", "1", "card", feb(27)),
            ("c", "2024-02-27 11:00:00", "NaN", "card", feb(27)),
            ("b", "2024-02-28 10:00:00", "1", "card", feb(28)),
            ("c", "2024-02-28 11:00:00", "1", "card", feb(28)),
        ),
        "drop_terminals": rows_to_dicts(
            "terminal_id terminal_city file_dt",
            ("T", "here", feb(26)),
            ("T", "there", feb(28)),
        ),
        "drop_blacklist": rows_to_dicts(
            "passport_num entry_dt file_dt",
            ("third", feb(26), feb(26)),
            ("passport", feb(28), feb(27)),
            ("passport", feb(28), feb(28)),
        ),
    }
    return ParquetTables(spark, write_tables(tmp_path_factory.mktemp("bank"), tables))


@pytest.fixture
def with_history(warehouse, bank):
    attach_history(warehouse, bank)
    return warehouse
