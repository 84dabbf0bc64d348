"""Test queries that read drop files against a simple reference parser run on the same bytes."""

from __future__ import annotations

from collections import Counter

import pytest

from cardsentry.queries import sql_terms
from cardsentry.queries.dataset import NEXT_NIGHT
from cardsentry.queries.nightly import NIGHTLY_CATCH_UP_SQL, NIGHTLY_RUN_SQL
from cardsentry.queries.transactions import APPEND_TRANSACTIONS_CATCH_UP_SQL
from cardsentry.schemas import DROP_FEEDS
from tests.drop_files import read_inbox
from tests.support import (
    INPUT_TABLES,
    to_multiset,
    read_rows,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def inbox(data_dir):
    return read_inbox(read_rows(data_dir, "inbox_files"))


@pytest.fixture
def landed(data_dir, inbox, tmp_path):
    """Return a factory that writes the input tables, using parsed file rows as the drop tables."""
    tables = {table.name: read_rows(data_dir, table.name) for table in INPUT_TABLES}
    return lambda **overrides: write_tables(tmp_path, tables | inbox | overrides)


def to_result_multiset(rows: list[dict], columns: list[str]) -> Counter:
    rows_with_report_dt = (row | {"report_dt": row["file_dt"]} for row in rows)
    return to_multiset(
        [tuple(row[name] for name in columns) for row in rows_with_report_dt]
    )


@pytest.mark.parametrize(
    "query, rows",
    [
        ("read_transaction_files", "drop_transactions"),
        ("read_terminal_workbooks", "drop_terminals"),
        ("read_blacklist_workbooks", "drop_blacklist"),
        ("unreadable_drops", "problems"),
    ],
)
def test_file_readers_match_reference_parser(query, rows, result, inbox):
    assert to_multiset(result) == to_result_multiset(inbox[rows], result.column_names)


@pytest.mark.parametrize("query", ["office_delivery_quality"])
def test_office_delivery_quality_counts_each_row_once(query, result, inbox, landed):
    read_counts = Counter()
    unreadable_counts = Counter()
    valid_counts = Counter()
    for folder, night, feed, valid, malformed, unreadable in collect_tuples(result):
        read_counts[folder, night, feed] += valid + malformed
        unreadable_counts[folder, night] += unreadable
        valid_counts[night, feed] += valid

    def get_delivery_key(row: dict) -> tuple:
        return row["path"].rpartition("/")[0], row["file_dt"]

    feeds = [feed.name for feed in DROP_FEEDS]
    assert read_counts == Counter(
        (*get_delivery_key(row), feed) for feed in feeds for row in inbox[feed]
    )
    assert unreadable_counts == Counter(map(get_delivery_key, inbox["problems"]))
    valid_rows_sql = f"""
        with {sql_terms.TYPED_CTE}, {sql_terms.TERMINAL_LISTS_CTE}, {sql_terms.BLACKLIST_DROPS_CTE}
        select file_dt, 'drop_transactions' from typed
        union all select file_dt, 'drop_terminals' from lists
        union all select file_dt, 'drop_blacklist' from listed
    """
    assert valid_counts == to_multiset(run_sql(landed(), valid_rows_sql))


@pytest.mark.parametrize("query", ["nightly_run_from_files"])
def test_nightly_report_from_files_matches_report_from_tables(
    query, result, inbox, landed
):
    pending_dates = [
        file["file_dt"] for file in inbox["files"] if file["feed"] == "drop_terminals"
    ]
    expected = pending_dates and run_sql(
        landed(), NIGHTLY_RUN_SQL.replace(str(NEXT_NIGHT), str(min(pending_dates)))
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", ["stream_drop_folder"])
def test_streaming_load_matches_batch_regardless_of_file_order(query, result, landed):
    assert to_multiset(result) == to_multiset(
        run_sql(landed(), APPEND_TRANSACTIONS_CATCH_UP_SQL)
    )


@pytest.mark.parametrize("query", ["stream_nightly_reports"])
def test_streaming_reports_match_batch_regardless_of_file_order(
    query, result, inbox, landed
):
    # A file's date counts as a batch date even if the file has no readable rows.
    batch_dates = [{"file_dt": file["file_dt"]} for file in inbox["files"]]
    assert to_multiset(result) == to_multiset(
        run_sql(landed(drop_terminals=batch_dates), NIGHTLY_CATCH_UP_SQL)
    )


@pytest.mark.parametrize("query", ["incomplete_night_hold"])
def test_held_batches_finish_with_incomplete_office_deliveries_excluded(
    query, result, inbox, landed
):
    def get_delivery_key(row: dict) -> tuple:
        return row["file_dt"], row["path"].rpartition("/")[0]

    missing = Counter(
        {
            key: 3 - count
            for key, count in Counter(map(get_delivery_key, inbox["files"])).items()
        }
    )
    unreadable = Counter(
        get_delivery_key(row)
        for row in inbox["problems"]
        if row["path"].endswith("xlsx")
    )
    incomplete = missing + unreadable
    filtered_inbox = {
        name: [row for row in rows if get_delivery_key(row) not in incomplete]
        for name, rows in inbox.items()
    }
    tables_dir = landed(**filtered_inbox | {"drop_terminals": filtered_inbox["files"]})
    appended_counts = to_multiset(
        run_sql(tables_dir, APPEND_TRANSACTIONS_CATCH_UP_SQL), "load_dt"
    )
    alert_counts = to_multiset(run_sql(tables_dir, NIGHTLY_CATCH_UP_SQL), "report_dt")
    assert to_multiset(result) == to_multiset(
        (
            night,
            *(
                sum(n for key, n in counts.items() if key[0] == night)
                for counts in (missing, unreadable)
            ),
            any(key[0] <= night for key in incomplete),
            appended_counts[night,],
            alert_counts[night,],
        )
        for night in {file["file_dt"] for file in inbox["files"]}
    )
