"""Test that file dates in landed drop tables are discovered without unnecessary scans."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cardsentry.operators.frames import exclude_nights
from cardsentry.schemas import DROP_BLACKLIST, DROP_TERMINALS, DROP_TRANSACTIONS
from cardsentry.sources.drops import MissingDropsError, DropTables
from cardsentry.sources.parquet_tables import ParquetTables
from tests.event_log import recording
from tests.support import to_arrow, feb, make_df, collect_tuples

FILE_DATES_BY_FEED = {
    DROP_TRANSACTIONS: [*map(feb, range(1, 21)), None],
    DROP_TERMINALS: list(map(feb, range(1, 19))),
    DROP_BLACKLIST: [feb(19), feb(22)],
}


@pytest.fixture
def drops(spark, tmp_path):
    """Create drop tables with one single-row Parquet row group per file date."""
    for feed, file_dates in FILE_DATES_BY_FEED.items():
        arrow_table = to_arrow(
            feed, ({"file_dt": file_date} for file_date in file_dates)
        )
        pq.write_table(arrow_table, tmp_path / f"{feed.name}.parquet", row_group_size=1)
    return DropTables(ParquetTables(spark, str(tmp_path)), str(tmp_path / "receipts"))


def test_pending_date_lookup_does_not_scan_processed_dates(
    spark, drops, warehouse, tmp_path
):
    assert drops.waiting_nights() == [*map(feb, range(1, 21)), feb(22)]
    drops.mark_processed(
        [feb(day) for day in range(2, 20) if day != 9], warehouse.snapshot()
    )
    with recording(spark, tmp_path / "log") as event_log:
        assert drops.waiting_nights() == [feb(1), feb(9), feb(20), feb(22)]
    assert event_log.rows_scanned(f"{tmp_path}/drop_transactions") == 3


def test_requeue_skips_transaction_scan_for_dates_in_other_feeds(
    spark, drops, warehouse, tmp_path
):
    with recording(spark, tmp_path / "log") as event_log:
        drops.offer_again([feb(17), feb(18), feb(19)], warehouse.snapshot())
    assert not event_log.scans(f"{tmp_path}/drop_transactions")


def test_requeue_fails_only_if_date_is_missing_from_all_feeds(drops, warehouse):
    drops.offer_again([], warehouse.snapshot())
    drops.offer_again([feb(18), feb(20), feb(22)], warehouse.snapshot())
    with pytest.raises(MissingDropsError, match="2024-02-21"):
        drops.offer_again(list(map(feb, range(18, 24))), warehouse.snapshot())


def test_excludes_years_of_non_contiguous_dates(spark):
    excluded_dates = [date.max, *(feb(2) - timedelta(days=2 * n) for n in range(1000))]
    df = make_df(
        spark, DROP_BLACKLIST, "file_dt", (feb(1),), (feb(2),), (feb(3),), (feb(3),)
    )
    filtered_df = exclude_nights(df, excluded_dates)
    assert sorted(collect_tuples(filtered_df, "file_dt")) == [
        (feb(1),),
        (feb(3),),
        (feb(3),),
    ]
