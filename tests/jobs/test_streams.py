"""Tests that streaming output is independent of input order, batch boundaries and restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsentry.cli import STREAMS
from cardsentry.plans import drills, loads
from cardsentry.plans.nightly import NightlyJob
from cardsentry.queries import sql_terms, streams
from cardsentry.queries.dataset import Dataset
from cardsentry.schemas import (
    DIM_TERMINALS,
    DROP_TRANSACTIONS,
    FACT_TRANSACTIONS,
    LATE_FILES,
    REP_FRAUD,
    UNREADABLE_INPUT,
)
from cardsentry.sources import parquet_tables
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.streaming import alerts, bursts, terminals, transactions
from cardsentry.streaming.job import StreamJob
from cardsentry.streaming.nightly import create_nightly_stream_job
from tests.drop_files import build_transaction_file, workbook
from tests.event_log import recording
from tests.support import (
    to_arrow,
    to_multiset,
    feb,
    read_files,
    rows_to_dicts,
    read_rows,
    run_sql,
    collect_tuples,
    write_files,
)

INITIAL_LOAD_SQL = f"""
with fact_transactions as (select '' as trans_id where false), {sql_terms.APPENDED_CTE} from appended
"""
EXPECTED_OUTPUTS = {
    "transactions": (FACT_TRANSACTIONS, INITIAL_LOAD_SQL),
    "alerts": (alerts.LIVE_ALERTS, streams.STREAM_FRAUD_ALERTS_SQL),
    "bursts": (bursts.CARD_BURSTS, streams.STREAM_CARD_BURSTS_SQL),
    "terminal-hourly": (terminals.HOURLY_TOTALS, streams.STREAM_TERMINAL_HOURLY_SQL),
    "terminals": (terminals.CURRENT_TERMINALS, streams.STREAM_TERMINAL_UPSERT_SQL),
    "blacklist-cases": (alerts.BLACKLIST_CASES, streams.STREAM_BLACKLIST_RECHECK_SQL),
}


def make_input_stream(spark, folder, feed, *batches: list[dict]):
    """Return a stream that emits the given batches of rows in order."""
    files = {}
    for batch_index, rows in enumerate(batches):
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow(feed, rows), buffer)
        files[f"{batch_index}.parquet"] = buffer.getvalue().to_pybytes()
    return parquet_tables.watch(
        spark, feed, write_files(folder, files), files_per_batch=1
    )


def list_pending_files(inbox) -> list[str]:
    return sorted(path for path in read_files(inbox) if not path.endswith(".backup"))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_with_unordered_input_and_restart(
    spark, warehouse, folder_of, tmp_path, name
):
    (feed, make_job, static_readers), (table, sql) = (
        STREAMS[name],
        EXPECTED_OUTPUTS[name],
    )
    folder = folder_of("awkward")
    dataset = Dataset(spark, folder)
    rows = read_rows(folder, feed.name)
    random.Random(0).shuffle(rows)
    stream_df = make_input_stream(
        spark, tmp_path / "arrivals", feed, rows[::2], rows[1::2]
    )
    job = make_job(warehouse, stream_df, *(read(dataset) for read in static_readers))
    assert drills.drain_until(job, stop_after=0)
    job.drain()
    assert to_multiset(warehouse.read(table)) == to_multiset(run_sql(folder, sql)) != {}
    assert (
        warehouse.read(feed.rejects).count()
        == len(rows) - dataset.well_formed(feed).count()
    )


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse, tmp_path):
    timestamps = [
        feb(26, "23:55:00") + timedelta(minutes=2 * step) for step in range(5)
    ]
    events = (("1", "a", str(ts), feb(27)) for ts in timestamps)
    rows = rows_to_dicts("trans_id card_num trans_date file_dt", *events)
    stream_df = make_input_stream(
        spark, tmp_path / "in", DROP_TRANSACTIONS, rows[:2] + rows[3:], rows[1:3]
    )
    bursts.card_bursts(warehouse, stream_df).drain()
    assert collect_tuples(warehouse.read(bursts.CARD_BURSTS)) == [
        ("a", timestamps[0], timestamps[-1], 5)
    ]


def test_file_is_archived_only_after_rows_are_stored(spark, warehouse, tmp_path):
    files = {
        "a/transactions_27022024.txt": build_transaction_file(
            [["1"], ["2"], [*"12345678"]]
        ),
        "b/transactions_26022024.txt": build_transaction_file(
            [["1"], ["2", "no time"]]
        ),
    }
    inbox = tmp_path / "in [box]"
    job = transactions.from_folder(
        warehouse, DropFolder(spark, write_files(inbox, files)), 1
    )
    assert drills.drain_until(job, stop_after=0)
    assert list_pending_files(inbox) == list(files)
    job.drain()
    assert list_pending_files(inbox) == []
    loaded_rows = collect_tuples(
        warehouse.read(FACT_TRANSACTIONS), "trans_id", "load_dt"
    )
    assert sorted(loaded_rows) == [("1", feb(26)), ("2", feb(27))]
    for quarantine_table, path in zip(
        (UNREADABLE_INPUT, DROP_TRANSACTIONS.rejects), files
    ):
        assert collect_tuples(warehouse.read(quarantine_table), "path") == [(path,)]


def test_stream_resumes_from_batch_job_and_corrects_reports(with_history, tmp_path):
    warehouse = with_history
    inbox = tmp_path / "inbox"
    initial_files = {
        "terminals_26022024.xlsx": workbook("terminals", [["T", None, "first"]])
    }
    drop_folder = DropFolder(warehouse.spark, write_files(inbox, initial_files))
    NightlyJob(warehouse, drop_folder).run_night(feb(26), datetime.max)

    def fail_after_archiving(batch_id: int) -> None:
        job.after_publish(batch_id)
        raise drills.DrillStop

    job = create_nightly_stream_job(
        warehouse, drop_folder, None, datetime.now, files_per_batch=10
    )
    write_files(
        inbox, {"terminals_27022024.xlsx": workbook("terminals", [["T", None, "last"]])}
    )
    with pytest.raises(StreamingQueryException, match="DrillStop"):
        replace(job, after_publish=fail_after_archiving).drain()
    assert warehouse.read(REP_FRAUD).isEmpty()

    late_files = {
        "late/passport_blacklist_26022024.xlsx": workbook(
            "blacklist", [[feb(26), "passport"]]
        ),
        "late/terminals_26022024.xlsx": workbook("terminals", [["U", None, "late"]]),
    }
    write_files(inbox, late_files)
    job.drain()
    assert sorted(collect_tuples(warehouse.read(REP_FRAUD), "report_dt")) == [
        (feb(26),),
        (feb(27),),
    ]
    cities = collect_tuples(
        warehouse.read(DIM_TERMINALS), "terminal_id", "terminal_city"
    )
    assert sorted(cities) == [("T", "last"), ("U", "late")]
    assert list_pending_files(inbox) == []


def test_redelivered_file_appends_new_ids_even_from_hidden_folder(
    spark, warehouse, tmp_path
):
    path = ".y/transactions_26022024.txt"
    inbox = tmp_path / "inbox"
    job = transactions.from_folder(
        warehouse, DropFolder(spark, write_files(inbox, {})), 10
    )
    for rows in ([["1"], ["1"]], [["1"], ["1"], ["2", None, "5"]]):
        write_files(inbox, {path: build_transaction_file(rows)})
        job.drain()
    assert to_multiset(warehouse.read(FACT_TRANSACTIONS), "trans_id") == {
        ("1",): 2,
        ("2",): 1,
    }
    totals = collect_tuples(transactions.get_delivery_totals(warehouse.snapshot()))
    assert sorted(totals) == [(path, 1, 2, 2, 0), (path, 2, 3, 1, 5)]
    backup_path = ".y/archive/transactions_26022024finished.txt.backup"
    assert sorted(read_files(inbox)) == [backup_path, f"{backup_path}.1"]
    version = warehouse.snapshot().version
    job.drain()
    assert warehouse.snapshot().version == version


def test_late_file_for_closed_night_is_tracked_until_reload(warehouse, tmp_path):
    terminal_files = {
        f"terminals_{day}022024.xlsx": workbook("terminals", [["T"]])
        for day in (26, 27)
    }
    inbox = tmp_path / "inbox"
    late_path = "late/transactions_26022024.txt"
    batch_job = NightlyJob(
        warehouse, DropFolder(warehouse.spark, write_files(inbox, terminal_files))
    )
    replace(batch_job, nights_per_pass=1).catch_up(datetime.max)
    write_files(inbox, {late_path: build_transaction_file([["late"]])})
    create_nightly_stream_job(
        warehouse, batch_job.drops, None, datetime.now, files_per_batch=10
    ).drain()
    assert (
        collect_tuples(warehouse.read(LATE_FILES), "path")
        == [(late_path,)]
        == [tuple(list_pending_files(inbox))]
    )
    batch_job.reload(feb(26), datetime.max)
    assert collect_tuples(warehouse.read(FACT_TRANSACTIONS), "trans_id") == [("late",)]
    assert warehouse.read(LATE_FILES).isEmpty()


def test_late_files_update_reports_incrementally(with_history, bank, tmp_path):
    warehouse = with_history
    inbox = tmp_path / "inbox"
    drop_folder = DropFolder(warehouse.spark, write_files(inbox, {}))
    job = create_nightly_stream_job(
        warehouse, drop_folder, bank, lambda: datetime(2024, 3, 1), files_per_batch=10
    )

    def ingest_files(files: dict[str, bytes]) -> set:
        """Ingest files and return the dates of rewritten or removed fact and report partitions."""
        before = warehouse.snapshot()
        write_files(inbox, files)
        job.drain()
        tables = (FACT_TRANSACTIONS, REP_FRAUD)
        after = warehouse.snapshot()
        return {
            p.day
            for t in tables
            for p in before.parts_of(t)
            if p not in after.parts_of(t)
        }

    def build_card_transactions(*trans_ids: str) -> bytes:
        return build_transaction_file(
            [[trans_id, "2024-02-27 10:00:00", "1", "card"] for trans_id in trans_ids]
        )

    def assert_reports_match_full_recompute() -> None:
        recomputed = warehouse.update()
        loads.write_reports(recomputed, sorted(recomputed.nights))
        assert to_multiset(warehouse.read(REP_FRAUD)) == to_multiset(
            recomputed.read(REP_FRAUD)
        )

    ingest_files(
        {
            f"_x/transactions_{day}022024.txt": build_card_transactions(str(day))
            for day in (26, 27, 28)
        }
    )
    with recording(warehouse.spark, tmp_path / "log") as event_log:
        assert not ingest_files(
            {"terminals_26022024.xlsx": workbook("terminals", [["T"]])}
        )
    assert not event_log.scans(f"{bank.folder}/fact_transactions")
    assert not event_log.scans(f"{warehouse.root}/tables/fact_transactions")

    blacklist_path = "passport_blacklist_27022024.xlsx"
    blacklist_content = workbook("blacklist", [[feb(27), "passport"]])
    assert not ingest_files(
        {
            blacklist_path: blacklist_content,
            "a/transactions_26022024.txt": build_card_transactions("new"),
        }
    )
    assert_reports_match_full_recompute()
    assert ingest_files(
        {"b/transactions_26022024.txt": build_transaction_file([["28"]])}
    ) == {feb(28)}
    assert_reports_match_full_recompute()
    assert ingest_files({blacklist_path: workbook("blacklist", [])}) == {
        feb(27),
        feb(28),
    }
    assert_reports_match_full_recompute()


def test_extends_long_bursts_without_rewriting_unaffected_partitions(
    spark, warehouse, tmp_path
):
    def make_events(card: str, *hours: int) -> list[dict]:
        timestamps = (str(feb(1, "00:00:00") + timedelta(hours=hour)) for hour in hours)
        return rows_to_dicts(
            "trans_id card_num trans_date file_dt",
            *(("1", card, ts, feb(27)) for ts in timestamps),
        )

    batches = make_events("old", 1, 2) + make_events(
        "long", *range(240, 480, 10)
    ), make_events("long", 365, 480)
    stream_df = make_input_stream(spark, tmp_path / "in", DROP_TRANSACTIONS, *batches)
    job = bursts.card_bursts(warehouse, stream_df, timedelta(hours=10), min_events=2)
    assert drills.drain_until(job, stop_after=0)
    (old_part,) = (
        part for part in warehouse.snapshot().parts_of(bursts.CARD_BURSTS) if part.day
    )
    job.drain()
    assert old_part in warehouse.snapshot().parts_of(bursts.CARD_BURSTS)
    actual = collect_tuples(warehouse.read(bursts.CARD_BURSTS), "card_num", "events")
    assert sorted(actual) == [("long", 26), ("old", 2)]


def test_detects_lost_checkpoint_before_loading_duplicates(spark, warehouse, tmp_path):
    with warehouse.publishing() as update:
        update.marks["last_batch_of_rows"] = 5
    stream_df = make_input_stream(
        spark, tmp_path / "in", DROP_TRANSACTIONS, [{"file_dt": feb(26)}]
    )
    with pytest.raises(StreamingQueryException, match="older than the warehouse"):
        StreamJob("rows", warehouse, stream_df, lambda update, batch: None).drain()
