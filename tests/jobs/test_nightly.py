"""Tests for the nightly job's output and its recovery from an interruption at any step."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from cardsentry import cli, schemas
from cardsentry.plans import drills, gates
from cardsentry.plans.history import attach_history
from cardsentry.plans.nightly import NightlyJob, LoadStep, batch_nights
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.sources.drops import MissingDropsError, DropTables
from cardsentry.sources.parquet_tables import ParquetTables
from cardsentry.storage.warehouse import Warehouse
from tests.drop_files import build_transaction_file, workbook
from tests.support import (
    to_multiset,
    feb,
    read_files,
    rows_to_dicts,
    collect_tuples,
    write_files,
    write_tables,
)

RUN_TIME = datetime(2024, 2, 29, 1, 17)
LATER = datetime(2024, 2, 29, 1, 22)
NIGHTS = [feb(26), feb(27), feb(28)]
FILES = {
    "north/transactions_26022024.txt": build_transaction_file(
        [["a"], ["b", "no time"], [*"12345678"]]
    ),
    "north/terminals_26022024.xlsx": workbook("terminals", [["T"]]),
    "south/passport_blacklist_26022024.xlsx": b"",
    "south/terminals_27022024.xlsx": workbook("terminals", [["U"]]),
    "south/notes.txt": b"",
}


def make_drop_table_job(warehouse: Warehouse, bank) -> NightlyJob:
    attach_history(warehouse, bank)
    return NightlyJob(warehouse, DropTables(bank, f"{warehouse.root}/receipts"), bank)


def read_table_contents(warehouse: Warehouse) -> dict:
    tables = (*schemas.WAREHOUSE_TABLES, schemas.DROP_TRANSACTIONS.rejects)
    return {table.name: to_multiset(warehouse.read(table)) for table in tables}


def read_loaded_ids(warehouse: Warehouse) -> list[tuple]:
    loaded_df = warehouse.read(schemas.FACT_TRANSACTIONS).filter("load_dt is not null")
    return sorted(collect_tuples(loaded_df, "trans_id", "load_dt"))


@pytest.fixture(scope="module")
def uninterrupted(spark, bank, tmp_path_factory):
    job = make_drop_table_job(
        Warehouse(spark, str(tmp_path_factory.mktemp("warehouse"))), bank
    )
    assert job.catch_up(RUN_TIME) == dict.fromkeys(NIGHTS, True)
    return job


def test_each_night_loads_incrementally_and_reports_cumulatively(uninterrupted):
    warehouse = uninterrupted.warehouse
    assert read_loaded_ids(warehouse) == list(zip("abc", NIGHTS))
    alerts = to_multiset(warehouse.read(schemas.REP_FRAUD), "report_dt", "event_type")
    assert alerts == {(feb(27), "2"): 1, (feb(28), "2"): 2, (feb(28), "1"): 4}
    rejects_df = warehouse.read(schemas.DROP_TRANSACTIONS.rejects)
    assert collect_tuples(rejects_df, "amt", "bad_columns", "file_dt") == [
        ("NaN", "amt", feb(27))
    ]
    expected_terminal = (
        "T",
        None,
        "there",
        None,
        feb(26, "00:00:00"),
        feb(28, "00:00:00"),
    )
    assert collect_tuples(warehouse.read(schemas.DIM_TERMINALS)) == [expected_terminal]


def test_finished_nights_are_not_loaded_again(uninterrupted):
    version = uninterrupted.warehouse.snapshot().version
    assert uninterrupted.catch_up(datetime.max) == {}
    assert uninterrupted.run_night(feb(27), datetime.max)
    assert uninterrupted.warehouse.snapshot().version == version


@pytest.mark.parametrize(
    "step, visible", [(LoadStep.WRITTEN, 1), (LoadStep.PUBLISHED, 2)]
)
def test_catch_up_resumes_after_interruption(
    warehouse, bank, uninterrupted, step, visible
):
    def inject_failure(night, current_step):
        if (night, current_step) == (feb(27), step):
            raise drills.DrillStop

    job = make_drop_table_job(warehouse, bank)
    with pytest.raises(drills.DrillStop):
        replace(job, on_step=inject_failure).catch_up(RUN_TIME)
    snapshot = warehouse.snapshot()
    assert snapshot.nights == set(NIGHTS[:visible])
    assert {
        day for table in schemas.WAREHOUSE_TABLES for day in snapshot.days(table)
    } == snapshot.nights
    assert job.drops.processed_nights() == {feb(26)}

    assert list(replace(job, nights_per_pass=1).catch_up(LATER)) == NIGHTS[visible:]
    assert read_table_contents(warehouse) == read_table_contents(
        uninterrupted.warehouse
    )
    assert job.drops.processed_nights() == set(NIGHTS)


def test_cli_resumes_catch_up_without_repeating_merge(warehouse, bank, uninterrupted):
    def inject_failure(night, current_step):
        if current_step is LoadStep.MARKED:
            raise drills.DrillStop

    with pytest.raises(drills.DrillStop):
        replace(make_drop_table_job(warehouse, bank), on_step=inject_failure).catch_up(
            RUN_TIME
        )
    source_args = ["--drop-tables", bank.folder, "--bank-tables", bank.folder]
    assert cli.main(["catch-up", "--warehouse", warehouse.root, *source_args]) == 0
    assert read_table_contents(warehouse) == read_table_contents(
        uninterrupted.warehouse
    )

    cli.main(
        ["run", "--warehouse", warehouse.root, *source_args, "--night", "2024-02-29"]
    )
    assert warehouse.read(schemas.DIM_CARDS).filter("card_num is null").count() == 2


def test_night_is_rejected_until_bank_extract_is_valid(warehouse, bank, tmp_path):
    invalid_extract = {
        "bank_cards": rows_to_dicts(
            "card_num account", ("card", "new"), ("9" * 21, None)
        )
    }
    job = replace(make_drop_table_job(warehouse, bank), strict_bank=True)
    before = warehouse.snapshot()
    failing_job = replace(
        job,
        bank=ParquetTables(
            warehouse.spark, write_tables(tmp_path / "bank", invalid_extract)
        ),
    )
    assert failing_job.catch_up(RUN_TIME) == dict.fromkeys(NIGHTS, False)
    for table in schemas.WAREHOUSE_TABLES:
        assert warehouse.snapshot().parts_of(table) == before.parts_of(table)
    assert ("bank_cards", "card_num", 1, feb(26)) in collect_tuples(
        warehouse.read(schemas.REFUSED_NIGHTS)
    )
    assert collect_tuples(warehouse.read(schemas.BANK_CARDS.rejects), "card_num") == [
        ("9" * 21,)
    ]

    assert job.catch_up(RUN_TIME) == dict.fromkeys(NIGHTS, True)
    assert warehouse.read(schemas.REFUSED_NIGHTS).isEmpty()


def test_incomplete_night_blocks_later_nights_until_office_is_excused(
    with_history, tmp_path
):
    warehouse = with_history
    inbox = tmp_path / "inbox"
    for day in (26, 27, 28):
        complete_drop = {
            f"_north/transactions_{day}022024.txt": build_transaction_file(
                [[str(day)]]
            ),
            f"_north/terminals_{day}022024.xlsx": workbook("terminals", []),
            f"_north/passport_blacklist_{day}022024.xlsx": workbook("blacklist", []),
        }
        write_files(inbox, complete_drop)
    incomplete_drop = {
        "south/transactions_27022024.txt": build_transaction_file(
            [["excused"], ["x", "no time"]]
        ),
        "south/terminals_27022024.xlsx": b"cut off",
    }
    drop_folder = DropFolder(warehouse.spark, write_files(inbox, incomplete_drop))
    job = NightlyJob(warehouse, drop_folder, hold_incomplete=True, nights_per_pass=2)
    assert job.catch_up(RUN_TIME) == {feb(26): True, feb(27): False, feb(28): False}
    assert set(collect_tuples(warehouse.read(schemas.HELD_NIGHTS))) == {
        ("south", "drop_blacklist", gates.EARLIER_NIGHT_HELD, feb(27)),
        ("south", "drop_terminals", "unreadable workbook", feb(27)),
        (None, None, gates.BEHIND_ANOTHER, feb(28)),
    }
    assert warehouse.read(schemas.DROP_TRANSACTIONS.rejects).isEmpty()
    assert drop_folder.waiting_files().count() == 8

    options = (
        "--drop-folder",
        drop_folder.folder,
        "--hold-incomplete",
        "--excuse",
        "south=2024-02-27",
    )
    assert cli.main(["catch-up", "--warehouse", warehouse.root, *options]) == 0
    assert read_loaded_ids(warehouse) == [(str(night.day), night) for night in NIGHTS]
    assert to_multiset(drop_folder.waiting_files(), "path") == to_multiset(
        (path,) for path in incomplete_drop
    )
    assert warehouse.read(schemas.HELD_NIGHTS).isEmpty()


def test_rejected_night_stays_pending_and_can_load_out_of_order(warehouse, bank):
    job = make_drop_table_job(warehouse, bank)
    results = replace(job, strict=True).catch_up(RUN_TIME)
    assert results == {feb(26): True, feb(27): False, feb(28): True}
    assert read_loaded_ids(warehouse) == [
        ("a", feb(26)),
        ("b", feb(28)),
        ("c", feb(28)),
    ]
    rejected_nights_df = warehouse.read(schemas.REFUSED_NIGHTS)
    assert collect_tuples(rejected_nights_df) == [
        ("drop_transactions", "amt", 1, feb(27))
    ]

    assert job.catch_up(RUN_TIME) == {feb(27): True}
    assert len(read_loaded_ids(warehouse)) == 3
    assert collect_tuples(warehouse.read(schemas.DIM_TERMINALS), "terminal_city") == [
        ("there",)
    ]
    assert warehouse.read(schemas.DROP_TRANSACTIONS.rejects).count() == 1
    assert warehouse.read(schemas.REFUSED_NIGHTS).isEmpty()


def test_reload_matches_in_order_load(warehouse, bank, uninterrupted):
    job = replace(make_drop_table_job(warehouse, bank), strict=True)
    job.catch_up(RUN_TIME)
    version = warehouse.snapshot().version
    assert job.reload(feb(27), LATER) == NIGHTS[1:]
    assert warehouse.snapshot().version == version + 1
    assert read_table_contents(warehouse) == read_table_contents(
        uninterrupted.warehouse
    )


def test_reload_includes_late_files_and_requires_archived_files(with_history, tmp_path):
    warehouse = with_history
    inbox = tmp_path / "inbox"
    job = NightlyJob(warehouse, DropFolder(warehouse.spark, write_files(inbox, FILES)))
    job.run_night(feb(26), RUN_TIME)
    write_files(
        inbox, {"late/transactions_26022024.txt": build_transaction_file([["late"]])}
    )
    job.reload(feb(1), RUN_TIME)
    assert read_loaded_ids(warehouse) == [("a", feb(26)), ("late", feb(26))]
    assert collect_tuples(job.drops.waiting_files(), "file_dt") == [(feb(27),)]

    empty_folder = DropFolder(warehouse.spark, write_files(tmp_path / "no archive", {}))
    with pytest.raises(MissingDropsError):
        replace(job, drops=empty_folder).reload(feb(1), RUN_TIME)


def test_files_are_archived_only_after_publishing(with_history, bank, tmp_path, caplog):
    warehouse = with_history
    inbox = tmp_path / "inbox"
    job = NightlyJob(
        warehouse, DropFolder(warehouse.spark, write_files(inbox, FILES)), bank
    )
    before = warehouse.snapshot()
    assert not replace(job, strict=True).run_night(feb(26), RUN_TIME)
    for table in schemas.WAREHOUSE_TABLES:
        assert warehouse.snapshot().parts_of(table) == before.parts_of(table)

    drills.run_night_until(job, feb(26), RUN_TIME, LoadStep.PUBLISHED)
    assert read_files(inbox) == FILES
    assert read_loaded_ids(warehouse) == [("a", feb(26))]
    rejects_df = warehouse.read(schemas.DROP_TRANSACTIONS.rejects)
    assert collect_tuples(rejects_df, "bad_columns", "path") == [
        ("trans_date", next(iter(FILES)))
    ]
    assert sorted(
        collect_tuples(warehouse.read(schemas.UNREADABLE_INPUT), "path", "problem")
    ) == [
        ("north/transactions_26022024.txt", "too many fields"),
        ("south/passport_blacklist_26022024.xlsx", "unreadable workbook"),
    ]

    write_files(inbox, {"late/terminals_26022024.xlsx": workbook("terminals", [["V"]])})
    assert job.unfinished_nights() == [feb(27)]
    assert "came after the night was published" in caplog.text
    assert sorted(read_files(inbox)) == [
        "late/terminals_26022024.xlsx",
        "north/archive/terminals_26022024finished.xlsx.backup",
        "north/archive/transactions_26022024finished.txt.backup",
        "south/archive/passport_blacklist_26022024finished.xlsx.backup",
        "south/notes.txt",
        "south/terminals_27022024.xlsx",
    ]


def test_batches_never_span_a_finished_night():
    batches = batch_nights(list(map(feb, (1, 2, 3, 5, 7))), finished={feb(4)}, size=2)
    assert list(batches) == [[feb(1), feb(2)], [feb(3)], [feb(5), feb(7)]]
