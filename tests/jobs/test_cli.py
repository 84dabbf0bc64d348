"""End-to-end CLI tests covering typical operator workflows."""

from __future__ import annotations

import json

import pytest

from cardsentry import cli, queries
from cardsentry.operators.frames import filter_nights
from cardsentry.plans import status
from cardsentry.schemas import (
    BANK_ACCOUNTS,
    BANK_FEEDS,
    DIM_ACCOUNTS,
    DROP_TERMINALS,
    FACT_TRANSACTIONS,
    HISTORY_TABLES,
    REP_FRAUD,
)
from cardsentry.streaming.terminals import CURRENT_TERMINALS
from tests.drop_files import build_transaction_file
from tests.support import (
    to_multiset,
    create_embedded_database,
    feb,
    make_df,
    rows_to_dicts,
    collect_tuples,
    write_files,
    write_tables,
)


@pytest.fixture
def run(warehouse):
    return lambda command, *options: cli.main(
        [command, "--warehouse", warehouse.root, *options]
    )


def test_builds_reports_and_cases_from_legacy_database(
    spark, run, warehouse, bank, tmp_path, capsys
):
    legacy_tables = {
        table.name: bank.read(table).drop("load_dt") for table in HISTORY_TABLES
    }
    config_path = tmp_path / "old.json"
    config_path.write_text(
        json.dumps({"url": create_embedded_database(**legacy_tables), "connections": 2})
    )
    source_args = ("--drop-tables", bank.folder, "--bank-tables", bank.folder)

    assert (
        run("set-up")
        == run("import", "--source-db", str(config_path))
        == run("run", *source_args)
        == 0
    )
    assert run("run", *source_args, "--strict") == cli.EXIT_NIGHT_REJECTED
    assert run("catch-up", *source_args) == run("run", *source_args) == 0
    assert to_multiset(warehouse.read(REP_FRAUD), "report_dt") == {
        (feb(27),): 1,
        (feb(28),): 6,
    }

    run("status")
    run("sql", "select 'in ' || terminal_city from dim_terminals")
    stdout = capsys.readouterr().out
    assert "2024-02-27" in stdout and "in there" in stdout and "in here" not in stdout

    output_path = str(tmp_path / "cases")
    options = ("--tables", warehouse.root, "--output", output_path)
    assert cli.main(["query", "client_case_list", *options]) == 0
    cases_df = spark.read.parquet(output_path)
    assert collect_tuples(
        cases_df, "client_id", "contract_alerts", "passport_alerts"
    ) == [("client", 2, 4)]
    rejects_df = queries.catalog()["reject_transactions"](spark, warehouse.root)
    assert collect_tuples(rejects_df, "amt") == [("NaN",)]


def test_each_night_uses_its_own_bank_extract(spark, run, with_history, bank, tmp_path):
    tables = {feed.name: bank.read(feed) for feed in BANK_FEEDS}
    for night, valid_to in ((26, feb(21)), (27, feb(27))):
        accounts_df = make_df(
            spark, BANK_ACCOUNTS, "account valid_to", ("account", valid_to)
        )
        config_path = tmp_path / f"bank{night}.json"
        url = create_embedded_database(**tables | {"bank_accounts": accounts_df})
        config_path.write_text(
            json.dumps({"url": url, "table_names": {name: name for name in tables}})
        )
        assert (
            run("run", "--drop-tables", bank.folder, "--bank-db", str(config_path)) == 0
        )
        assert collect_tuples(with_history.read(DIM_ACCOUNTS), "valid_to") == [
            (valid_to,)
        ]
    alerts = sorted(
        collect_tuples(with_history.read(REP_FRAUD), "report_dt", "event_dt")
    )
    assert alerts == [(feb(26), feb(26, "10:00:00")), (feb(27), feb(27, "10:00:00"))]


def test_run_fails_until_blocked_fact_table_is_repaired(run, warehouse, tmp_path):
    rows = rows_to_dicts(
        "trans_id file_dt", (None, feb(26)), ("a", feb(26)), ("b", feb(27))
    )
    drop_args = "--drop-tables", write_tables(
        tmp_path / "drops", {"drop_transactions": rows}
    )
    assert [run("run", *drop_args), run("run", *drop_args)] == [
        0,
        cli.EXIT_FACT_BLOCKED,
    ]
    outcomes_df = status.night_outcomes(warehouse.snapshot())
    assert dict(collect_tuples(outcomes_df, "file_dt", "blocked")) == {
        feb(26): False,
        feb(27): True,
    }
    assert run("unblock") == run("reload", *drop_args, "--since", "2024-02-27") == 0
    assert sorted(collect_tuples(warehouse.read(FACT_TRANSACTIONS), "trans_id")) == [
        ("a",),
        ("b",),
    ]


def test_watch_and_maintenance_commands_publish_tables(run, warehouse, bank, tmp_path):
    row = ["new", "2024-02-28 10:00:00", "1", "card"]
    inbox = write_files(
        tmp_path / "in", {"transactions_28022024.txt": build_transaction_file([row])}
    )
    run("import", "--source-tables", bank.folder, "--in-place")
    run("watch", "--drop-folder", inbox, "--bank-tables", bank.folder)
    run("report", "--date", "2024-02-29")
    run("backfill", "--date", "2024-02-28", "--days", "2")
    for command in ("unblock", "replay", "deduplicate", "compact", "sketch", "unused"):
        assert run(command) == 0
    snapshot = warehouse.snapshot()
    assert snapshot.days(REP_FRAUD) == [feb(28), feb(29)]
    assert (
        snapshot.parts["fact_transactions_clean"]
        and snapshot.parts["daily_card_sketches"]
    )


def test_stream_resumes_from_checkpoint(run, warehouse, bank, tmp_path):
    input_path = str(tmp_path / "arrivals")
    terminals_df = bank.read(DROP_TERMINALS)
    for night in (feb(28), feb(26)):
        filter_nights(terminals_df, [night]).write.parquet(input_path, mode="append")
        assert run("stream", "terminals", "--arrivals", input_path) == 0
    current_df = warehouse.read(CURRENT_TERMINALS)
    assert collect_tuples(current_df) == [("T", None, "there", None, feb(26), feb(28))]


def test_lists_every_query_with_description(capsys):
    assert cli.main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(queries.catalog())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("query nothing --tables x", "there is no query"),
        ("query fraud_report --tables x --set night=2024-02-26", "but not night"),
        ("query fraud_report --tables x --set report_dt=today", "report_dt: "),
        ("stream alerts --warehouse x --arrivals y", "needs --tables"),
        ("import --warehouse x --source-db y --in-place", "only Parquet tables"),
    ],
)
def test_rejects_invalid_arguments(command, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert complaint in capsys.readouterr().err
