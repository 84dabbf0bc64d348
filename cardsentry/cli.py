"""Command-line interface for scheduled and manual runs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cardsentry import queries
from cardsentry.plans import gates, history, loads, maintenance, quarantine, status
from cardsentry.plans.nightly import NightlyJob
from cardsentry.queries.dataset import LOADED_THROUGH, Dataset
from cardsentry.schemas import DROP_BLACKLIST, DROP_TERMINALS, DROP_TRANSACTIONS
from cardsentry.session import build_session
from cardsentry.sources import parquet_tables
from cardsentry.sources.database import Database
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.sources.drops import DropTables, TableSource
from cardsentry.sources.parquet_tables import ParquetTables
from cardsentry.storage.scratch import scratch_scope
from cardsentry.storage.warehouse import Warehouse
from cardsentry.streaming import alerts, bursts, terminals, transactions
from cardsentry.streaming.nightly import create_nightly_stream_job

log = logging.getLogger(__name__)

EXIT_NIGHT_REJECTED = 3
EXIT_TOTALS_MISMATCH = 4
EXIT_FACT_BLOCKED = 5

VALIDATION_FLAGS = {
    "--strict": "refuse a night with any bad drop row",
    "--strict-bank": "refuse a night if the bank has any bad client, account or card",
    "--hold-incomplete": "stop before a night with a missing file or an unreadable workbook",
}

# Stream name -> (feed, job factory, readers for the static tables that the job also takes).
STREAMS = {
    "transactions": (DROP_TRANSACTIONS, transactions.from_rows, ()),
    "alerts": (DROP_TRANSACTIONS, alerts.live_alerts, (Dataset.holders,)),
    "bursts": (DROP_TRANSACTIONS, bursts.card_bursts, ()),
    "terminal-hourly": (DROP_TRANSACTIONS, terminals.hourly_totals, ()),
    "terminals": (DROP_TERMINALS, terminals.current_terminals, ()),
    "blacklist-cases": (
        DROP_BLACKLIST,
        alerts.blacklist_cases,
        (Dataset.holders, Dataset.fact),
    ),
}


class UsageError(ValueError):
    """Raised when the parsed arguments are invalid or incompatible."""


def set_up(args: argparse.Namespace) -> None:
    """Create the warehouse tables, preserving existing data."""
    _open_warehouse(args).set_up()


def take_over(args: argparse.Namespace) -> int:
    """Import the dimensions and facts of an existing warehouse and reconcile control totals."""
    if args.in_place and not args.source_tables:
        raise UsageError("only Parquet tables can be used in place")
    warehouse = _open_warehouse(args)
    source = _build_table_source(warehouse.spark, args.source_tables, args.source_db)
    if args.in_place:
        history.attach_history(warehouse, source)
        return 0
    history.import_history(warehouse, source)
    differences = history.diff_control_totals(source, warehouse.snapshot()).take(
        args.rows
    )
    for difference in differences:
        log.error("The copy differs from its source: %s", difference)
    return EXIT_TOTALS_MISMATCH if differences else 0


def run(args: argparse.Namespace) -> int:
    """Load one nightly batch, defaulting to the earliest pending one."""
    job = _build_nightly_job(args)
    nights = [args.night] if args.night else job.unfinished_nights()
    if not nights:
        log.info("No night is waiting.")
        return _exit_code(job.warehouse, {})
    return _exit_code(
        job.warehouse, {nights[0]: job.run_night(nights[0], args.run_time)}
    )


def catch_up(args: argparse.Namespace) -> int:
    """Load all pending nightly batches in date order."""
    job = _build_nightly_job(args)
    return _exit_code(job.warehouse, job.catch_up(args.run_time))


def reload(args: argparse.Namespace) -> int:
    """Reload the nightly batches since a date, including late-arriving files."""
    job = _build_nightly_job(args)
    if not job.reload(args.since, args.run_time):
        log.info("No night was published since %s.", args.since)
    return _exit_code(job.warehouse, {})


def watch(args: argparse.Namespace) -> int:
    """Ingest the drop folder as a stream, merging the bank's tables once a day."""
    warehouse = _open_warehouse(args)
    job = create_nightly_stream_job(
        warehouse,
        DropFolder(warehouse.spark, args.drop_folder),
        _build_table_source(warehouse.spark, args.bank_tables, args.bank_db),
        run_time=lambda: datetime.combine(date.today(), time.min),
        files_per_batch=args.files_per_batch,
    )
    job.follow(args.every)
    return _exit_code(warehouse, {})


def stream(args: argparse.Namespace) -> int:
    """Run one streaming job on incoming Parquet files, writing to a dedicated warehouse."""
    feed, make_job, static_readers = STREAMS[args.name]
    if static_readers and not args.tables:
        raise UsageError(f"the stream {args.name} needs --tables")
    warehouse = _open_warehouse(args)
    source = parquet_tables.watch(
        warehouse.spark, feed, args.arrivals, args.files_per_batch
    )
    static_tables = [
        read(Dataset(warehouse.spark, args.tables)) for read in static_readers
    ]
    with scratch_scope(warehouse.spark):
        make_job(warehouse, source, *static_tables).follow(args.every)
    return _exit_code(warehouse, {})


def report(args: argparse.Namespace) -> None:
    """Regenerate the fraud report for one date."""
    maintenance.report(_open_warehouse(args), args.date)


def backfill(args: argparse.Namespace) -> None:
    """Backfill the daily reports up to a date from the current warehouse state."""
    dates = [args.date - timedelta(days=offset) for offset in range(args.days)]
    maintenance.backfill_reports(_open_warehouse(args), dates)


def unblock(args: argparse.Namespace) -> None:
    """Move transactions with a null id out of the fact table so that loading can resume."""
    maintenance.unblock_transactions(_open_warehouse(args))


def replay(args: argparse.Namespace) -> None:
    """Replay transactions that were quarantined only for their date or amount format."""
    quarantine.replay_rejected(_open_warehouse(args)).groupBy("outcome").count().show()


def deduplicate(args: argparse.Namespace) -> None:
    """Write a copy of the transaction fact table with one row per id."""
    maintenance.deduplicate_transactions(_open_warehouse(args))


def compact(args: argparse.Namespace) -> None:
    """Compact the small files written by streaming jobs."""
    maintenance.compact(_open_warehouse(args))


def sketch(args: argparse.Namespace) -> None:
    """Refresh the daily sketches of active cards."""
    maintenance.refresh_card_sketches(_open_warehouse(args))


def show_status(args: argparse.Namespace) -> None:
    """Show table row counts and the outcomes of the latest nightly batches."""
    snapshot = _open_warehouse(args).snapshot()
    status.row_counts({"row_count": snapshot}).orderBy("table_name").show()
    status.night_outcomes(snapshot).orderBy("file_dt", ascending=False).show(args.rows)


def list_unused(args: argparse.Namespace) -> None:
    """Print the folders that no recent version uses. Nothing is removed."""
    for folder in _open_warehouse(args).unused_folders(args.keep_versions):
        print(folder)


def run_sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the published tables."""
    warehouse = _open_warehouse(args)
    warehouse.snapshot().create_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def list_queries(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query_fn in sorted(queries.catalog().items()):
        print(f"{name:36}{query_fn.__doc__.splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run a query on a warehouse or a folder of Parquet tables."""
    query_fn = queries.catalog().get(args.name)
    if query_fn is None:
        raise UsageError(f"there is no query {args.name}")
    params = dict(_parse_query_param(query_fn, assignment) for assignment in args.set)
    spark = build_session()
    if nights := Warehouse(spark, args.tables).snapshot().nights:
        params = _default_dates_as_of(query_fn, max(nights)) | params
    with scratch_scope(spark):
        _write_or_show(query_fn(spark, args.tables, **params), args)


def _default_dates_as_of(query_fn: Callable, latest_night: date) -> dict[str, date]:
    """Shift the query's default dates by the offset from ``LOADED_THROUGH`` to ``latest_night``."""
    return {
        param.name: param.default + (latest_night - LOADED_THROUGH)
        for param in inspect.signature(query_fn).parameters.values()
        if isinstance(param.default, date)
    }


def _exit_code(warehouse: Warehouse, published: Mapping[date, bool]) -> int:
    if blocked := loads.blocked_nights(warehouse.snapshot()):
        log.error(
            "A null id blocks the fact: unblock it, then reload since %s.", min(blocked)
        )
        return EXIT_FACT_BLOCKED
    return 0 if all(published.values()) else EXIT_NIGHT_REJECTED


def _parse_query_param(query_fn: Callable, assignment: str) -> tuple[str, Any]:
    """Parse a ``NAME=VALUE`` query parameter, converting the value to the type of its default."""
    name, _, text = assignment.partition("=")
    params = inspect.signature(query_fn).parameters.values()
    types = {p.name: type(p.default) for p in params if p.default is not p.empty}
    if name not in types:
        raise UsageError(
            f"{query_fn.__name__} has the settings {sorted(types)}, but not {name}"
        )
    try:
        return name, getattr(types[name], "fromisoformat", types[name])(text)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_nightly_job(args: argparse.Namespace) -> NightlyJob:
    if args.drop_tables and (args.hold_incomplete or args.excuse or args.excuse_faulty):
        raise UsageError(
            "only the offices of a drop folder can be waited for or excused"
        )
    warehouse = _open_warehouse(args)
    spark = warehouse.spark
    if args.drop_folder:
        drops = DropFolder(spark, args.drop_folder, _excused(warehouse, args))
    else:
        drops = DropTables(
            ParquetTables(spark, args.drop_tables), f"{warehouse.root}/receipts"
        )
    bank = _build_table_source(spark, args.bank_tables, args.bank_db)
    return NightlyJob(
        warehouse, drops, bank, args.strict, args.strict_bank, args.hold_incomplete
    )


def _excused(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    if args.excuse:
        return warehouse.spark.createDataFrame(
            args.excuse, "folder string, file_dt date"
        )
    return (
        gates.find_blocking_offices(warehouse.snapshot())
        if args.excuse_faulty
        else None
    )


def _office_night(text: str) -> tuple[str, date]:
    folder, _, night = text.rpartition("=")
    return folder, date.fromisoformat(night)


def _build_table_source(
    spark: SparkSession, folder: str | None, db_config: Path | None
) -> TableSource | None:
    if db_config:
        return Database(spark, **json.loads(db_config.read_text()))
    return ParquetTables(spark, folder) if folder else None


def _add_source_args(
    parser: argparse.ArgumentParser, name: str, required: bool = False
) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        f"--{name}-db", type=Path, help="JSON file with the JDBC url and settings"
    )
    group.add_argument(f"--{name}-tables", help="folder with the tables as Parquet")


def _add_load_args(parser: argparse.ArgumentParser, can_refuse: bool = True) -> None:
    _add_source_args(parser, "bank")
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--drop-folder", help="folder that the offices deliver files to")
    group.add_argument("--drop-tables", help="folder with the drops as Parquet tables")
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--excuse",
        action="append",
        type=_office_night,
        metavar="FOLDER=DATE",
        help="leave this office's files of this night waiting",
    )
    group.add_argument(
        "--excuse-faulty", action="store_true", help="excuse all that hold a night"
    )
    parser.set_defaults(strict=False, strict_bank=False, hold_incomplete=False)
    if can_refuse:
        for flag, help_text in VALIDATION_FLAGS.items():
            parser.add_argument(flag, action="store_true", help=help_text)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="stamps changed cards; the bank's tables are merged once per run time (default: now)",
    )


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=pd.Timedelta,
        help='such as "10 minutes"; without it, stop when up to date',
    )
    parser.add_argument("--files-per-batch", type=int, default=10_000)


def _add_output_args(parser: argparse.ArgumentParser, can_write: bool = True) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    if can_write:
        parser.add_argument(
            "--output", help="new folder to write all rows to, as Parquet"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="cardsentry", description="A card-fraud warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        return subparser

    add_command("set-up", set_up)

    subparser = add_command("import", take_over)
    _add_source_args(subparser, "source", required=True)
    _add_output_args(subparser, can_write=False)
    subparser.add_argument(
        "--in-place", action="store_true", help="use the tables without copying"
    )

    subparser = add_command("run", run)
    _add_load_args(subparser)
    subparser.add_argument("--night", type=date.fromisoformat)

    _add_load_args(add_command("catch-up", catch_up))

    subparser = add_command("reload", reload)
    _add_load_args(subparser, can_refuse=False)
    subparser.add_argument("--since", type=date.fromisoformat, required=True)

    subparser = add_command("watch", watch)
    subparser.add_argument(
        "--drop-folder", required=True, help="folder that the offices deliver to"
    )
    _add_source_args(subparser, "bank")
    _add_trigger_args(subparser)

    subparser = add_command("stream", stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--arrivals", required=True, help="folder in which the rows arrive"
    )
    subparser.add_argument(
        "--tables", help="warehouse or folder with the dimensions and facts"
    )
    _add_trigger_args(subparser)

    add_command("report", report).add_argument(
        "--date", type=date.fromisoformat, required=True
    )

    subparser = add_command("backfill", backfill)
    subparser.add_argument("--date", type=date.fromisoformat, required=True)
    subparser.add_argument("--days", type=int, default=7)

    add_command("unblock", unblock)
    add_command("replay", replay)
    add_command("deduplicate", deduplicate)
    add_command("compact", compact)
    add_command("sketch", sketch)
    _add_output_args(add_command("status", show_status), can_write=False)
    add_command("unused", list_unused).add_argument(
        "--keep-versions", type=int, default=10
    )

    subparser = add_command("sql", run_sql)
    subparser.add_argument("statement")
    _add_output_args(subparser)

    add_command("queries", list_queries, warehouse=False)

    subparser = add_command("query", run_query, warehouse=False)
    subparser.add_argument("name")
    subparser.add_argument(
        "--tables", required=True, help="warehouse or folder of Parquet tables"
    )
    subparser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    _add_output_args(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsentry").setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except UsageError as error:
        parser.error(str(error))
