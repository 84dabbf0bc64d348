"""Load steps. Each writes to an update, which the calling job is responsible for publishing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsentry.operators import dimensions, facts, rules, terminals, validation
from cardsentry.operators.dimensions import DIMENSIONS, Dimension
from cardsentry.operators.holders import HolderTables, join_holder_chains
from cardsentry.plans import staging
from cardsentry.schemas import (
    DATE,
    DIM_TERMINALS,
    DROP_BLACKLIST,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    REP_FRAUD,
    Feed,
)
from cardsentry.session import run_parallel
from cardsentry.sources.drops import TableSource
from cardsentry.storage.warehouse import Snapshot, Update

# Progress marker: the run time for which the bank's tables were last merged.
MERGED_EXTRACT = "merged_bank_extract"
# Progress marker: the nights whose transactions were blocked by a null id in the fact table.
BLOCKED_NIGHTS = "blocked_nights"

# Takes the incoming transactions and the fact table, and returns the transactions to insert.
IdCheck = Callable[[DataFrame, DataFrame], DataFrame]


def extract(
    update: Update, bank: TableSource, feed: Feed, run_time: datetime
) -> DataFrame:
    """Stage a bank table and return it prepared for merging into its dimension."""
    staging.stage_feed(update, feed, bank.read(feed))
    return dimensions.prepare_for_merge(update.read(feed.staging), run_time)


def merge_dimension(
    update: Update, bank: TableSource, dimension: Dimension, run_time: datetime
) -> None:
    """Extract the dimension's source table from the bank and merge it into the dimension."""
    _merge_dimension(update, dimension, extract(update, bank, dimension.feed, run_time))


def merge_bank(
    update: Update,
    bank: TableSource | None,
    run_time: datetime,
    only_if_clean: bool = False,
) -> bool:
    """Merge cards, accounts and clients, once per run time.

    The merge is not idempotent: repeating it would insert rows with null keys again. With
    ``only_if_clean``, skip all three merges and return False if any row is malformed.
    """
    if bank is None or update.marks.get(MERGED_EXTRACT) == run_time.isoformat():
        return True
    if only_if_clean:
        extract_tasks = (
            partial(extract, update, bank, dimension.feed, run_time)
            for dimension in DIMENSIONS
        )
        extracts = run_parallel(update.spark, *extract_tasks)
        if any(update.parts_of(dimension.feed.rejects) for dimension in DIMENSIONS):
            return False
        merge_tasks = (
            partial(_merge_dimension, update, *pair)
            for pair in zip(DIMENSIONS, extracts)
        )
    else:
        merge_tasks = (
            partial(merge_dimension, update, bank, dimension, run_time)
            for dimension in DIMENSIONS
        )
    run_parallel(update.spark, *merge_tasks)
    update.marks[MERGED_EXTRACT] = run_time.isoformat()
    return True


def _merge_dimension(update: Update, dimension: Dimension, offered: DataFrame) -> None:
    merged = dimensions.merge(update.read(dimension.table), offered, dimension)
    update.replace(dimension.table, merged)


def merge_terminals(
    update: Update, nights: Sequence[date], keep_each: bool = True
) -> None:
    """Merge terminal snapshots, storing the dimension after each night or only the last."""
    if not nights:
        return
    update.discard(DIM_TERMINALS, nights)
    current = update.read(DIM_TERMINALS, through=min(nights))
    snapshots = update.read_days(DROP_TERMINALS.staging, nights)
    as_of = nights if keep_each else [max(nights)]
    update.append(
        DIM_TERMINALS, terminals.merge_terminal_lists(current, snapshots, as_of)
    )


def append_blacklist(update: Update, nights: Sequence[date]) -> None:
    """Load the passports blacklisted on the given nights, overwriting those partitions."""
    if not nights:
        return
    staged_entries = update.read_days(DROP_BLACKLIST.staging, nights)
    update.replace(
        FACT_BLACKLIST, facts.filter_same_day_entries(staged_entries), nights
    )


def append_transactions(
    update: Update, nights: Sequence[date], id_check: IdCheck = facts.new_in_backlog
) -> None:
    """Load the new transactions for the given nights, overwriting those partitions."""
    incoming = validation.cast_transactions(
        update.read_days(DROP_TRANSACTIONS.staging, nights)
    )
    update.discard(FACT_TRANSACTIONS, nights)
    fact = update.read(FACT_TRANSACTIONS)
    new_transactions = id_check(incoming, fact).withColumnRenamed("file_dt", "load_dt")
    added_parts = update.append(FACT_TRANSACTIONS, new_transactions)
    record_blocked_nights(update, nights, not added_parts and facts.has_null_id(fact))


def record_blocked_nights(
    update: Update, nights: Sequence[date], are_blocked: bool
) -> None:
    """Record whether these nights' transactions were blocked from loading into the fact table."""
    blocked = (
        blocked_nights(update).difference(nights).union(nights if are_blocked else ())
    )
    update.marks[BLOCKED_NIGHTS] = sorted(map(date.isoformat, blocked))


def blocked_nights(snapshot: Snapshot) -> set[date]:
    """Return the nights to reload once the fact table is unblocked."""
    return set(map(date.fromisoformat, snapshot.marks.get(BLOCKED_NIGHTS, ())))


def write_reports(
    update: Update,
    report_dates: Sequence[date],
    rule_set: Sequence[str] = rules.ALL_RULES,
    by_transaction_day: bool = False,
) -> None:
    """Write a fraud report for each given date, covering the facts loaded up to that date.

    With ``by_transaction_day``, transactions are selected by transaction date instead of load date.
    A rerun replaces only the alerts for the given dates and rules.
    """
    if by_transaction_day:
        known_from = col("trans_date").cast(DATE)
        fact = update.read(FACT_TRANSACTIONS).filter(col("trans_date").isNotNull())
    else:
        known_from = col("load_dt")
        fact = update.read(FACT_TRANSACTIONS, through=max(report_dates))
    tables = HolderTables.read_with(
        update.read, blacklist=rules.INVALID_PASSPORT in rule_set
    )
    reports = rules.build_reports(
        fact, join_holder_chains(tables), report_dates, rule_set, known_from
    )
    if set(rule_set) != set(rules.ALL_RULES):
        existing_reports = update.read_days(REP_FRAUD, report_dates)
        reports = reports.union(
            existing_reports.filter(~col("event_type").isin(*rule_set))
        )
    update.replace(REP_FRAUD, reports, report_dates)


def load_nights(
    update: Update,
    nights: Sequence[date],
    bank: TableSource | None,
    run_time: datetime,
    id_check: IdCheck = facts.new_in_backlog,
) -> None:
    """Load dimensions, facts and reports from the staged file drops of consecutive nights.

    Regardless of the number of nights, the fact table is joined once to check ids and once to build
    the reports.
    """
    run_parallel(
        update.spark,
        partial(merge_bank, update, bank, run_time),
        partial(merge_terminals, update, nights),
        partial(append_blacklist, update, nights),
        partial(append_transactions, update, nights, id_check),
    )
    write_reports(update, nights)
