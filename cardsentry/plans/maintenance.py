"""Warehouse maintenance jobs that run outside the nightly load. Each publishes its result."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsentry.analytics import traffic
from cardsentry.functions.times import date_literal
from cardsentry.operators import facts, rules
from cardsentry.operators.frames import collect_distinct_dates, union_all
from cardsentry.plans import history, loads
from cardsentry.schemas import (
    COUNT,
    DATE,
    FACT_TRANSACTIONS,
    REP_FRAUD,
    TRANSACTION_COLUMNS,
    Table,
)
from cardsentry.session import run_parallel
from cardsentry.storage.scratch import scratch_scope
from cardsentry.storage.warehouse import Warehouse, read_parts

CLEAN_TRANSACTIONS = Table(
    "fact_transactions_clean",
    {**TRANSACTION_COLUMNS, "copies": COUNT, "versions": COUNT},
)
UNIDENTIFIED_TRANSACTIONS = Table(
    "rej_transactions_without_id", FACT_TRANSACTIONS.columns
)
REMOVED_TRANSACTIONS = Table("removed_transactions", FACT_TRANSACTIONS.columns)
CARD_SKETCHES = Table(
    "daily_card_sketches",
    {"load_dt": DATE, "day": DATE, "transactions": COUNT, "cards": "binary"},
    day_column="load_dt",
)

# Progress marker: a digest of the fact table's partition paths for each load that has sketches.
SKETCHED_LOADS = "sketched_loads"


def report(
    warehouse: Warehouse, report_dt: date, rule_set: Sequence[str] = rules.ALL_RULES
) -> DataFrame:
    """Write or overwrite the fraud report for one date, and return the stored rows."""
    with scratch_scope(warehouse.spark), warehouse.publishing() as update:
        loads.write_reports(update, [report_dt], rule_set)
    return update.read_days(REP_FRAUD, [report_dt])


def backfill_reports(warehouse: Warehouse, report_dates: Sequence[date]) -> DataFrame:
    """Rebuild past reports from the current dimensions and the transactions made by each date."""
    with scratch_scope(warehouse.spark), warehouse.publishing() as update:
        loads.write_reports(update, report_dates, by_transaction_day=True)
    return update.read_days(REP_FRAUD, report_dates)


def deduplicate_transactions(warehouse: Warehouse) -> DataFrame:
    """Write a copy of the fact table deduplicated by id, routing null-id rows to a reject table."""
    with scratch_scope(warehouse.spark), warehouse.publishing() as update:
        fact = update.read(FACT_TRANSACTIONS)
        run_parallel(
            warehouse.spark,
            partial(update.replace, CLEAN_TRANSACTIONS, facts.deduplicate_by_id(fact)),
            partial(
                update.replace,
                UNIDENTIFIED_TRANSACTIONS,
                fact.filter("trans_id is null"),
            ),
        )
    return update.read(CLEAN_TRANSACTIONS)


def unblock_transactions(warehouse: Warehouse) -> DataFrame:
    """Move rows with a null id out of the fact table, where they block all later nightly loads.

    Such rows can enter with the first load, because an empty fact table accepts every row. Only the
    affected partitions are rewritten. Return all rows removed so far.
    """
    has_id = col("trans_id").isNotNull()
    day = history.business_day(FACT_TRANSACTIONS)
    with warehouse.publishing() as update:
        moved_parts = update.append(
            REMOVED_TRANSACTIONS, update.read(FACT_TRANSACTIONS).filter(~has_id)
        )
        null_id_rows = read_parts(update.spark, REMOVED_TRANSACTIONS, moved_parts)
        nights = collect_distinct_dates(null_id_rows, "load_dt")
        valid_rows = update.read_days(FACT_TRANSACTIONS, nights).filter(has_id)
        update.replace(FACT_TRANSACTIONS, valid_rows, nights)
        null_id_history = null_id_rows.filter(col("load_dt").isNull()).withColumn(
            "day", day
        )
        if not null_id_history.isEmpty():
            days = [None, *collect_distinct_dates(null_id_history, "day")]
            valid_rows = update.read_history(FACT_TRANSACTIONS, days).filter(has_id)
            update.discard_history(FACT_TRANSACTIONS, days)
            update.append_history(FACT_TRANSACTIONS, valid_rows, day)
    return update.read(REMOVED_TRANSACTIONS)


def compact(warehouse: Warehouse) -> None:
    """Compact the small files in each daily partition written by multiple batches."""
    with warehouse.publishing() as update:
        for name, columns in update.columns.items():
            table = Table(name, columns, day_column="stored_day")
            part_counts = Counter(
                part.day for part in update.parts_of(table) if not part.is_history
            )
            if days := [day for day, count in part_counts.items() if day and count > 1]:
                df = union_all(
                    update.read_days(table, [day]).withColumn(
                        "stored_day", date_literal(day)
                    )
                    for day in days
                )
                update.replace(table, df.hint("rebalance", "stored_day"), days)


def refresh_card_sketches(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the daily sketches of active cards, and return all of them.

    Sketches are stored per load date, with the imported history treated as a single load. Only
    nights added or reloaded since the last refresh are read.
    """
    with warehouse.publishing() as update:
        parts_by_night = defaultdict(list)
        for part in update.parts_of(FACT_TRANSACTIONS):
            parts_by_night[None if part.is_history else part.day].append(part)
        digests = {
            night: hashlib.sha256(
                " ".join(part.path for part in parts).encode()
            ).hexdigest()
            for night, parts in parts_by_night.items()
        }
        processed_digests = set(update.marks.get(SKETCHED_LOADS, ()))
        unchanged_nights = {
            night for night, digest in digests.items() if digest in processed_digests
        }
        changed_parts = [
            part
            for night in parts_by_night.keys() - unchanged_nights
            for part in parts_by_night[night]
        ]
        sketches = traffic.card_sketches(
            read_parts(update.spark, FACT_TRANSACTIONS, changed_parts)
        )
        update.replace(
            CARD_SKETCHES,
            sketches,
            {None, *update.days(CARD_SKETCHES)} - unchanged_nights,
        )
        update.marks[SKETCHED_LOADS] = sorted(digests.values())
    return update.read(CARD_SKETCHES)
