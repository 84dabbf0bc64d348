"""Streaming jobs that emit fraud alerts and blacklist cases ahead of the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from cardsentry.operators import facts, rules
from cardsentry.operators.frames import collect_distinct_dates, union_all
from cardsentry.operators.holders import (
    HolderTables,
    earliest_dates,
    earliest_blacklist_entries,
)
from cardsentry.operators.joins import skew_join
from cardsentry.operators.lookup import Lookup
from cardsentry.schemas import (
    COUNT,
    DATE,
    DROP_BLACKLIST,
    DROP_TRANSACTIONS,
    REP_FRAUD,
    TEXT,
    TIMESTAMP,
    TOTAL,
    Table,
    text_columns,
)
from cardsentry.storage.scratch import materialize
from cardsentry.storage.warehouse import Update, Warehouse
from cardsentry.streaming.job import (
    StreamJob,
    append_new_rows,
    stage_batch,
    stage_transactions,
)

LIVE_ALERTS = Table(
    "live_alerts", {"trans_id": TEXT, **REP_FRAUD.columns}, day_column="report_dt"
)

CASE_KEY = ("passport_num", "client_id")
CASE_FINDINGS = {
    "barred_from": DATE,
    "transactions": COUNT,
    "total_amt": TOTAL,
    "last_trans_date": TIMESTAMP,
}
BLACKLIST_CASES = Table(
    "blacklist_cases",
    {**text_columns(*CASE_KEY), **CASE_FINDINGS},
    day_column="barred_from",
)


def live_alerts(
    warehouse: Warehouse, arrivals: DataFrame, tables: HolderTables
) -> StreamJob:
    """Build a job that applies both fraud rules to incoming transactions as of their file date.

    Alerts are deduplicated. Cardholder lookups use the data as it was at job startup.
    """
    holders_df = earliest_dates(tables, by=rules.CLIENT_DETAIL_COLUMNS)
    holder_lookup = Lookup(holders_df.filter(rules.has_end_date()), ["card_num"])

    def emit_alerts(update: Update, batch_df: DataFrame) -> None:
        staged_df = stage_transactions(update, batch_df)
        joined_df = holder_lookup.join(
            staged_df.select("trans_id", "card_num", "trans_date", "file_dt")
        )
        alerts_df = rules.explode_matched_rules(
            joined_df, col("file_dt")
        ).withColumnsRenamed({"trans_date": "event_dt", "file_dt": "report_dt"})
        append_new_rows(
            update, LIVE_ALERTS, alerts_df, update.days(DROP_TRANSACTIONS.staging)
        )

    return StreamJob("live_alerts", warehouse, arrivals, emit_alerts)


def blacklist_cases(
    warehouse: Warehouse, arrivals: DataFrame, tables: HolderTables, fact: DataFrame
) -> StreamJob:
    """Build a job that opens a case, with past activity, for each newly blacklisted passport.

    The fact table is aggregated per cardholder once at startup, so micro-batches never scan it.
    Each batch appends its new cases. An existing partition is rewritten only if the batch
    backdates a passport's blacklist date.
    """
    activity_df = materialize(_aggregate_non_blacklisted_activity(tables, fact))

    def upsert_cases(update: Update, batch_df: DataFrame) -> None:
        blacklist = earliest_blacklist_entries(
            facts.filter_same_day_entries(stage_batch(update, DROP_BLACKLIST, batch_df))
        )
        blacklist = Lookup(blacklist, ["passport_num"])
        existing_df = materialize(blacklist.join(update.read(BLACKLIST_CASES)))
        is_outdated = coalesce(col("blacklisted_from") < col("barred_from"), lit(False))
        if affected_days := collect_distinct_dates(
            existing_df.filter(is_outdated), "barred_from"
        ):
            affected_df = blacklist.join(
                update.read_days(BLACKLIST_CASES, affected_days), "left"
            )
            update.replace(
                BLACKLIST_CASES, affected_df.filter(~is_outdated), affected_days
            )
        cases_df = blacklist.join(activity_df).withColumnRenamed(
            "blacklisted_from", "barred_from"
        )
        unchanged_keys_df = existing_df.filter(~is_outdated).select(*CASE_KEY)
        update.append(
            BLACKLIST_CASES,
            cases_df.join(unchanged_keys_df, list(CASE_KEY), "left_anti"),
        )

    return StreamJob("blacklist_cases", warehouse, arrivals, upsert_cases)


def _aggregate_non_blacklisted_activity(
    tables: HolderTables, fact: DataFrame
) -> DataFrame:
    """Aggregate card totals by client and passport, excluding already blacklisted passports."""
    cards_df = earliest_dates(
        tables._replace(blacklist=None), by=["client_id", "passport"]
    )
    card_totals_df = skew_join(
        cards_df.select("card_num", "client_id", col("passport").alias("passport_num")),
        facts.card_totals(fact),
        ["card_num"],
    )
    activity_df = (
        union_all([card_totals_df, tables.clients.select(*CASE_KEY)])
        .dropna(subset=list(CASE_KEY))
        .groupBy(*CASE_KEY)
        .agg(
            zeroifnull(F.sum("transactions")).alias("transactions"),
            F.sum("total_amt").cast(TOTAL).alias("total_amt"),
            F.max("last_trans_date").alias("last_trans_date"),
        )
    )
    blacklisted_df = tables.blacklist.select("passport_num").distinct()
    return skew_join(activity_df, blacklisted_df, ["passport_num"], "left_anti")
