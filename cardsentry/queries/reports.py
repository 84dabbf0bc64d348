"""Queries for the fraud report, its two rules and the cardholder lookup they use."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics.dimensions import find_orphaned_cards, find_misformatted_cards
from cardsentry.operators.holders import join_holder_chains
from cardsentry.operators.rules import INVALID_PASSPORT, EXPIRED_CONTRACT
from cardsentry.plans import maintenance
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import LOADED_THROUGH, Dataset
from cardsentry.schemas import DIM_CARDS, FACT_BLACKLIST, HISTORY_TABLES


def fraud_report(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Write and return the fraud report for ``report_dt``.

    Both rules are evaluated on every loaded transaction, once per matching card-account-client
    row. Rerunning a date overwrites only that date's report.
    """
    return maintenance.report(
        Dataset(spark, data_dir).new_warehouse(*HISTORY_TABLES), report_dt
    )


FRAUD_REPORT_SQL = f"""
with {terms.ALERTS_CTE}
select {terms.ALERT_PROJECTION}, {terms.REPORT_DT} as report_dt from alerts
"""


def fraud_expired_contract(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Write and return type 2 alerts: cards used after the account's contract expired.

    A contract expires at the start of ``valid_to``. If the client is unknown, the alert is still
    raised, without personal details.
    """
    tables = [table for table in HISTORY_TABLES if table is not FACT_BLACKLIST]
    warehouse = Dataset(spark, data_dir).new_warehouse(*tables)
    return maintenance.report(warehouse, report_dt, [EXPIRED_CONTRACT])


FRAUD_EXPIRED_CONTRACT_SQL = FRAUD_REPORT_SQL + "where event_type = '2'"


def fraud_passport(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Write and return type 1 alerts: cards whose holder has an invalid passport.

    Validity is evaluated as of ``report_dt``, so once a passport is expired or blacklisted, all of
    the holder's transactions are flagged, including earlier ones.
    """
    warehouse = Dataset(spark, data_dir).new_warehouse(*HISTORY_TABLES)
    return maintenance.report(warehouse, report_dt, [INVALID_PASSPORT])


FRAUD_PASSPORT_SQL = FRAUD_REPORT_SQL + "where event_type = '1'"


def fraud_report_backfill(
    spark: SparkSession, data_dir: str, end_dt: date = LOADED_THROUGH, num_days: int = 7
) -> DataFrame:
    """Backfill the reports for ``num_days`` days ending on ``end_dt``, using a single join.

    Each report covers transactions up to and including its date, but uses the current dimensions
    because no dimension history is retained.
    """
    warehouse = Dataset(spark, data_dir).new_warehouse(*HISTORY_TABLES)
    return maintenance.backfill_reports(
        warehouse, [end_dt - timedelta(n) for n in range(num_days)]
    )


FRAUD_REPORT_BACKFILL_SQL = f"""
with {terms.FACT_CTE}, {terms.chains()},
dates as (select {terms.REPORT_DT} - back::int as report_dt from range(7) steps(back)),
covered as (from fact join chains using (card_num) join dates on trans_date::date <= report_dt)
select {terms.ALERT_PROJECTION}, report_dt from {terms.apply_rules("covered", "report_dt")}
"""


def card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each card to its account, its client and the client's blacklist date.

    This is the lookup data the rules use, so it explains why a card is or is not flagged. Columns
    from unmatched joins are null.
    """
    return join_holder_chains(Dataset(spark, data_dir).holders())


CARD_HOLDERS_SQL = f"""
with {terms.chains()}
select *,
    (select min(entry_dt) from fact_blacklist where passport_num = passport) as blacklisted_from
from chains
"""


def broken_holder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions for cards with no matching client and report which lookup failed.

    These transactions bypass one or both fraud rules.
    """
    data = Dataset(spark, data_dir)
    return find_orphaned_cards(data.fact(), data.holders(blacklist=False))


BROKEN_HOLDER_CHAINS_SQL = f"""
with {terms.FACT_CTE}, {terms.chains()}
select card_num,
    case when not exists (from chains c where c.card_num = f.card_num) then 'card'
        when not exists (from chains c join dim_accounts using (account_num)
                         where c.card_num = f.card_num) then 'account'
        else 'client' end as broken_at,
    count(*) as transactions, sum(amt)::decimal(18, 3) as total_amt,
    max(trans_date) as last_trans_date
from fact f
where not exists (from chains c where c.card_num = f.card_num and client_id is not null)
group by card_num
"""


def misspelt_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions for unmatched card numbers that are spacing variants of a known card.

    The card join ignores only trailing spaces, so these transactions bypass both fraud rules.
    """
    data = Dataset(spark, data_dir)
    return find_misformatted_cards(data.fact(), data.read(DIM_CARDS))


MISSPELT_CARD_NUMBERS_SQL = f"""
with {terms.FACT_CTE}, {terms.HELD},
unknown as (
    select card_num, count(*) as transactions, sum(amt)::decimal(18, 3) as total_amt,
        max(trans_date) as last_trans_date
    from fact anti join held_cards using (card_num) group by card_num
)
select u.card_num, min(c.card_num) as known_as, transactions, total_amt, last_trans_date
from unknown u join held_cards c on replace(c.card_num, ' ', '') = replace(u.card_num, ' ', '')
group by all
"""
