"""Queries that filter, aggregate and sample fraud alerts for investigators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import alerts
from cardsentry.operators.dimensions import DIMENSIONS, conform
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import LOADED_THROUGH, Dataset


def fraud_first_alerts(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """List each alert once, with the first report date on which it would have appeared.

    This deduplicates alerts across nightly reports and shows how long each has been open.
    """
    data = Dataset(spark, data_dir)
    return alerts.first_alerts(data.fact(), data.holders(), report_dt)


FRAUD_FIRST_ALERTS_SQL = f"""
with {terms.FACT_CTE}, {terms.chains()},
uses as (
    select *, trans_date::date as day, least(passport_valid_to + 1,
        (select min(entry_dt) from fact_blacklist where passport_num = passport)) as turns_bad
    from fact join chains using (card_num) where trans_date is not null
),
due as (
    select *, '2' as event_type, day as due_on from uses where trans_date > valid_to
    union all
    select *, '1', greatest(day, turns_bad) from uses where turns_bad is not null
)
select trans_id, trans_date as event_dt, passport, event_type, min(due_on) as first_report_dt
from due where due_on <= {terms.REPORT_DT} group by all
"""


def fraud_passport_at_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions made while the cardholder's passport was already expired or blacklisted.

    The fraud report also flags all of a client's earlier transactions; this query checks the
    passport as of the transaction time.
    """
    data = Dataset(spark, data_dir)
    return alerts.invalid_passport_transactions(data.fact(), data.holders())


FRAUD_PASSPORT_AT_TRANSACTION_TIME_SQL = f"""
with {terms.FACT_CTE}, {terms.chains()},
uses as (
    select *, passport_valid_to < trans_date::date as expired,
        {terms.is_blacklisted("trans_date::date")} as barred
    from fact join chains using (card_num)
)
select trans_id, trans_date as event_dt, amt, client_id, passport,
    case when expired and barred then 'both' when expired then 'expired' else 'barred' end as reason
from uses where expired or barred
"""


def fraud_report_source_drift(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """List the alerts that differ between the stored dimensions and the bank's source tables.

    This measures the impact of stale dimensions: ``raised`` alerts are being missed, and
    ``cleared`` ones are out of date.
    """
    data = Dataset(spark, data_dir)
    stored = data.holders()
    live = stored._replace(
        **{d.name: conform(data.well_formed(d.feed)) for d in DIMENSIONS}
    )
    return alerts.source_drift(data.fact(), stored, live, report_dt)


FRAUD_REPORT_SOURCE_DRIFT_SQL = f"""
with {terms.ALERTS_CTE}, {terms.SOURCE_TABLES_CTE}, {terms.chains("live_chains", "offered")},
held as (select trans_id, event_type from alerts where trans_id is not null),
live as (
    select trans_id, event_type from {terms.apply_rules("fact join live_chains using (card_num)")}
    where trans_id is not null
)
select *, 'raised' as drift from (from live except from held)
union all
select *, 'cleared' from (from held except from live)
"""


def alert_summary(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Aggregate alerts by transaction day and rule.

    Each row includes that day's transaction count, to distinguish a rise in fraud from high volume.
    """
    data = Dataset(spark, data_dir)
    return alerts.daily_summary(data.fact(), data.holders(), report_dt)


ALERT_SUMMARY_SQL = f"""
with {terms.ALERTS_CTE},
days as (
    select trans_date::date as event_day, event_type, count(*) as alerts,
        count(distinct passport) as passports, sum(amt)::decimal(18, 3) as total_amt
    from alerts group by all
)
select *, (select count(*) from fact where trans_date::date is not distinct from event_day)
    as day_transactions
from days
"""


def client_case_list(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Group alerts into one case per client, which is how investigators work.

    A case has the alert count per rule, the card count, the period involved and the total amount of
    successful transactions. Duplicate dimension rows do not inflate these figures.
    """
    data = Dataset(spark, data_dir)
    return alerts.client_cases(data.fact(), data.holders(), report_dt)


CLIENT_CASE_LIST_SQL = f"""
with {terms.ALERTS_CTE},
per_row as (
    select client_id, row_no, card_num, trans_date, amt, oper_result,
        bool_or(event_type = '2') as by_contract, bool_or(event_type = '1') as by_passport
    from alerts where client_id is not null group by all
)
select client_id, count(*) filter (by_contract) as contract_alerts,
    count(*) filter (by_passport) as passport_alerts, count(*) as transactions,
    count(distinct card_num) as cards,
    min(trans_date) as first_event, max(trans_date) as last_event,
    coalesce(sum(amt) filter (oper_result = 'SUCCESS'), 0)::decimal(18, 3) as amt_at_stake
from per_row group by client_id
"""


def top_alert_terminals(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Return each city's top five terminals by number of flagged transactions, for inspection."""
    data = Dataset(spark, data_dir)
    return alerts.top_terminals(
        data.fact(), data.holders(), data.terminal_cities(), report_dt
    )


TOP_ALERT_TERMINALS_SQL = f"""
with {terms.ALERTS_CTE}, {terms.CITIES_CTE},
counted as (
    select city, terminal as terminal_id,
        count(*) filter (row_no in (select row_no from alerts)) as alerting,
        count(*) as transactions
    from numbered join cities using (terminal) where city is not null group by city, terminal
)
select city,
    (row_number() over (partition by city order by alerting desc, terminal_id))::int as place,
    terminal_id, alerting, transactions
from counted where alerting > 0 qualify place <= 5
"""


def alert_audit_sample(
    spark: SparkSession, data_dir: str, report_dt: date = LOADED_THROUGH
) -> DataFrame:
    """Draw a stratified sample of up to twenty alerts per day and rule for manual review.

    Sampling is based on a hash of the id, so an auditor can reproduce it. ``weight`` is the number
    of alerts that each sampled row represents.
    """
    data = Dataset(spark, data_dir)
    return alerts.audit_sample(data.fact(), data.holders(), report_dt)


ALERT_AUDIT_SAMPLE_SQL = f"""
with {terms.ALERTS_CTE},
members as (
    select distinct trans_date::date as event_day, event_type, trans_id
    from alerts where trans_id is not null and trans_date is not null
),
drawn as (
    select *, count(*) over (partition by event_day, event_type) as stratum_size from members
    qualify row_number() over (partition by event_day, event_type order by sha256(trans_id)) <= 20
)
select *, stratum_size / count(*) over (partition by event_day, event_type) as weight from drawn
"""


def expiry_watchlist(
    spark: SparkSession, data_dir: str, day: date = LOADED_THROUGH
) -> DataFrame:
    """List active cards whose contract or passport expires in the next thirty days.

    A card is active if it was used in the last two weeks. Renewing in time keeps the cardholder out
    of the fraud report.
    """
    data = Dataset(spark, data_dir)
    return alerts.expiry_watchlist(data.fact(), data.holders(blacklist=False), day)


EXPIRY_WATCHLIST_SQL = f"""
with {terms.FACT_CTE}, {terms.chains()},
endings as (
    select card_num, 'contract' as kind, valid_to as ends from chains
    union all
    select card_num, 'passport', passport_valid_to from chains
),
soon as (
    select card_num, kind, min(ends) as expires_on from endings
    where ends between {terms.REPORT_DT} and {terms.REPORT_DT} + 30 group by all
)
select card_num, kind, expires_on, count(*) as recent_transactions, max(trans_date) as last_used
from soon join fact using (card_num)
where trans_date::date between {terms.REPORT_DT} - 13 and {terms.REPORT_DT} group by all
"""
