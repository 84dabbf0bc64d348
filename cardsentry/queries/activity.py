"""Card and terminal activity: fraud patterns, velocity, turnover and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import card_activity, traffic
from cardsentry.analytics.dimensions import find_unlisted_terminals
from cardsentry.plans import maintenance
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import Dataset
from cardsentry.schemas import DROP_TERMINALS, FACT_TRANSACTIONS


def fraud_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions whose card was used in another city within the previous hour.

    Such impossible travel suggests a cloned card. Two transactions in the same second flag each
    other. A terminal's city comes from its latest listing.
    """
    data = Dataset(spark, data_dir)
    return card_activity.city_hops(data.fact(), data.terminal_cities())


FRAUD_CITY_HOP_SQL = f"""
with {terms.FACT_CTE}, {terms.CITIES_CTE},
located as (
    select *, date_trunc('hour', trans_date) as clock_hour from fact join cities using (terminal)
),
nearby as (
    from located union all
    select * replace (clock_hour + interval 1 hour as clock_hour) from located
)
select distinct here.trans_id, card_num, here.trans_date as event_dt, here.city
from located here join nearby there using (card_num, clock_hour)
where there.city <> here.city
    and there.trans_date between here.trans_date - interval 1 hour and here.trans_date
"""


def fraud_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List successful transactions that follow three consecutive declines with decreasing amounts.

    All four occur on one card within twenty minutes, which suggests probing for the available
    balance.
    """
    return card_activity.amount_probing(Dataset(spark, data_dir).fact())


FRAUD_AMOUNT_PROBING_SQL = f"""
with {terms.FACT_CTE},
attempts as (
    select distinct trans_id, card_num, trans_date, amt, oper_result from fact
    where trans_id is not null and card_num is not null and trans_date is not null
        and amt is not null
)
select trans_id, card_num, trans_date as event_dt, amt,
    lag(trans_date, 3) over card as first_try_dt, lag(amt, 3) over card as first_try_amt
from attempts
window card as (partition by card_num order by trans_date, trans_id, amt, oper_result nulls first)
qualify oper_result = 'SUCCESS' and trans_date <= first_try_dt + interval 1200 second
    and lag(oper_result, 1) over card = 'REJECT' and lag(amt, 1) over card > amt
    and lag(oper_result, 2) over card = 'REJECT' and lag(amt, 2) over card > lag(amt, 1) over card
    and lag(oper_result, 3) over card = 'REJECT' and lag(amt, 3) over card > lag(amt, 2) over card
"""


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour transaction counts for each second a card was used.

    Also returns the 24-hour total amount and the previous transaction time. These metrics are used
    to set and test velocity limits.
    """
    return card_activity.velocity(Dataset(spark, data_dir).fact())


CARD_VELOCITY_SQL = f"""
with {terms.FACT_CTE}
select distinct card_num, trans_date,
    count(*) over (card range between 3599999999 preceding and current row) as count_1h,
    count(*) over (card range between 86399999999 preceding and current row) as count_24h,
    (sum(amt) over (card range between 86399999999 preceding and current row))::decimal(18, 3)
        as amt_24h,
    max(trans_date) over (card range between unbounded preceding and 1 preceding) as previous_dt
from fact where card_num is not null and trans_date is not null
window card as (partition by card_num order by epoch_us(trans_date))
"""


def city_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the successful incoming transactions by day, city and operation type.

    Terminals can move, so the city comes from the latest listing as of that day. Resent rows are
    deduplicated.
    """
    data = Dataset(spark, data_dir)
    return traffic.city_turnover(
        data.typed_transactions(), data.well_formed(DROP_TERMINALS)
    )


CITY_DAILY_TURNOVER_SQL = f"""
with {terms.TYPED_CTE}, {terms.TERMINAL_LISTS_CTE},
paid as (
    select distinct {terms.TRANSACTION_PROJECTION}, trans_date::date as day from typed
    where oper_result = 'SUCCESS' and trans_date is not null
),
placed as (
    select *, (
        select lower(terminal_city) from lists where terminal_id = terminal and file_dt <= day
        order by file_dt desc, terminal_city desc nulls last limit 1
    ) as city
    from paid
)
select day, city, oper_type, count(*) as transactions, sum(amt)::decimal(18, 3) as total_amt
from placed group by all
"""


def unlisted_terminal_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transactions at terminals that are not in any terminal list.

    These terminals have no city, so location-based analyses miss them.
    """
    data = Dataset(spark, data_dir)
    return find_unlisted_terminals(data.fact(), data.well_formed(DROP_TERMINALS))


UNLISTED_TERMINAL_TRAFFIC_SQL = f"""
with {terms.TERMINAL_LISTS_CTE}
select terminal, count(*) as transactions, sum(amt)::decimal(18, 3) as total_amt,
    min(trans_date) as first_trans_date, max(trans_date) as last_trans_date
from fact_transactions anti join lists on terminal = terminal_id
group by terminal
"""


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards used on each day and in its trailing week.

    Both estimates come from stored daily sketches, accurate to about one percent, so a new night
    can be added without rescanning earlier ones.
    """
    warehouse = Dataset(spark, data_dir).new_warehouse(FACT_TRANSACTIONS)
    return traffic.estimate_active_cards(maintenance.refresh_card_sketches(warehouse))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per terminal and operation type.

    The median and the 95th and 99th percentiles show where a limit would affect legitimate use.
    """
    return traffic.amount_quantiles(Dataset(spark, data_dir).fact())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.1% of all transactions.

    They are either suspicious or technical, and skew averages. Items slightly below the threshold
    may also appear, and the counts are close approximations.
    """
    return traffic.heavy_hitters(Dataset(spark, data_dir).fact())
