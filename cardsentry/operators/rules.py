"""The two fraud rules, evaluated together in a single pass over the transactions.

``holders`` is the output of either ``join_holder_chains``, for one alert per holder chain, or
``earliest_dates``, for one alert regardless of the number of chains.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    when,
)

from cardsentry.functions.text import card_key
from cardsentry.functions.times import date_literal, time_literal
from cardsentry.operators.lookup import Lookup, prefilter_by_keys
from cardsentry.schemas import DATE, REP_FRAUD, TIMESTAMP

# Values of event_type.
INVALID_PASSPORT = "1"
EXPIRED_CONTRACT = "2"
ALL_RULES = (INVALID_PASSPORT, EXPIRED_CONTRACT)

CLIENT_DETAIL_COLUMNS = ("passport", "fio", "phone")


def passport_invalid_from(blacklisted_from_col: str = "blacklisted_from") -> Column:
    """Return the first date the holder's passport is expired or blacklisted, or null if never."""
    return least(date_add("passport_valid_to", 1), col(blacklisted_from_col))


def matches_rule(
    rule: str, report_dt: Column, event_time: Column | None = None
) -> Column:
    """Return whether a transaction matches the rule. Null means no match.

    ``event_time`` defaults to ``trans_date``. A contract expires at midnight at the start of
    ``valid_to``. A passport is evaluated as of the report date, so once it is invalid all of the
    client's past transactions match.
    """
    if rule == INVALID_PASSPORT:
        return passport_invalid_from() <= report_dt
    if rule == EXPIRED_CONTRACT:
        return (col("trans_date") if event_time is None else event_time) > col(
            "valid_to"
        ).cast(TIMESTAMP)
    raise ValueError(f"unknown fraud rule {rule!r}")


def matches_any_rule(
    report_dt: Column,
    rules: Sequence[str] = ALL_RULES,
    event_time: Column | None = None,
) -> Column:
    """Return whether a transaction matches at least one of the rules. Null means no match."""
    return reduce(or_, (matches_rule(rule, report_dt, event_time) for rule in rules))


def has_end_date() -> Column:
    """Return whether the contract or passport has an end date. Without one, no rule can match."""
    return col("valid_to").isNotNull() | passport_invalid_from().isNotNull()


def join_candidate_holders(
    transactions: DataFrame,
    holders: DataFrame,
    report_dt: date,
    rules: Sequence[str] = ALL_RULES,
    how: str = "inner",
) -> DataFrame:
    """Join transactions to the holders that could trigger an alert, in a single scan.

    Most holders have a valid passport and a contract that expires after the report date. If the
    holders are too large to broadcast, an inner join shuffles only the transactions of the
    remaining holders, plus the few transactions dated after the report date.
    """
    report_dt_col = date_literal(report_dt)
    can_alert = matches_any_rule(report_dt_col, rules, time_literal(datetime.max))
    lookup = Lookup(holders.filter(has_end_date() & can_alert), ["card_num"])

    def prefilter_transactions(df: DataFrame) -> DataFrame:
        end_of_day = date_add(report_dt_col, 1).cast(TIMESTAMP)
        cards = lookup.rows.filter(
            matches_any_rule(report_dt_col, rules, end_of_day)
        ).select("card_num")
        return prefilter_by_keys(
            df, cards, cards.count(), exempt=col("trans_date") > end_of_day
        )

    keyed_transactions = transactions.withColumn("card_num", card_key())
    return lookup.join_in_one_scan(
        keyed_transactions, how, prefilter_transactions if how == "inner" else None
    )


def explode_matched_rules(
    joined: DataFrame, report_dt: Column, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Explode each transaction-holder row into one row per matched rule, as ``event_type``."""
    matched_rules = array(
        *(when(matches_rule(rule, report_dt), rule) for rule in rules)
    )
    return joined.withColumn("event_type", explode(matched_rules)).filter(
        col("event_type").isNotNull()
    )


def alerts(
    transactions: DataFrame,
    holders: DataFrame,
    report_dt: date,
    rules: Sequence[str] = ALL_RULES,
) -> DataFrame:
    """Return one row per transaction, holder row and matched rule, with all of their columns."""
    joined = join_candidate_holders(transactions, holders, report_dt, rules)
    return explode_matched_rules(joined, date_literal(report_dt), rules)


def build_reports(
    transactions: DataFrame,
    chains: DataFrame,
    report_dates: Sequence[date],
    rules: Sequence[str] = ALL_RULES,
    known_from: Column | None = None,
) -> DataFrame:
    """Build the fraud reports for the given dates with a single join.

    A report covers the transactions whose ``known_from`` date is null or on or before the report
    date. Alerts never expire, so they are computed for the latest date first and only those rows
    are exploded by report date.
    """
    known_from = lit(None) if known_from is None else known_from
    events = transactions.select(
        "card_num", "trans_date", known_from.cast(DATE).alias("known_from")
    )
    latest_alerts = alerts(
        events, chains.drop("account_num", "client_id"), max(report_dates), rules
    )
    return (
        latest_alerts.withColumn(
            "due_from", first_eligible_report_date(col("known_from"))
        )
        .withColumn("report_dt", _explode_dates(report_dates))
        .filter(col("due_from").isNull() | (col("due_from") <= col("report_dt")))
        .withColumnRenamed("trans_date", "event_dt")
        .select(*REP_FRAUD.columns)
    )


def compute_report_deltas(
    transactions: DataFrame, chains: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return the alerts whose row count in the reports must change, with the delta in ``change``.

    A transaction's ``change`` is 1 if it was inserted into the fact table, -1 if it was deleted,
    and 0 if it was already present. ``chains`` must also include ``was_blacklisted_from``, the
    passport's blacklist date at the time the reports were built.
    """
    report_dt = col("report_dt")
    change = col("change")

    def is_reported(blacklisted_from_col: str) -> Column:
        is_passport_invalid = passport_invalid_from(blacklisted_from_col) <= report_dt
        return when(
            (col("event_type") != INVALID_PASSPORT) | is_passport_invalid, 1
        ).otherwise(0)

    candidate_chains = chains.withColumn(
        "is_blacklisted_from", col("blacklisted_from")
    ).withColumn(
        "blacklisted_from", least("is_blacklisted_from", "was_blacklisted_from")
    )
    new_count = is_reported("is_blacklisted_from")
    old_count = is_reported("was_blacklisted_from")
    events = transactions.select("card_num", "trans_date", "load_dt", "change")
    return (
        alerts(events, candidate_chains, max(report_dates))
        .withColumn("report_dt", _explode_dates(report_dates))
        .filter(col("load_dt").isNull() | (col("load_dt") <= report_dt))
        .withColumnRenamed("trans_date", "event_dt")
        .groupBy(*REP_FRAUD.columns)
        .agg(
            F.sum(
                when(change == 0, new_count - old_count).otherwise(change * new_count)
            ).alias("change")
        )
        .filter(change != 0)
    )


def _explode_dates(dates: Sequence[date]) -> Column:
    return explode(array(*map(date_literal, sorted({*dates}))))


def first_eligible_report_date(known_from: Column) -> Column:
    """Return an alert's first report date, given the date its transaction became known."""
    return greatest(
        known_from, when(col("event_type") == INVALID_PASSPORT, passport_invalid_from())
    )
