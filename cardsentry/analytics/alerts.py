"""Fraud alert views for investigators, auditors and branch staff."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    least,
    lit,
    row_number,
    sha2,
    when,
    zeroifnull,
)

from cardsentry.functions.text import card_key
from cardsentry.functions.times import date_literal
from cardsentry.operators import facts, rules
from cardsentry.operators.frames import union_all
from cardsentry.operators.holders import (
    PASSPORT_DATE_COLUMNS,
    HolderTables,
    earliest_dates,
    join_holder_chains,
)
from cardsentry.operators.lookup import Lookup
from cardsentry.operators.rules import INVALID_PASSPORT, EXPIRED_CONTRACT
from cardsentry.schemas import DATE, SUCCESS, TOTAL


def _select_transactions(fact: DataFrame, *columns: str) -> DataFrame:
    """Select each transaction's card number, timestamp and ``event_day``, plus the given columns."""
    event_day = col("trans_date").cast(DATE).alias("event_day")
    return fact.select("card_num", "trans_date", event_day, *columns)


def diff_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the alerts whose row counts differ between two reports, with both counts.

    Reports are cumulative, so this isolates what changed in the later one.
    """
    combined = union_all([previous, current.withColumn("is_current", lit(True))])
    return (
        combined.groupBy("event_dt", *rules.CLIENT_DETAIL_COLUMNS, "event_type")
        .agg(
            count_if(col("is_current").isNull()).alias("previous_rows"),
            count("is_current").alias("current_rows"),
        )
        .filter(col("previous_rows") != col("current_rows"))
    )


def first_alerts(fact: DataFrame, tables: HolderTables, report_dt: date) -> DataFrame:
    """Return the distinct alerts due by ``report_dt``, each with its first eligible report date."""
    transactions = _select_transactions(fact, "trans_id").filter(
        col("event_day") <= date_literal(report_dt)
    )
    return (
        rules.alerts(transactions, earliest_dates(tables, by=["passport"]), report_dt)
        .groupBy(
            "trans_id", col("trans_date").alias("event_dt"), "passport", "event_type"
        )
        .agg(
            F.min(rules.first_eligible_report_date(col("event_day"))).alias(
                "first_report_dt"
            )
        )
    )


def invalid_passport_transactions(fact: DataFrame, tables: HolderTables) -> DataFrame:
    """Return transactions made with an already expired or blacklisted passport, one row per holder chain."""
    transactions = _select_transactions(fact, "trans_id", "amt")
    event_day = col("event_day")
    chains = join_holder_chains(tables).select(
        "card_num", "client_id", "passport", *PASSPORT_DATE_COLUMNS
    )
    candidates = chains.filter(rules.passport_invalid_from().isNotNull())
    expired = col("passport_valid_to") < event_day
    blacklisted = col("blacklisted_from") <= event_day
    reason = (
        when(expired & blacklisted, "both").when(expired, "expired").otherwise("barred")
    )
    return (
        Lookup(candidates, ["card_num"])
        .join_in_one_scan(transactions.withColumn("card_num", card_key()))
        .filter(expired | blacklisted)
        .withColumnRenamed("trans_date", "event_dt")
        .select(
            "trans_id",
            "event_dt",
            "amt",
            "client_id",
            "passport",
            reason.alias("reason"),
        )
    )


def source_drift(
    fact: DataFrame,
    warehouse_tables: HolderTables,
    source_tables: HolderTables,
    report_dt: date,
) -> DataFrame:
    """Return the alerts raised or cleared by using ``source_tables`` instead of ``warehouse_tables``."""
    holders = union_all(
        earliest_dates(tables).withColumn("is_live", lit(is_live))
        for tables, is_live in ((warehouse_tables, False), (source_tables, True))
    )
    transactions = _select_transactions(fact, "trans_id").filter(
        col("trans_id").isNotNull()
    )
    return (
        rules.alerts(transactions, holders, report_dt)
        .groupBy("trans_id", "event_type")
        .agg(
            when(F.min("is_live"), "raised")
            .when(~F.max("is_live"), "cleared")
            .alias("drift")
        )
        .filter(col("drift").isNotNull())
    )


def daily_summary(fact: DataFrame, tables: HolderTables, report_dt: date) -> DataFrame:
    """Aggregate the report by transaction date and rule, with each day's total transaction count.

    Duplicate holder chains are pre-aggregated to counts, so they do not fan out in the join.
    """
    chains = join_holder_chains(tables).select(
        "card_num", "passport", "valid_to", *PASSPORT_DATE_COLUMNS
    )
    alert_totals = (
        rules.alerts(
            _select_transactions(fact, "amt"),
            chains.groupBy(chains.columns).count(),
            report_dt,
        )
        .groupBy("event_day", "event_type")
        .agg(
            F.sum("count").alias("alerts"),
            count_distinct("passport").alias("passports"),
            F.sum(col("amt") * col("count")).cast(TOTAL).alias("total_amt"),
        )
    )
    daily_counts = (
        _select_transactions(fact)
        .groupBy("event_day")
        .count()
        .toDF("day", "day_transactions")
    )
    return alert_totals.join(
        daily_counts, col("event_day").eqNullSafe(col("day"))
    ).drop("day")


def client_cases(fact: DataFrame, tables: HolderTables, report_dt: date) -> DataFrame:
    """Build one case per client with alerts. A transaction counts once, even with multiple holder chains."""
    holders = earliest_dates(tables, by=["client_id"]).filter(
        col("client_id").isNotNull()
    )
    report_day = date_literal(report_dt)
    successful_amt = when(col("oper_result") == SUCCESS, col("amt"))
    return (
        rules.join_candidate_holders(
            _select_transactions(fact, "amt", "oper_result"), holders, report_dt
        )
        .filter(rules.matches_any_rule(report_day))
        .groupBy("client_id")
        .agg(
            count_if(rules.matches_rule(EXPIRED_CONTRACT, report_day)).alias(
                "contract_alerts"
            ),
            count_if(rules.matches_rule(INVALID_PASSPORT, report_day)).alias(
                "passport_alerts"
            ),
            count("*").alias("transactions"),
            count_distinct("card_num").alias("cards"),
            F.min("trans_date").alias("first_event"),
            F.max("trans_date").alias("last_event"),
            zeroifnull(F.sum(successful_amt)).cast(TOTAL).alias("amt_at_stake"),
        )
    )


def top_terminals(
    fact: DataFrame,
    tables: HolderTables,
    cities: DataFrame,
    report_dt: date,
    per_city: int = 5,
) -> DataFrame:
    """Return each city's top terminals by flagged transaction count, breaking ties by lowest ID."""
    rank_window = Window.partitionBy("city").orderBy(desc("alerting"), "terminal")
    return (
        rules.join_candidate_holders(
            _select_transactions(fact, "terminal"),
            earliest_dates(tables),
            report_dt,
            how="left",
        )
        .groupBy("terminal")
        .agg(
            count_if(rules.matches_any_rule(date_literal(report_dt))).alias("alerting"),
            count("*").alias("transactions"),
        )
        .filter(col("alerting") > 0)
        .join(cities, "terminal")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_city)
        .select(
            "city",
            "place",
            col("terminal").alias("terminal_id"),
            "alerting",
            "transactions",
        )
    )


def audit_sample(
    fact: DataFrame, tables: HolderTables, report_dt: date, per_stratum: int = 20
) -> DataFrame:
    """Return a sample of flagged transaction IDs, stratified by day and rule, with sampling weights.

    Taking the IDs with the lowest SHA-256 hashes makes the sample reproducible. Each task applies
    the limit locally first, so a high-volume day is never sorted in a single partition.
    """
    stratum_keys = ["event_day", "event_type"]
    stratum_size = col("stratum_size")
    transactions = _select_transactions(fact, "trans_id").dropna(
        subset=["trans_id", "trans_date"]
    )
    alerts = rules.alerts(transactions, earliest_dates(tables), report_dt)
    population = alerts.select(*stratum_keys, "trans_id").distinct()
    stratum_counts = population.groupBy(stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return (
        population.withColumn("digest", sha2("trans_id", 256))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(stratum_keys).orderBy("digest")),
        )
        .filter(col("place") <= per_stratum)
        .join(stratum_counts, stratum_keys)
        .withColumn("weight", stratum_size / least(stratum_size, lit(per_stratum)))
        .select(*stratum_keys, "trans_id", "stratum_size", "weight")
    )


def expiry_watchlist(
    fact: DataFrame,
    tables: HolderTables,
    as_of: date,
    days_ahead: int = 30,
    days_back: int = 14,
) -> DataFrame:
    """Return cards used in the ``days_back`` days up to ``as_of`` whose contract or passport expires soon."""

    def null_unless_upcoming(df: DataFrame, column: str) -> DataFrame:
        days_left = datediff(column, date_literal(as_of))
        return df.withColumn(
            column, when(days_left.between(0, days_ahead), col(column))
        )

    expiring_tables = tables._replace(
        accounts=null_unless_upcoming(tables.accounts, "valid_to"),
        clients=null_unless_upcoming(tables.clients, "passport_valid_to"),
    )
    expiry_columns = [
        col("valid_to").alias("contract"),
        col("passport_valid_to").alias("passport"),
    ]
    expiries = (
        earliest_dates(expiring_tables)
        .unpivot("card_num", expiry_columns, "kind", "expires_on")
        .dropna()
    )
    start_date = date_literal(as_of - timedelta(days=days_back - 1))
    recent = fact.filter(
        col("trans_date").cast(DATE).between(start_date, date_literal(as_of))
    )
    card_activity = facts.card_totals(recent).select(
        "card_num",
        col("transactions").alias("recent_transactions"),
        col("last_trans_date").alias("last_used"),
    )
    return expiries.join(card_activity, "card_num")
