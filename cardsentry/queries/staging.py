"""Queries that validate and cast raw rows before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import feeds
from cardsentry.operators.frames import union_all
from cardsentry.plans.staging import quarantine_rejects
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import Dataset
from cardsentry.schemas import DROP_TRANSACTIONS, FEEDS


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incoming transactions with parsed timestamps and amounts.

    Rows with oversized or unparseable values are handled by ``reject_transactions``, so one bad
    row cannot fail a nightly load. Duplicates and resent IDs are retained.
    """
    return Dataset(spark, data_dir).typed_transactions()


STAGE_TRANSACTIONS_SQL = f"with {terms.TYPED_CTE} from typed"


def reject_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the incoming transactions that fail validation.

    Rows are stored unmodified and partitioned by file date. ``bad_columns`` lists every column
    that the sender needs to correct.
    """
    dataset = Dataset(spark, data_dir)
    with dataset.new_warehouse().publishing() as update:
        quarantine_rejects(update, DROP_TRANSACTIONS, dataset.read(DROP_TRANSACTIONS))
    return update.read(DROP_TRANSACTIONS.rejects).drop("path")


REJECT_TRANSACTIONS_SQL = f"""
with {terms.TYPED_CTE}
select {terms.TRANSACTION_PROJECTION}, file_dt, bad_columns from checked where bad_columns <> ''
"""


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming text column against its maximum width in the warehouse.

    Returns one row per column with the number of oversized values and the maximum length observed.
    The report's full name is also checked, since it can overflow even when its three parts fit.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(feeds.width_violations(dataset.read(feed), feed) for feed in FEEDS)


_WIDTH_CHECKS = [
    *(
        (feed.name, name, name, width)
        for feed in FEEDS
        for name, width in feed.widths.items()
    ),
    ("bank_clients", "fio", "last_name || ' ' || first_name || ' ' || patronymic", 75),
]
WIDTH_VIOLATIONS_SQL = " union all ".join(f"""
    select '{table}' as table_name, '{name}' as column_name, {width} as width,
        count(*) filter (size > {width}) as too_long, max(size)::int as max_length
    from (select length(rtrim({expr}, ' ')) as size from {table})
    """ for table, name, expr, width in _WIDTH_CHECKS)


def approx_drop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and cardinality for each raw transaction column by file date.

    A sudden change between dates indicates that a sender has changed format. Only
    ``distinct_values`` is approximate, with an error of about 1%.
    """
    return feeds.column_profile(
        Dataset(spark, data_dir).read(DROP_TRANSACTIONS), DROP_TRANSACTIONS
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by file date and the delay in days since the transaction date.

    ``cumulative_share`` is the fraction that arrived within each delay, which indicates when daily
    totals can be considered final.
    """
    return feeds.late_arrivals(Dataset(spark, data_dir).typed_transactions())


LATE_ARRIVAL_PROFILE_SQL = f"""
with {terms.TYPED_CTE},
delays as (
    select file_dt, (file_dt - trans_date::date)::int as days_late, count(*) as row_count,
        sum(amt)::decimal(18, 3) as total_amt
    from typed group by all
)
select *,
    (select sum(row_count) from delays e where e.file_dt = d.file_dt and e.days_late <= d.days_late)
    / (select sum(row_count) from delays e where e.file_dt = d.file_dt and e.days_late is not null)
    as cumulative_share
from delays d
"""
