"""Queries that append to the transaction fact table and reconcile loaded and skipped rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import feeds
from cardsentry.operators import facts
from cardsentry.operators.frames import filter_nights
from cardsentry.plans import loads, maintenance, quarantine, staging, status
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import NEXT_NIGHT, Dataset
from cardsentry.schemas import DROP_TRANSACTIONS, FACT_TRANSACTIONS
from cardsentry.storage.scratch import materialize


def append_transactions(
    spark: SparkSession, data_dir: str, night: date = NEXT_NIGHT
) -> DataFrame:
    """Append one night's new transactions to the fact table and return the stored rows.

    Offices may resend rows, so only IDs missing from the fact table are appended. The check uses
    SQL ``NOT IN`` semantics: a null ID in the fact table blocks all inserts.
    """
    dataset = Dataset(spark, data_dir)
    with dataset.new_warehouse(FACT_TRANSACTIONS).publishing() as update:
        staging.stage_feed(
            update,
            DROP_TRANSACTIONS,
            filter_nights(dataset.read(DROP_TRANSACTIONS), [night]),
        )
        loads.append_transactions(update, [night], facts.new_in_night)
    return update.read_days(FACT_TRANSACTIONS, [night]).drop("load_dt")


APPEND_TRANSACTIONS_SQL = f"""
with {terms.TYPED_CTE}
select {terms.TRANSACTION_PROJECTION} from typed
where file_dt = date '{NEXT_NIGHT}' and trans_id not in (select trans_id from fact_transactions)
"""


def append_transactions_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new transactions from all pending nights in one pass and return the stored rows.

    An ID delivered on several nights is loaded under the earliest, matching sequential loads.
    """
    dataset = Dataset(spark, data_dir)
    with dataset.new_warehouse(FACT_TRANSACTIONS).publishing() as update:
        nights = staging.stage_feed(
            update, DROP_TRANSACTIONS, dataset.read(DROP_TRANSACTIONS)
        )
        loads.append_transactions(update, nights)
    return update.read_days(FACT_TRANSACTIONS, nights)


APPEND_TRANSACTIONS_CATCH_UP_SQL = f"with {terms.APPENDED_CTE} from appended"


def replay_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nights, then reprocess rejected rows with repairable date or amount formats.

    Quarantined transactions bypass both fraud rules. Returns one row per rejected transaction
    with its outcome and, unless it is still malformed, its repaired timestamp and amount.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(FACT_TRANSACTIONS)
    with warehouse.publishing() as update:
        nights = staging.stage_feed(
            update, DROP_TRANSACTIONS, dataset.read(DROP_TRANSACTIONS)
        )
        loads.append_transactions(update, nights)
    return quarantine.replay_rejected(warehouse).selectExpr(
        "trans_id",
        "file_dt",
        "outcome",
        "mended_date as trans_date",
        "mended_amt as amt",
    )


REPLAY_REJECTED_TRANSACTIONS_SQL = rf"""
with {terms.APPENDED_CTE},
loaded as (select trans_id from fact_transactions union select trans_id from appended),
mended as (
    select * exclude (moment, amount, bad_columns) replace (
        regexp_replace(trans_date, '^( *)(\d\d)\.(\d\d)\.(\d{{4}})', '\1\4-\3-\2') as trans_date,
        if(regexp_full_match(amt, ' *[+-]?\d{{1,3}}([ .]\d{{3}})+,\d+ *'),
            replace(amt, trim(amt), translate(trim(amt), ' .', '')), amt) as amt)
    from checked where bad_columns <> ''
),
rechecked as (
    with drop_transactions as (from mended), {terms.TYPED_CTE}
    select *, bad_columns = '' as fits from checked
)
select trans_id, file_dt,
    case when not fits then 'malformed'
        when trans_id is null then 'no_id'
        when trans_id in (from loaded) then 'known'
        when exists (from loaded where trans_id is null) then 'blocked'
        when file_dt > min(file_dt) over (partition by trans_id, fits) then 'resent'
        else 'loaded' end as outcome,
    if(fits, moment, null) as trans_date, if(fits, try_cast(amount as decimal(8, 3)), null) as amt
from rechecked
"""


def unblock_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nights into an empty fact table, quarantining the first night's null-ID rows.

    Null IDs would otherwise block all later loads. Returns loaded and removed row counts per night.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    with warehouse.publishing() as update:
        nights = staging.stage_feed(
            update, DROP_TRANSACTIONS, dataset.read(DROP_TRANSACTIONS)
        )
        loads.append_transactions(update, nights[:1], facts.new_in_night)
    removed_df = maintenance.unblock_transactions(warehouse)
    with warehouse.publishing() as update:
        loads.append_transactions(update, nights[1:])
    dfs_by_metric = {
        "loaded_rows": update.read(FACT_TRANSACTIONS),
        "removed_rows": removed_df,
    }
    return status.count_values(
        "load_dt", {name: df.select("load_dt") for name, df in dfs_by_metric.items()}
    )


UNBLOCK_FIRST_LOAD_SQL = f"""
with {terms.TYPED_CTE},
admitted as (
    from typed
    qualify file_dt = if(trans_id is null, (select min(file_dt) from drop_transactions),
                         min(file_dt) over (partition by trans_id))
)
select file_dt as load_dt, count(trans_id) as loaded_rows,
    count(*) - count(trans_id) as removed_rows
from admitted group by file_dt
"""


def deduplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the fact table deduplicated by transaction ID.

    The load only checks IDs against earlier nights, so it allows duplicates within a night. The
    earliest row per ID is kept; rows with a null ID are written to a separate table.
    """
    warehouse = Dataset(spark, data_dir).new_warehouse(FACT_TRANSACTIONS)
    return maintenance.deduplicate_transactions(warehouse)


DEDUPLICATE_FACTS_SQL = f"""
with {terms.FACT_CTE}
select *, count(*) over id as copies,
    count(distinct struct_pack({terms.TRANSACTION_PROJECTION})) over id as versions
from fact where trans_id is not null
window id as (partition by trans_id)
qualify row_number() over (partition by trans_id order by {terms.TRANSACTION_PROJECTION}) = 1
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered and loadable row counts for each night.

    Each row is counted in exactly one category: malformed, null ID, already loaded, resent or new.
    The distinct ID count and total amount of the new rows serve as control totals.
    """
    dataset = Dataset(spark, data_dir)
    return feeds.reconciliation(dataset.read(DROP_TRANSACTIONS), dataset.fact())


LOAD_RECONCILIATION_SQL = f"""
with {terms.TYPED_CTE},
classed as (
    select *, case
        when bad_columns <> '' then 'malformed'
        when trans_id is null then 'null id'
        when exists (from fact_transactions f where f.trans_id = c.trans_id) then 'known'
        when exists (from typed t where t.trans_id = c.trans_id and t.file_dt < c.file_dt)
            then 'resent'
        else 'new' end as fate
    from checked c
)
select file_dt, count(*) as total_rows,
    count(*) filter (fate = 'malformed') as malformed_rows,
    count(*) filter (fate = 'null id') as null_id_rows,
    count(*) filter (fate = 'known') as known_rows,
    count(*) filter (fate = 'resent') as resent_rows,
    count(*) filter (fate = 'new') as new_rows,
    count(distinct trans_id) filter (fate = 'new') as new_ids,
    coalesce(sum(amount) filter (fate = 'new'), 0)::decimal(18, 3) as new_amt
from classed group by file_dt
"""


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resent transactions that differ from every original row with the same ID.

    The load treats all resends as duplicates, so these corrections never reach the fact table.
    """
    dataset = Dataset(spark, data_dir)
    return feeds.conflicting_resends(
        materialize(dataset.typed_transactions()), dataset.fact()
    )


CONFLICTING_RESENDS_SQL = f"""
with {terms.TYPED_CTE}, {terms.FACT_CTE},
originals as (
    select {terms.TRANSACTION_PROJECTION}, 'fact' as original_in from fact
    union all
    select {terms.TRANSACTION_PROJECTION}, 'drop' from typed anti join fact using (trans_id)
    qualify file_dt = min(file_dt) over (partition by trans_id)
)
select t.*, any_value(original_in) as original_in
from typed t join originals o on o.trans_id = t.trans_id
group by all
having bool_and{terms.any_column_differs("t", "o", terms.TRANSACTION_PROJECTION.split(", "))}
"""
