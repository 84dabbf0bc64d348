"""Streaming jobs run against replayed drops. Results are independent of ``batches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cardsentry.functions.file_names import is_drop_file
from cardsentry.plans import drills
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import RUN_TIME, Dataset
from cardsentry.schemas import (
    DROP_BLACKLIST,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    FACT_TRANSACTIONS,
    HISTORY_TABLES,
    INBOX_FILES,
    REP_FRAUD,
    Table,
)
from cardsentry.sources import replay
from cardsentry.storage.warehouse import Warehouse
from cardsentry.streaming import alerts, bursts, nightly, terminals, transactions
from cardsentry.streaming.job import StreamJob


def _drain_and_read(job: StreamJob, table: Table) -> DataFrame:
    job.drain()
    return job.warehouse.read(table)


def _read_streamed_facts(warehouse: Warehouse) -> DataFrame:
    snapshot = warehouse.snapshot()
    return snapshot.read_days(FACT_TRANSACTIONS, snapshot.days(FACT_TRANSACTIONS))


def stream_nightly_reports(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Run the nightly job as a stream over the drop folder, and return every night's report.

    The job does not wait for all offices to deliver. A late file is loaded under its own file
    date, and the reports from that date onward are rebuilt.
    """
    dataset = Dataset(spark, data_dir)
    files_df = dataset.read(INBOX_FILES)
    job = nightly.create_nightly_stream_job(
        dataset.new_warehouse(*HISTORY_TABLES),
        replay.restore_folder(files_df),
        bank=dataset,
        run_time=lambda: RUN_TIME,
        files_per_batch=replay.get_files_per_batch(files_df.count(), batches),
    )
    return _drain_and_read(job, REP_FRAUD)


def stream_drop_folder(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest transaction files as they arrive in a folder, and return the appended rows.

    Each ID is stored under its earliest file date, even if that file arrives last. Files are
    archived once their rows are published.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(FACT_TRANSACTIONS)
    files_df = dataset.read(INBOX_FILES)
    file_count = files_df.filter(is_drop_file(col("path"), DROP_TRANSACTIONS)).count()
    folder = replay.restore_folder(files_df)
    transactions.from_folder(
        warehouse, folder, replay.get_files_per_batch(file_count, batches)
    ).drain()
    return _read_streamed_facts(warehouse)


def stream_append_restart(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Test recovery by failing the transaction stream halfway through and restarting it.

    The failure occurs after a micro-batch is written but before Spark commits it to the
    checkpoint, so the batch is replayed. The totals per load date show the write is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(FACT_TRANSACTIONS)
    job = transactions.from_rows(warehouse, dataset.stream(DROP_TRANSACTIONS, batches))
    drills.drain_until(job, stop_after=(batches - 1) // 2)
    job.drain()
    return (
        _read_streamed_facts(warehouse)
        .groupBy("load_dt")
        .agg(
            count("*").alias("row_count"),
            count_distinct("trans_id").alias("ids"),
            F.sum("amt").alias("total_amt"),
        )
    )


STREAM_APPEND_RESTART_SQL = f"""
with {terms.APPENDED_CTE}
select load_dt, count(*) as row_count, count(distinct trans_id) as ids,
    sum(amt)::decimal(18, 3) as total_amt
from appended group by load_dt
"""


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Apply both fraud rules to transactions on arrival, hours ahead of the nightly report.

    Each transaction is evaluated as of its file date against the current dimensions. Alerts are
    deduplicated.
    """
    dataset = Dataset(spark, data_dir)
    stream = dataset.stream(DROP_TRANSACTIONS, batches)
    job = alerts.live_alerts(dataset.new_warehouse(), stream, dataset.holders())
    return _drain_and_read(job, alerts.LIVE_ALERTS)


STREAM_FRAUD_ALERTS_SQL = f"""
with {terms.TYPED_CTE}, {terms.chains()}
select distinct trans_id, {terms.ALERT_PROJECTION}, file_dt as report_dt
from {terms.apply_rules("typed join chains using (card_num)", "file_dt")}
"""


def stream_blacklist_recheck(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Open a case for each client with a newly blacklisted passport, as entries arrive.

    Each case includes the count, total amount and latest time of the client's past transactions.
    """
    dataset = Dataset(spark, data_dir)
    stream = dataset.stream(DROP_BLACKLIST, batches)
    job = alerts.blacklist_cases(
        dataset.new_warehouse(), stream, dataset.holders(), dataset.fact()
    )
    return _drain_and_read(job, alerts.BLACKLIST_CASES)


STREAM_BLACKLIST_RECHECK_SQL = f"""
with {terms.BLACKLIST_DROPS_CTE}, {terms.FACT_CTE}, {terms.chains()},
cases as (
    select passport_num, client_id, min(entry_dt) as barred_from
    from listed anti join fact_blacklist using (passport_num) join dim_clients using (passport_num)
    where entry_dt = file_dt and client_id is not null group by all
),
cards as (select distinct passport as passport_num, client_id, card_num from chains)
select passport_num, client_id, barred_from, count(f.card_num) as transactions,
    sum(amt)::decimal(18, 3) as total_amt, max(trans_date) as last_trans_date
from cases left join cards c using (passport_num, client_id)
left join fact f on f.card_num = c.card_num
group by all
"""


def stream_terminal_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert one row per terminal from terminal lists that may arrive out of order.

    The record with the latest file date is kept, regardless of arrival order.
    """
    dataset = Dataset(spark, data_dir)
    stream = dataset.stream(DROP_TERMINALS, batches)
    job = terminals.current_terminals(dataset.new_warehouse(), stream)
    return _drain_and_read(job, terminals.CURRENT_TERMINALS)


STREAM_TERMINAL_UPSERT_SQL = f"""
with {terms.TERMINAL_LISTS_CTE}
select * exclude file_dt, min(file_dt) over (partition by terminal_id) as first_listed,
    file_dt as last_listed
from lists where terminal_id is not null
qualify row_number() over (
    partition by terminal_id order by file_dt desc, {terms.TERMINAL_TIEBREAK_ORDER}) = 1
"""


def stream_terminal_hourly(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Maintain transaction counts, rejection counts and total amounts per terminal and clock hour.

    Helps detect terminal failures or abuse. Resent rows are deduplicated, and rows more than three
    days older than their file date are excluded from the totals.
    """
    dataset = Dataset(spark, data_dir)
    stream = dataset.stream(DROP_TRANSACTIONS, batches)
    job = terminals.hourly_totals(dataset.new_warehouse(), stream)
    return _drain_and_read(job, terminals.HOURLY_TOTALS)


STREAM_TERMINAL_HOURLY_SQL = f"""
with {terms.TYPED_CTE},
counted as (
    select distinct {terms.TRANSACTION_PROJECTION} from typed
    where trans_id is not null and terminal is not null and trans_date::date >= file_dt - 3
)
select terminal, date_trunc('hour', trans_date) as hour_start, count(*) as transactions,
    count(*) filter (oper_result = 'REJECT') as rejected, sum(amt)::decimal(18, 3) as total_amt
from counted group by all
"""


def stream_card_bursts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Track bursts of five or more transactions on a card with gaps of at most two minutes.

    This velocity suggests automated use or a stolen card. A late row can extend a burst or merge
    two bursts.
    """
    dataset = Dataset(spark, data_dir)
    stream = dataset.stream(DROP_TRANSACTIONS, batches)
    return _drain_and_read(
        bursts.card_bursts(dataset.new_warehouse(), stream), bursts.CARD_BURSTS
    )


STREAM_CARD_BURSTS_SQL = f"""
with {terms.TYPED_CTE},
events as (
    select distinct trans_id, card_num, trans_date from typed
    where trans_id is not null and card_num is not null and trans_date is not null
),
starts as (
    select card_num, trans_date as burst_start from events
    qualify coalesce(trans_date > interval 120 second
        + lag(trans_date) over (partition by card_num order by trans_date), true)
)
select e.card_num, burst_start, max(trans_date) as burst_end, count(*) as events
from events e asof join starts s on e.card_num = s.card_num and trans_date >= burst_start
group by all having count(*) >= 5
"""
