"""End-to-end runs of the nightly job for each supported load and recovery scenario."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics.alerts import diff_reports
from cardsentry.plans import drills, gates, history, maintenance, status
from cardsentry.plans.nightly import NightlyJob, LoadStep
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.blacklist import LOADED_BLACKLIST_CTE
from cardsentry.queries.dataset import NEXT_NIGHT, RUN_TIME, Dataset, scheduled_run_time
from cardsentry.queries.dimensions import MERGED_DIMENSIONS_CTE
from cardsentry.queries.reports import FRAUD_REPORT_SQL
from cardsentry.schemas import FACT_TRANSACTIONS, HISTORY_TABLES, INBOX_FILES, REP_FRAUD
from cardsentry.sources import replay
from cardsentry.sources.drop_folder import DropFolder
from cardsentry.sources.drops import DropTables
from cardsentry.storage.warehouse import Warehouse


def _make_drop_source(data: Dataset, warehouse: Warehouse) -> DropTables:
    return DropTables(data, receipts=f"{warehouse.root}/receipts")


def nightly_run(
    spark: SparkSession, data_dir: str, batch_date: date = NEXT_NIGHT
) -> DataFrame:
    """Run the nightly job for one batch date and return the published fraud report.

    The job stages the drop feeds and bank tables, merges the four dimensions and appends to both
    fact tables before applying the rules, so the report reflects the batch's changes. Invalid rows
    are quarantined.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(*HISTORY_TABLES)
    NightlyJob(warehouse, _make_drop_source(data, warehouse), data).run_night(
        batch_date, scheduled_run_time(batch_date)
    )
    return warehouse.read(REP_FRAUD)


_NIGHTLY_LOAD_CTE = f"""{terms.TYPED_CTE}, {terms.BLACKLIST_DROPS_CTE}, {terms.FACT_CTE},
{MERGED_DIMENSIONS_CTE}, {terms.chains(prefix="merged")},
loaded as (
    from fact union all
    select {terms.TRANSACTION_PROJECTION} from typed
    where file_dt = date '{NEXT_NIGHT}' and trans_id not in (select trans_id from fact)
),
barred as (
    select passport_num, entry_dt from fact_blacklist union all
    select passport_num, entry_dt from listed
    where file_dt = date '{NEXT_NIGHT}' and entry_dt = file_dt
),
report as (
    select {terms.ALERT_PROJECTION}, date '{NEXT_NIGHT}' as report_dt
    from {terms.apply_rules("loaded join chains using (card_num)", f"date '{NEXT_NIGHT}'", "barred")}
)"""
NIGHTLY_RUN_SQL = f"with {_NIGHTLY_LOAD_CTE} from report"


def nightly_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job from files for the earliest batch that has a terminal workbook.

    The captured drop folder is first restored to a scratch directory. The batch's files from all
    offices are loaded together and archived after publishing. The report is empty if there is no
    such batch.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(*HISTORY_TABLES)
    job = NightlyJob(warehouse, replay.restore_folder(data.read(INBOX_FILES)), data)
    if pending_dates := job.unfinished_nights():
        job.run_night(pending_dates[0], scheduled_run_time(pending_dates[0]))
    return warehouse.read(REP_FRAUD)


def nightly_report_changes(
    spark: SparkSession, data_dir: str, batch_date: date = NEXT_NIGHT
) -> DataFrame:
    """Load one batch and return the diff between its report and the previous day's.

    Reports are cumulative, which makes new alerts hard to spot. Each returned row is an alert
    whose occurrence count changed.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(*HISTORY_TABLES)
    previous_df = maintenance.report(warehouse, batch_date - timedelta(days=1))
    NightlyJob(warehouse, _make_drop_source(data, warehouse), data).run_night(
        batch_date, scheduled_run_time(batch_date)
    )
    return diff_reports(
        previous_df, warehouse.snapshot().read_days(REP_FRAUD, [batch_date])
    )


NIGHTLY_REPORT_CHANGES_SQL = f"""
with reports as (({FRAUD_REPORT_SQL}) union all ({NIGHTLY_RUN_SQL}))
select * exclude report_dt,
    count(*) filter (report_dt < date '{NEXT_NIGHT}') as previous_rows,
    count(*) filter (report_dt = date '{NEXT_NIGHT}') as current_rows
from reports group by all having previous_rows <> current_rows
"""


def nightly_catch_up(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all pending batches and return the report for each.

    The bank tables are merged once and fact table scans are shared across batches. Each report
    includes only data delivered up to its batch date and is published separately.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(*HISTORY_TABLES)
    NightlyJob(warehouse, _make_drop_source(data, warehouse), data).catch_up(run_time)
    return warehouse.read(REP_FRAUD)


NIGHTLY_CATCH_UP_SQL = f"""
with {terms.APPENDED_CTE}, {terms.NIGHTS_CTE}, {terms.FACT_CTE}, {LOADED_BLACKLIST_CTE},
{MERGED_DIMENSIONS_CTE}, {terms.chains(prefix="merged")},
loaded as (from appended union all by name from fact),
covered as (
    from loaded join chains using (card_num) join nights on load_dt is null or load_dt <= file_dt
)
select {terms.ALERT_PROJECTION}, file_dt as report_dt
from {terms.apply_rules("covered", "file_dt", "loaded_blacklist")}
"""


def nightly_restart(
    spark: SparkSession, data_dir: str, batch_date: date = NEXT_NIGHT
) -> DataFrame:
    """Inject two failures into a batch load and return the row counts visible at each stage.

    The first failure occurs just before publishing and the second just after. One row per table
    shows that the first exposes no partial writes and that rerunning after the second adds no rows.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(*HISTORY_TABLES)
    job = NightlyJob(warehouse, _make_drop_source(data, warehouse), data)
    run_time = scheduled_run_time(batch_date)
    snapshots = {"rows_before": warehouse.snapshot()}
    drills.run_night_until(job, batch_date, run_time, LoadStep.WRITTEN)
    snapshots["rows_after_first_stop"] = warehouse.snapshot()
    drills.run_night_until(job, batch_date, run_time, LoadStep.PUBLISHED)
    snapshots["rows_after_second_stop"] = warehouse.snapshot()
    job.run_night(batch_date, run_time)
    snapshots["rows_final"] = warehouse.snapshot()
    return status.row_counts(snapshots)


_BEFORE_AFTER_COUNTS = " union all ".join(
    f"select '{table}', (select count(*) from {before}), (select count(*) from {after})"
    for table, before, after in [
        ("dim_terminals", "no_rows", "terminals"),
        ("dim_cards", "dim_cards", "merged_cards"),
        ("dim_accounts", "dim_accounts", "merged_accounts"),
        ("dim_clients", "dim_clients", "merged_clients"),
        ("fact_transactions", "fact", "loaded"),
        ("fact_blacklist", "fact_blacklist", "barred"),
        ("rep_fraud", "no_rows", "report"),
    ]
)
NIGHT_COUNTS_CTE = f"""{_NIGHTLY_LOAD_CTE}, {terms.TERMINAL_LISTS_CTE},
terminals as (from lists where file_dt = date '{NEXT_NIGHT}'),
no_rows as (select 1 where false),
counts(table_name, rows_before, rows_after) as ({_BEFORE_AFTER_COUNTS})"""
NIGHTLY_RESTART_SQL = f"""
with {NIGHT_COUNTS_CTE}
select table_name, rows_before, rows_before as rows_after_first_stop,
    rows_after as rows_after_second_stop, rows_after as rows_final
from counts
"""


def first_load(
    spark: SparkSession, data_dir: str, batch_date: date = NEXT_NIGHT
) -> DataFrame:
    """Initialize an empty warehouse, load the first batch and return row counts per table.

    An empty fact table accepts rows with a null ID, which then block later batches; see
    ``unblock_first_load``.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse()
    warehouse.set_up()
    NightlyJob(warehouse, _make_drop_source(data, warehouse), data).run_night(
        batch_date, scheduled_run_time(batch_date)
    )
    return status.row_counts({"row_count": warehouse.snapshot()})


_EMPTY_HISTORY_CTE = ", ".join(
    f"{t.name} as (from main.{t.name} where false)" for t in HISTORY_TABLES
)
FIRST_LOAD_SQL = f"""
with {_EMPTY_HISTORY_CTE}, {NIGHT_COUNTS_CTE}
select table_name, rows_after as row_count from counts
"""


def strict_night_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog in strict mode and return the outcome of each batch.

    Use this when partial loads are unacceptable. A batch with any malformed drop feed row is
    rejected and stays pending, without blocking later batches.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(FACT_TRANSACTIONS)
    NightlyJob(warehouse, _make_drop_source(data, warehouse), strict=True).catch_up(
        RUN_TIME
    )
    outcomes_df = status.night_outcomes(warehouse.snapshot())
    return outcomes_df.drop("unreadable", "refused", "held", "blocked", "late_files")


STRICT_NIGHT_GATE_SQL = f"""
with {terms.TYPED_CTE}, {terms.NIGHTS_CTE},
verdicts as (
    select file_dt,
        (select count(*) from checked c where c.file_dt = n.file_dt and bad_columns <> '')
            as bad_transactions,
        (select count(*) from drop_terminals t
         where t.file_dt = n.file_dt and not ({terms.TERMINAL_WIDTH_CHECK})) as bad_terminals,
        (select count(*) from drop_blacklist b
         where b.file_dt = n.file_dt and not ({terms.within_widths(passport_num=11)})) as bad_blacklist
    from nights n
),
gated as (
    select *, bad_transactions + bad_terminals + bad_blacklist = 0 as published from verdicts
),
appended as (
    select file_dt from typed join gated using (file_dt)
    where published and trans_id is not null
        and trans_id not in (select trans_id from fact_transactions)
    qualify file_dt = min(file_dt) over (partition by trans_id)
)
select *, (select count(*) from appended a where a.file_dt = g.file_dt) as appended_rows
from gated g
"""


def incomplete_night_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put incomplete batches on hold, then load them with the blocking offices excluded.

    A report that is missing offices can be mistaken for low activity, so the first run stops before
    the earliest batch with a missing file or unreadable workbook. The second run excludes those
    offices and leaves their files pending. Each row gives a batch's delivery issues, whether it
    was held, and what was loaded.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse(*HISTORY_TABLES)
    drops = replay.restore_folder(data.read(INBOX_FILES))
    job = NightlyJob(warehouse, drops, data, hold_incomplete=True)
    job.catch_up(RUN_TIME)
    hold_snapshot = warehouse.snapshot()
    filtered_drops = DropFolder(
        spark, drops.folder, excused=gates.find_blocking_offices(hold_snapshot)
    )
    replace(job, drops=filtered_drops).catch_up(RUN_TIME)
    return status.hold_outcomes(hold_snapshot, warehouse.snapshot())


def import_warehouse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy tables into a new warehouse and return its control totals.

    Fact tables are partitioned by day. Row counts and amounts per table and day are computed from
    the imported data for reconciliation with the legacy system.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.new_warehouse()
    history.import_history(warehouse, data)
    return history.control_totals(warehouse.snapshot())


IMPORT_WAREHOUSE_HISTORY_SQL = """
with stored(table_name, day, amt) as (
    select 'fact_transactions', trans_date::date, amt from fact_transactions
    union all select 'fact_blacklist', entry_dt, null from fact_blacklist
    union all select 'dim_cards', null, null from dim_cards
    union all select 'dim_accounts', null, null from dim_accounts
    union all select 'dim_clients', null, null from dim_clients
)
select table_name, day, count(*) as row_count, sum(amt)::decimal(18, 3) as total_amt
from stored group by all
"""
