"""Queries that load and analyse the passport blacklist."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import blacklist
from cardsentry.plans import loads, staging
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import LOADED_THROUGH, Dataset
from cardsentry.schemas import BANK_CLIENTS, DIM_CLIENTS, DROP_BLACKLIST, FACT_BLACKLIST
from cardsentry.storage.scratch import new_scratch_path


def append_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pending nights to the blacklist and return the full table.

    Nightly files repeat recent entries, so only those dated on the file date are appended.
    """
    data = Dataset(spark, data_dir)
    with data.new_warehouse(FACT_BLACKLIST).publishing() as update:
        nights = staging.stage_feed(update, DROP_BLACKLIST, data.read(DROP_BLACKLIST))
        loads.append_blacklist(update, nights)
    return update.read(FACT_BLACKLIST)


LOADED_BLACKLIST_CTE = f"""{terms.BLACKLIST_DROPS_CTE},
loaded_blacklist as (
    select passport_num, entry_dt from fact_blacklist
    union all
    select passport_num, entry_dt from listed where entry_dt = file_dt
)"""
APPEND_BLACKLIST_SQL = f"with {LOADED_BLACKLIST_CTE} from loaded_blacklist"

_HOLDER_COUNT_SUBQUERY = """(
    select count(distinct client_id) from dim_clients k where k.passport_num = e.passport_num
)"""


def blacklist_register(
    spark: SparkSession, data_dir: str, day: date = LOADED_THROUGH
) -> DataFrame:
    """Aggregate the blacklist entries to one row per passport.

    Includes the first entry date, whether it is blacklisted on ``day``, and its number of holders.
    """
    data = Dataset(spark, data_dir)
    return blacklist.register(data.read(FACT_BLACKLIST), data.read(DIM_CLIENTS), day)


BLACKLIST_REGISTER_SQL = f"""
select passport_num, min(entry_dt) as first_entry_dt, max(entry_dt) as last_entry_dt,
    count(*) as entries, coalesce(min(entry_dt) <= {terms.REPORT_DT}, false) as in_force,
    {_HOLDER_COUNT_SUBQUERY} as holders
from fact_blacklist e where passport_num is not null group by passport_num
"""


def lost_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blacklist entries that are never loaded because they arrived after their entry date.

    An entry that has ``holders`` and is not ``otherwise_listed`` indicates a missed alert.
    """
    data = Dataset(spark, data_dir)
    return blacklist.find_backdated_entries(
        data.well_formed(DROP_BLACKLIST),
        data.read(FACT_BLACKLIST),
        data.read(DIM_CLIENTS),
    )


LOST_BLACKLIST_ENTRIES_SQL = f"""
with {LOADED_BLACKLIST_CTE},
lost as (
    select passport_num, entry_dt, min(file_dt) as first_late_file
    from listed anti join loaded_blacklist using (passport_num, entry_dt)
    where passport_num is not null and file_dt > entry_dt group by all
)
select *,
    exists (
        from loaded_blacklist b where b.passport_num = e.passport_num and b.entry_dt <> e.entry_dt
    ) as otherwise_listed,
    {_HOLDER_COUNT_SUBQUERY} as holders
from lost e
"""


def blacklist_evasion(
    spark: SparkSession, data_dir: str, day: date = LOADED_THROUGH
) -> DataFrame:
    """List blacklisted clients whose passport in the bank's data is now null or not blacklisted.

    The next merge would silently stop their alerts, so they should be reviewed first.
    """
    data = Dataset(spark, data_dir)
    return blacklist.find_blacklist_evasions(
        data.read(DIM_CLIENTS),
        data.well_formed(BANK_CLIENTS),
        data.read(FACT_BLACKLIST),
        day,
    )


BLACKLIST_EVASION_SQL = f"""
with {terms.SOURCE_CLIENTS_CTE}
select client_id, d.passport_num as old_passport, s.passport_num as new_passport,
    (select min(entry_dt) from fact_blacklist where passport_num = d.passport_num) as barred_from,
    max(s.update_dt) as changed_at
from dim_clients d join offered_clients s using (client_id)
where {terms.is_blacklisted(terms.REPORT_DT, passport="d.passport_num")}
    and not {terms.is_blacklisted(terms.REPORT_DT, passport="s.passport_num")}
group by client_id, d.passport_num, s.passport_num
"""


def misspelt_blacklist_entries(
    spark: SparkSession, data_dir: str, day: date = LOADED_THROUGH
) -> DataFrame:
    """List the blacklist entries missing their space or leading zeros, with the normalised number.

    The rule requires an exact match, so an entry that has ``holders`` and is not
    ``otherwise_barred`` indicates a missed alert.
    """
    data = Dataset(spark, data_dir)
    return blacklist.find_misformatted_entries(
        data.read(FACT_BLACKLIST), data.read(DIM_CLIENTS), day
    )


MISSPELT_BLACKLIST_ENTRIES_SQL = f"""
with numbers as (
    select passport_num as listed_as, lpad(replace(passport_num, ' ', ''), 10, '0') as digits,
        min(entry_dt) as barred_from
    from fact_blacklist
    where entry_dt <= {terms.REPORT_DT}
        and regexp_full_match(replace(passport_num, ' ', ''), '[0-9]{{1,10}}')
    group by passport_num
),
spelt as (select digits[:4] || ' ' || digits[5:] as passport_num, * exclude digits from numbers)
select *, {terms.is_blacklisted(terms.REPORT_DT, passport="e.passport_num")} as otherwise_barred,
    {_HOLDER_COUNT_SUBQUERY} as holders
from spelt e where listed_as <> passport_num
"""


def blacklist_prescreen(
    spark: SparkSession,
    data_dir: str,
    day: date = LOADED_THROUGH,
    summary_dir: str = "",
) -> DataFrame:
    """Screen the bank's clients with a Bloom filter of the blacklist, small enough to distribute.

    Every blacklisted client is flagged, along with a few false positives; a check against the full
    list then sets ``confirmed``. The filter is written to ``summary_dir``, which must not exist
    yet, or to scratch storage by default.
    """
    data = Dataset(spark, data_dir)
    entries = data.read(FACT_BLACKLIST)
    bloom_filter = blacklist.write_bloom_filter(
        entries, day, summary_dir or new_scratch_path(spark, "summary")
    )
    return blacklist.prescreen(data.read(BANK_CLIENTS), bloom_filter, entries, day)
