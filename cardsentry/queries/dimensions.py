"""Dimension upserts and source reconciliation queries for the four dimension tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import dimensions as audits
from cardsentry.operators import terminals
from cardsentry.operators.dimensions import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    Dimension,
)
from cardsentry.operators.frames import union_all
from cardsentry.plans import loads, staging
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import RUN_TIME, Dataset
from cardsentry.schemas import BANK_CLIENTS, DIM_CLIENTS, DIM_TERMINALS, DROP_TERMINALS


def merge_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal dimension from scratch by upserting nightly snapshots in date order.

    ``create_dt`` is the date a terminal first appeared and ``update_dt`` the date it last changed.
    Terminals missing from later snapshots are retained.
    """
    data = Dataset(spark, data_dir)
    with data.new_warehouse().publishing() as update:
        staged = staging.stage_feed(update, DROP_TERMINALS, data.read(DROP_TERMINALS))
        loads.merge_terminals(update, staged, keep_each=False)
    return update.read(DIM_TERMINALS)


# Each row's attributes are encoded as a list, with non-null values prefixed so nulls sort first.
MERGE_TERMINALS_SQL = f"""
with recursive {terms.TERMINAL_LISTS_CTE},
nightly as (
    select terminal_id, file_dt,
        list(distinct [coalesce('=' || terminal_type, ''), coalesce('=' || terminal_city, ''),
                       coalesce('=' || terminal_address, '')]) as listings,
        row_number() over (partition by terminal_id order by file_dt) as step
    from lists where terminal_id is not null group by terminal_id, file_dt
),
merged(terminal_id, step, held, update_dt) as (
    select terminal_id, 0::bigint, listings, null::timestamp from nightly where step = 1
    union all
    select terminal_id, step, if(winner is null, held, [winner]),
        if(winner is null, update_dt, file_dt::timestamp)
    from (
        select n.*, m.held, m.update_dt,
            list_max([listing for listing in n.listings if m.held <> [listing]]) as winner
        from merged m join nightly n on n.terminal_id = m.terminal_id and n.step = m.step + 1
    )
),
overwritten as (
    select terminal_id, update_dt, [if(marked = '', null, marked[2:]) for marked in held[1]] as kept
    from merged where update_dt is not null
    qualify step = max(step) over (partition by terminal_id)
),
inserted as (
    from lists
    qualify terminal_id is null or file_dt = min(file_dt) over (partition by terminal_id)
)
select terminal_id,
    if(kept is null, terminal_type, kept[1]) as terminal_type,
    if(kept is null, terminal_city, kept[2]) as terminal_city,
    if(kept is null, terminal_address, kept[3]) as terminal_address,
    file_dt::timestamp as create_dt, update_dt
from inserted left join overwritten using (terminal_id)
"""


def merge_cards(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the bank's cards into the card dimension and return the full table.

    New cards are inserted and cards whose account changed are updated. The source does not
    timestamp these changes, so ``run_time`` is used as the update time.
    """
    return _merge_dimension(Dataset(spark, data_dir), CARDS, run_time)


def merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bank's accounts into the account dimension and return the full table.

    New accounts are inserted. A changed contract end date or owner is updated in place, which can
    trigger or clear contract alerts. Creation timestamps are preserved.
    """
    return _merge_dimension(Dataset(spark, data_dir), ACCOUNTS, RUN_TIME)


def merge_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bank's clients into the client dimension and return the full table.

    New clients are inserted. If any tracked attribute differs, all of them are updated from the
    latest differing source row. Creation timestamps are preserved.
    """
    return _merge_dimension(Dataset(spark, data_dir), CLIENTS, RUN_TIME)


def _merge_dimension(
    data: Dataset, dimension: Dimension, run_time: datetime
) -> DataFrame:
    with data.new_warehouse(dimension.table).publishing() as update:
        loads.merge_dimension(update, data, dimension, run_time)
    return update.read(dimension.table)


def _build_merge_cte(name: str, projection: str, update_columns: list[str]) -> str:
    key, tracked = terms.DIMENSION_COLUMNS[name]
    order_by = ", ".join(f"{column} desc nulls last" for column in update_columns)
    update_exprs = ", ".join(
        f"if(w.{key} is null, d.{c}, w.{c}) as {c}" for c in update_columns
    )
    return f"""
merged_{name} as (
    with source as (select {projection} from offered_{name}),
    grown as (
        from held_{name} union all by name from source anti join held_{name} using ({key})
    ),
    winners as (
        from source s
        where exists (from grown d where d.{key} = s.{key} and {terms.any_column_differs("d", "s", tracked)})
        qualify row_number() over (partition by {key} order by {order_by}) = 1
    )
    select d.* replace ({update_exprs}) from grown d left join winners w on w.{key} = d.{key}
)"""


_BANK_TIMESTAMPS_PROJECTION = f"* replace ({terms.round_to_second('create_dt')}, {terms.round_to_second('update_dt')})"
_RUN_TIMESTAMP_PROJECTION = f"* replace ({terms.round_to_second('create_dt')}), timestamp '{RUN_TIME}' as update_dt"
MERGED_DIMENSIONS_CTE = f"""{terms.SOURCE_TABLES_CTE}, {terms.HELD},
{_build_merge_cte("cards", _RUN_TIMESTAMP_PROJECTION, ["account_num", "create_dt", "update_dt"])},
{_build_merge_cte("accounts", _BANK_TIMESTAMPS_PROJECTION, ["update_dt", "valid_to", "client"])},
{_build_merge_cte("clients", _BANK_TIMESTAMPS_PROJECTION, ["update_dt", *terms.DIMENSION_COLUMNS["clients"][1]])}"""

MERGE_CARDS_SQL = f"with {MERGED_DIMENSIONS_CTE} from merged_cards"
MERGE_ACCOUNTS_SQL = f"with {MERGED_DIMENSIONS_CTE} from merged_accounts"
MERGE_CLIENTS_SQL = f"with {MERGED_DIMENSIONS_CTE} from merged_clients"


def dimension_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending change counts, one row per dimension, without writing anything.

    A truncated or re-encoded extract shows up as a spike in missing or changed keys.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        audits.change_summary(data.read(d.table), data.well_formed(d.feed), d)
        for d in DIMENSIONS
    )


DIMENSION_CHANGE_SUMMARY_SQL = f"with {terms.SOURCE_TABLES_CTE}, {terms.HELD}" + " union all ".join(
    f"""
    select '{name}' as dimension,
        count(offered) filter (held is null) as new_keys,
        count(*) filter (offered = held and differs) as changed_keys,
        count(*) filter (offered = held and not differs) as unchanged_keys,
        count(held) filter (offered is null) as missing_keys,
        (select count(*) from offered_{name} where {key} is null) as null_key_rows
    from (
        select s.{key} as offered, d.{key} as held,
            bool_or{terms.any_column_differs("s", "d", tracked)} as differs
        from offered_{name} s full join held_{name} d on s.{key} = d.{key} group by all
    )
    """ for name, (key, tracked) in terms.DIMENSION_COLUMNS.items()
)


def dimension_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the card, account and client keys that the next merges would insert or update.

    This is the key-level detail for ``dimension_change_summary``.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        audits.key_changes(data.read(d.table), data.well_formed(d.feed), d)
        for d in DIMENSIONS
    )


DIMENSION_KEY_CHANGES_SQL = f"with {terms.SOURCE_TABLES_CTE}, {terms.HELD}" + " union ".join(
    f"""
    select '{name}' as dimension, s.{key} as key_value,
        if(d.{key} is null, 'new', 'changed') as kind
    from offered_{name} s left join held_{name} d on s.{key} = d.{key}
    where s.{key} is not null and (d.{key} is null or {terms.any_column_differs("s", "d", tracked)})
    """ for name, (key, tracked) in terms.DIMENSION_COLUMNS.items()
)


def client_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client attribute that changed in the source, with its old and new values.

    The merge keeps no history (SCD Type 1), so this is the only record of overwritten values.
    """
    data = Dataset(spark, data_dir)
    return audits.field_changes(
        data.read(DIM_CLIENTS), data.well_formed(BANK_CLIENTS), CLIENTS
    )


CLIENT_FIELD_CHANGES_SQL = f"with {terms.SOURCE_CLIENTS_CTE}" + " union ".join(f"""
    select client_id, '{column}' as column_name,
        d.{column}::varchar as old_value, s.{column}::varchar as new_value
    from dim_clients d join offered_clients s using (client_id)
    where d.{column} is distinct from s.{column}
    """ for column in terms.DIMENSION_COLUMNS["clients"][1])


def incremental_extract_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that a timestamp-based incremental extract would miss.

    Returns one row per new or changed account or client whose timestamp is not after the
    dimension's high-water mark. A full extract is required as long as any exist.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        audits.incremental_misses(data.read(d.table), data.well_formed(d.feed), d)
        for d in (ACCOUNTS, CLIENTS)
    )


_TIMESTAMPED_SOURCES_CTE = f"{terms.SOURCE_ACCOUNTS_CTE}, {terms.SOURCE_CLIENTS_CTE}"
INCREMENTAL_EXTRACT_MISSES_SQL = f"with {_TIMESTAMPED_SOURCES_CTE}" + " union ".join(
    f"""
    select '{name}' as dimension, s.{key} as key_value,
        if(d.{key} is null, 'new', 'changed') as kind
    from offered_{name} s left join dim_{name} d on s.{key} = d.{key}
    where s.{key} is not null and (d.{key} is null or {terms.any_column_differs("s", "d", tracked)})
        and coalesce(s.update_dt, s.create_dt, '-infinity')
            <= (select max(coalesce(update_dt, create_dt)) from dim_{name})
    """ for name, (key, tracked) in terms.DIMENSION_COLUMNS.items() if name != "cards"
)


def vanished_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dimension keys that have been deleted from the source.

    Merges do not propagate deletes, so these cards, accounts and clients continue to raise alerts
    with stale attributes.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        audits.find_deleted_keys(data.read(d.table), data.read(d.feed), d)
        for d in DIMENSIONS
    )


VANISHED_DIMENSION_KEYS_SQL = f"with {terms.HELD}" + " union all ".join(
    f"""
    select '{name}' as dimension, {key} as key_value, count(*) as row_count,
        greatest(max(create_dt), max(update_dt)) as last_touched
    from held_{name} d
    where {key} is not null and not exists (from bank_{name} b where {source_key} = d.{key})
    group by {key}
    """
    for name, key, source_key in [
        ("cards", "card_num", "rtrim(b.card_num, ' ')"),
        ("accounts", "account_num", "b.account"),
        ("clients", "client_id", "b.client_id"),
    ]
)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in each dimension.

    Each extra row duplicates the key's alerts. ``versions`` is 1 when the tracked attributes are
    identical and greater than 1 when they conflict.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        audits.find_duplicate_keys(data.read(d.table), d) for d in DIMENSIONS
    )


DUPLICATE_DIMENSION_KEYS_SQL = f"with {terms.HELD}" + " union all ".join(f"""
    select '{name}' as dimension, {key} as key_value, count(*) as row_count,
        count(distinct struct_pack({", ".join(tracked)})) as versions
    from held_{name} where {key} is not null group by {key} having count(*) > 1
    """ for name, (key, tracked) in terms.DIMENSION_COLUMNS.items())


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the nightly snapshots, one row per terminal version.

    The dimension stores only a terminal's current location; this includes previous ones. Absence
    from a snapshot does not close a version.
    """
    return terminals.build_version_history(
        Dataset(spark, data_dir).well_formed(DROP_TERMINALS)
    )


TERMINAL_HISTORY_SQL = f"""
with {terms.TERMINAL_LISTS_CTE},
nightly as (
    select *, struct_pack(terminal_type, terminal_city, terminal_address) as listing
    from lists where terminal_id is not null
    qualify row_number() over (
        partition by terminal_id, file_dt order by {terms.TERMINAL_TIEBREAK_ORDER}) = 1
),
starts as (
    from nightly
    qualify listing is distinct from lag(listing) over (partition by terminal_id order by file_dt)
),
versions as (
    select terminal_id, (row_number() over nights)::int as version_no, terminal_type, terminal_city,
        terminal_address, file_dt as valid_from, lead(file_dt) over nights as valid_to
    from starts window nights as (partition by terminal_id order by file_dt)
)
select *, (
    select max(file_dt) from nightly n
    where n.terminal_id = v.terminal_id and n.file_dt < coalesce(v.valid_to, 'infinity')
) as last_listed
from versions v
"""
