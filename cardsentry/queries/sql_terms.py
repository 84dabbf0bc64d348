"""Shared DuckDB CTEs and SQL fragments used by the queries' SQL definitions."""

from __future__ import annotations

from cardsentry.queries.dataset import LOADED_THROUGH

REPORT_DT = f"date '{LOADED_THROUGH}'"
ALERT_PROJECTION = "trans_date as event_dt, passport, fio, phone, event_type"
TRANSACTION_PROJECTION = (
    "trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal"
)


def within_widths(**widths: int) -> str:
    """Build a predicate checking that each column is null or within its maximum width."""
    return " and ".join(
        f"coalesce(length(rtrim({name}, ' ')), 0) <= {width}"
        for name, width in widths.items()
    )


# checked: all raw rows with their bad_columns; typed: valid rows cast to their target types.
TYPED_CTE = f"""
parsed as (
    select *,
        case when regexp_full_match(trans_date, ' *[0-9]{{4}}(-[0-9]{{2}}){{2}} '
                                                || '([01]?[0-9]|2[0-3])(:[0-5][0-9]){{2}} *')
                and trim(trans_date, ' ') not like '0000%'
            then try_strptime(trim(trans_date, ' '), '%Y-%m-%d %H:%M:%S') end as moment,
        case when regexp_full_match(amt, ' *[+-]?[0-9]+([.,][0-9]+)? *')
            then round(try_cast(replace(trim(amt, ' '), ',', '.') as decimal(38, 12)), 3)
        end as amount
    from drop_transactions
),
checked as (
    select *, concat_ws(',',
        if({within_widths(trans_id=50)}, null, 'trans_id'),
        if({within_widths(trans_date=25)} and (trans_date is null or moment is not null),
            null, 'trans_date'),
        if({within_widths(amt=10)} and (amt is null or abs(amount) < 100000), null, 'amt'),
        if({within_widths(card_num=20)}, null, 'card_num'),
        if({within_widths(oper_type=25)}, null, 'oper_type'),
        if({within_widths(oper_result=50)}, null, 'oper_result'),
        if({within_widths(terminal=25)}, null, 'terminal')) as bad_columns
    from parsed
),
typed as (
    select trans_id, moment as trans_date, try_cast(amount as decimal(8, 3)) as amt,
        rtrim(card_num, ' ') as card_num, oper_type, oper_result, terminal, file_dt
    from checked where bad_columns = ''
)"""

# Rows appended to the fact table when all nights are loaded in date order.
APPENDED_CTE = f"""{TYPED_CTE},
appended as (
    select {TRANSACTION_PROJECTION}, file_dt as load_dt from typed
    where trans_id is not null and trans_id not in (select trans_id from fact_transactions)
    qualify file_dt = min(file_dt) over (partition by trans_id)
)"""

NIGHTS_CTE = """
nights as (
    select file_dt from drop_transactions union select file_dt from drop_terminals
    union select file_dt from drop_blacklist
)"""

TERMINAL_WIDTH_CHECK = within_widths(
    terminal_id=25, terminal_type=15, terminal_city=25, terminal_address=50
)
TERMINAL_LISTS_CTE = (
    f"lists as (select * from drop_terminals where {TERMINAL_WIDTH_CHECK})"
)
TERMINAL_TIEBREAK_ORDER = "terminal_type desc nulls last, terminal_city desc nulls last, terminal_address desc nulls last"

CITIES_CTE = f"""{TERMINAL_LISTS_CTE},
cities as (
    select terminal_id as terminal, lower(terminal_city) as city from lists
    qualify row_number() over (
        partition by terminal_id order by file_dt desc, terminal_city desc nulls last) = 1
)"""

BLACKLIST_DROPS_CTE = (
    f"listed as (select * from drop_blacklist where {within_widths(passport_num=11)})"
)

# Valid source rows from the bank and the dimension tables, aligned to the same column names.
SOURCE_CARDS_CTE = f"""offered_cards as (
    select rtrim(card_num, ' ') as card_num, account as account_num, create_dt
    from bank_cards where {within_widths(card_num=20, account=30)})"""
SOURCE_ACCOUNTS_CTE = f"""offered_accounts as (
    select account as account_num, * exclude account
    from bank_accounts where {within_widths(account=50, client=25)})"""
SOURCE_CLIENTS_CTE = f"""offered_clients as (
    select * from bank_clients
    where {within_widths(client_id=50, last_name=50, first_name=50, patronymic=50)}
        and {within_widths(passport_num=11, phone=20)})"""
SOURCE_TABLES_CTE = f"{SOURCE_CARDS_CTE}, {SOURCE_ACCOUNTS_CTE}, {SOURCE_CLIENTS_CTE}"
HELD = """
held_cards as (select * replace (rtrim(card_num, ' ') as card_num) from dim_cards),
held_accounts as (from dim_accounts),
held_clients as (from dim_clients)"""

# Each dimension's key and tracked columns.
DIMENSION_COLUMNS = {
    "cards": ("card_num", ["account_num"]),
    "accounts": ("account_num", ["valid_to", "client"]),
    "clients": (
        "client_id",
        [
            "last_name",
            "first_name",
            "patronymic",
            "date_of_birth",
            "passport_num",
            "passport_valid_to",
            "phone",
        ],
    ),
}

FACT_CTE = "fact as (select * replace (rtrim(card_num, ' ') as card_num) from fact_transactions)"


def any_column_differs(left: str, right: str, columns: list[str]) -> str:
    """Build a null-safe predicate checking whether two rows differ in any of the columns."""
    return (
        "("
        + " or ".join(f"{left}.{c} is distinct from {right}.{c}" for c in columns)
        + ")"
    )


def round_to_second(column: str) -> str:
    """Build an expression that rounds a timestamp column to the nearest second, half up."""
    return f"date_trunc('second', {column} + interval 500 millisecond) as {column}"


def chains(name: str = "chains", prefix: str = "dim") -> str:
    """Build a cardholder CTE that joins ``<prefix>_cards``, ``_accounts`` and ``_clients``."""
    return f"""
{name} as (
    select rtrim(c.card_num, ' ') as card_num, c.account_num, a.valid_to, k.client_id,
        k.passport_num as passport, k.passport_valid_to,
        k.last_name || ' ' || k.first_name || ' ' || k.patronymic as fio, k.phone
    from {prefix}_cards c
    left join {prefix}_accounts a using (account_num)
    left join {prefix}_clients k on a.client = k.client_id
)"""


def is_blacklisted(
    as_of: str, blacklist: str = "fact_blacklist", passport: str = "passport"
) -> str:
    """Build a predicate checking whether the passport is blacklisted as of the given date."""
    return f"exists (from {blacklist} b where b.passport_num = {passport} and b.entry_dt <= {as_of})"


def apply_rules(
    relation: str, as_of: str = REPORT_DT, blacklist: str = "fact_blacklist"
) -> str:
    """Build a subquery with one row per transaction and fraud rule matched as of the given date.

    ``relation`` must contain transactions joined to their cardholders.
    """
    return f"""(
    select *, '2' as event_type from {relation} where trans_date > valid_to
    union all
    select *, '1' from {relation} where passport_valid_to < {as_of} or {is_blacklisted(as_of, blacklist)}
)"""


# Alerts as of the warehouse's latest load date; row_no distinguishes duplicate fact rows.
ALERTS_CTE = f"""{FACT_CTE}, {chains()},
numbered as materialized (select *, row_number() over () as row_no from fact),
alerts as {apply_rules("numbered join chains using (card_num)")}"""
