"""Joins that resolve a card to its account, client and passport status."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsentry.functions.text import card_key, full_name
from cardsentry.functions.times import date_literal
from cardsentry.operators.joins import skew_left_join, skew_join
from cardsentry.schemas import (
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_CLIENTS,
    FACT_BLACKLIST,
    Table,
)

PASSPORT_DATE_COLUMNS = ("passport_valid_to", "blacklisted_from")


class HolderTables(NamedTuple):
    """The tables used to resolve cardholders. Without a blacklist, no passport is blacklisted."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    blacklist: DataFrame | None = None

    @classmethod
    def read_with(
        cls, read_table: Callable[[Table], DataFrame], blacklist: bool = True
    ) -> HolderTables:
        """Load the tables with a reader function such as ``Snapshot.read``."""
        dimensions = map(read_table, (DIM_CARDS, DIM_ACCOUNTS, DIM_CLIENTS))
        return cls(*dimensions, read_table(FACT_BLACKLIST) if blacklist else None)


def earliest_blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Return the earliest entry date for each ``passport_num`` as ``blacklisted_from``."""
    return (
        blacklist.dropna(subset=["passport_num", "entry_dt"])
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("blacklisted_from"))
    )


def blacklist_as_of(blacklist: DataFrame, as_of_date: date) -> DataFrame:
    """Return the earliest entry for each passport blacklisted on or before ``as_of_date``."""
    return earliest_blacklist_entries(
        blacklist.filter(col("entry_dt") <= date_literal(as_of_date))
    )


def join_holder_chains(tables: HolderTables) -> DataFrame:
    """Left join cards to accounts and clients, returning one row per matching combination.

    Unmatched rows get nulls. Duplicate dimension keys fan out the result, just as they fan out
    alerts in the report. Duplicate blacklist entries do not.
    """
    accounts = tables.accounts.select("account_num", "valid_to", "client")
    client_ids = tables.clients.select(col("client_id").alias("client"))
    account_holders = skew_left_join(accounts, _clients(tables), ["client"], client_ids)
    cards = tables.cards.select(card_key(), "account_num")
    cardholders = skew_left_join(
        cards, account_holders, ["account_num"], accounts.select("account_num")
    )
    return cardholders.select(
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        "passport",
        "passport_valid_to",
        "fio",
        "phone",
        "blacklisted_from",
    )


def earliest_dates(tables: HolderTables, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest expiry and blacklist dates per card and client columns ``by``.

    Cards without an account are excluded. ``valid_to``, ``passport_valid_to`` and
    ``blacklisted_from`` are minimums over all matching accounts and clients, which is enough to
    tell whether any match triggers an alert. Each table is pre-aggregated to avoid join fan-out
    from duplicate keys.
    """

    def aggregate_min_dates(
        df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.min(name).alias(name) for name in columns))

    date_columns = ["valid_to", *PASSPORT_DATE_COLUMNS]
    clients = aggregate_min_dates(
        _clients(tables), ["client", *by], PASSPORT_DATE_COLUMNS
    )
    accounts = aggregate_min_dates(
        tables.accounts, ["account_num", "client"], ["valid_to"]
    )
    account_holders = skew_join(accounts, clients, ["client"], "left")
    account_holders = aggregate_min_dates(
        account_holders, ["account_num", *by], date_columns
    )
    cards = tables.cards.select(card_key(), "account_num").dropna().distinct()
    return aggregate_min_dates(
        skew_join(cards, account_holders, ["account_num"]),
        ["card_num", *by],
        date_columns,
    )


def _clients(tables: HolderTables) -> DataFrame:
    if tables.blacklist is None:
        clients = tables.clients.withColumn("blacklisted_from", lit(None).cast("date"))
    else:
        blacklist_entries = earliest_blacklist_entries(tables.blacklist)
        clients = skew_join(tables.clients, blacklist_entries, ["passport_num"], "left")
    return clients.select(
        col("client_id").alias("client"),
        "client_id",
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        *PASSPORT_DATE_COLUMNS,
    )
