"""SCD Type 1 upserts for the card, account and client dimensions. Rows are never deleted.

Neither source nor target enforces constraints, so keys may be null or duplicated. Rows that share
a key are never joined to each other: per-key aggregates determine the outcome for each row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from cardsentry import schemas
from cardsentry.functions.text import card_key
from cardsentry.functions.times import time_literal, whole_seconds
from cardsentry.operators.frames import union_all
from cardsentry.operators.joins import sample_hot_keys
from cardsentry.schemas import AUDIT_COLUMNS, Feed, Table
from cardsentry.storage.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension sourced from a table in the operational database."""

    name: str
    table: Table
    feed: Feed
    key: str

    @property
    def tracked(self) -> list[str]:
        """The columns used for change detection: all except the key and audit timestamps."""
        return [
            name
            for name in self.table.columns
            if name != self.key and name not in AUDIT_COLUMNS
        ]

    @property
    def overwritten(self) -> list[str]:
        """The columns an update overwrites, in the order used to rank conflicting source rows.

        If the feed has ``update_dt``, the latest row wins and the creation time is preserved.
        Otherwise the row with the greatest values wins and supplies both audit timestamps.
        """
        if "update_dt" in self.feed.columns:
            return ["update_dt", *self.tracked]
        return [*self.tracked, *AUDIT_COLUMNS]


CARDS = Dimension("cards", schemas.DIM_CARDS, schemas.BANK_CARDS, "card_num")
ACCOUNTS = Dimension(
    "accounts", schemas.DIM_ACCOUNTS, schemas.BANK_ACCOUNTS, "account_num"
)
CLIENTS = Dimension("clients", schemas.DIM_CLIENTS, schemas.BANK_CLIENTS, "client_id")
DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)


def conform(df: DataFrame) -> DataFrame:
    """Apply warehouse column names to source or dimension rows and trim card number padding."""
    df = df.withColumnRenamed("account", "account_num")
    return df.withColumn("card_num", card_key()) if "card_num" in df.columns else df


def prepare_for_merge(df: DataFrame, run_time: datetime) -> DataFrame:
    """Conform source rows, add ``update_dt`` if absent and convert timestamps to whole seconds."""
    if "update_dt" not in df.columns:
        df = df.withColumn("update_dt", time_literal(run_time))
    return conform(df).withColumns(
        {name: whole_seconds(col(name)) for name in AUDIT_COLUMNS}
    )


def _union_target_and_source(target: DataFrame, source: DataFrame) -> DataFrame:
    return union_all(
        conform(df).withColumn("is_held", lit(is_target))
        for df, is_target in ((target, True), (source, False))
    )


def compare(target: DataFrame, source: DataFrame, dimension: Dimension) -> DataFrame:
    """Compare the ``target`` dimension with its ``source``, returning one row per non-null key.

    The ``status`` column is new, changed, unchanged or missing.
    """
    is_target = col("is_held")
    version = struct(*dimension.tracked)
    status = (
        when(F.min(~is_target), "new")
        .when(F.min(is_target), "missing")
        .when(F.min(version) != F.max(version), "changed")
        .otherwise("unchanged")
    )
    keyed = _union_target_and_source(target, source).dropna(subset=dimension.key)
    return keyed.groupBy(dimension.key).agg(status.alias("status"))


def merge(target: DataFrame, source: DataFrame, dimension: Dimension) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the full dimension.

    Duplicate rows are preserved, and source rows with a null key are always inserted. The merge
    takes a single shuffle by key. Rows with hot keys skip that shuffle and get their per-key
    aggregates through a broadcast join.
    """
    combined = _union_target_and_source(target, source)
    key = dimension.key

    def add_window_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
        key_window = Window.partitionBy(key)
        return df.withColumns(
            {name: expr.over(key_window) for name, expr in aggregates.items()}
        )

    def add_broadcast_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
        aggregated = df.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return df.join(broadcast(materialize(aggregated)), key, "left")

    hot_keys = sample_hot_keys(combined, [key])
    is_hot = xxhash64(key).isin(hot_keys)
    merged = [_apply_upsert(combined.filter(~is_hot), dimension, add_window_aggregates)]
    if hot_keys:
        merged.append(
            _apply_upsert(combined.filter(is_hot), dimension, add_broadcast_aggregates)
        )
    return union_all(merged)


def _apply_upsert(
    df: DataFrame, dimension: Dimension, add_aggregates: Callable[..., DataFrame]
) -> DataFrame:
    """Apply the upsert, using ``add_aggregates`` to attach per-key aggregates to each row."""
    is_target = col("is_held")
    is_new = col("is_new")
    version = struct(*dimension.tracked)
    has_key = col(dimension.key).isNotNull()
    # Target rows take precedence in both bounds, so source versions count only for new keys.
    with_bounds = add_aggregates(
        df,
        is_new=F.min(~is_target),
        least=F.min(struct(~is_target, version.alias("version"))),
        most=F.max(struct(is_target, version.alias("version"))),
    )
    is_changed = (version != col("least.version")) | (version != col("most.version"))
    update_candidate = when(
        has_key & ~is_target & is_changed, struct(*dimension.overwritten)
    )
    winner = col("winner")
    updates = {
        name: when(winner.isNotNull(), winner[name]).otherwise(col(name))
        for name in dimension.overwritten
    }
    return (
        add_aggregates(with_bounds, winner=F.max(update_candidate))
        .filter(is_target | is_new | ~has_key)
        .withColumns(updates)
        .select(*dimension.table.columns)
    )
