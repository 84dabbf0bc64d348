"""Audits of the dimensions (``target``) against the bank's tables (``source``) and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from cardsentry.functions.text import card_key, remove_spaces
from cardsentry.operators import facts
from cardsentry.operators.dimensions import Dimension, compare, conform
from cardsentry.operators.frames import union_all
from cardsentry.operators.holders import HolderTables
from cardsentry.operators.joins import skew_join
from cardsentry.schemas import AUDIT_COLUMNS, TEXT

STATUSES = ("new", "changed", "unchanged", "missing")


def _select_with_dimension_name(
    df: DataFrame, dimension: Dimension, *columns: str
) -> DataFrame:
    name = lit(dimension.name).alias("dimension")
    key = col(dimension.key).alias("key_value")
    return df.select(name, key, *columns)


def change_summary(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a merge in one row: key counts by status and the number of source rows with a null key."""
    null_key_rows = (
        conform(source).filter(col(dimension.key).isNull()).select(dimension.key)
    )
    return union_all([compare(target, source, dimension), null_key_rows]).agg(
        lit(dimension.name).alias("dimension"),
        *(
            count_if(col("status") == status).alias(f"{status}_keys")
            for status in STATUSES
        ),
        count_if(col("status").isNull()).alias("null_key_rows"),
    )


def key_changes(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the keys that a merge would insert (``kind`` new) or update (``kind`` changed)."""
    diff = compare(target, source, dimension).withColumnRenamed("status", "kind")
    return _select_with_dimension_name(
        diff.filter(col("kind").isin("new", "changed")), dimension, "kind"
    )


def field_changes(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the distinct old/new value pairs of changed tracked columns, for keys in both tables."""
    key = dimension.key
    changed_keys = (
        compare(target, source, dimension)
        .filter(col("status") == "changed")
        .select(key)
    )

    def unpivot_tracked(df: DataFrame, value_column: str) -> DataFrame:
        text_columns = [
            col(column).cast(TEXT).alias(column) for column in dimension.tracked
        ]
        changed_rows = skew_join(conform(df), changed_keys, [key], "left_semi")
        return changed_rows.unpivot(
            key, text_columns, "column_name", value_column
        ).distinct()

    pairs = skew_join(
        unpivot_tracked(target, "old_value"),
        unpivot_tracked(source, "new_value"),
        [key, "column_name"],
    )
    return pairs.filter(~col("old_value").eqNullSafe(col("new_value")))


def incremental_misses(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return new and changed keys whose source rows are no later than the dimension's high watermark."""
    modified_at = coalesce("update_dt", "create_dt")
    watermark = target.agg(F.max(modified_at)).scalar()
    return key_changes(
        target, source.filter(coalesce(modified_at, watermark) <= watermark), dimension
    )


def find_deleted_keys(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return keys no longer in the source, with their row count and last modification time."""
    key = dimension.key
    key_stats = (
        union_all(
            [
                conform(target),
                conform(source).select(key, lit(True).alias("is_offered")),
            ]
        )
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            F.max(greatest(*AUDIT_COLUMNS)).alias("last_touched"),
            count("is_offered").alias("offers"),
        )
    )
    return _select_with_dimension_name(
        key_stats.filter(col("offers") == 0), dimension, "row_count", "last_touched"
    )


def find_duplicate_keys(target: DataFrame, dimension: Dimension) -> DataFrame:
    """Return duplicate keys. If ``versions`` is 1, the rows match on every tracked column."""
    key_stats = (
        conform(target)
        .filter(col(dimension.key).isNotNull())
        .groupBy(dimension.key, *dimension.tracked)
        .count()
        .groupBy(dimension.key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
    )
    return _select_with_dimension_name(
        key_stats.filter(col("row_count") > 1), dimension, "row_count", "versions"
    )


def find_orphaned_cards(fact: DataFrame, tables: HolderTables) -> DataFrame:
    """Return used cards that resolve to no client, with where their longest chain breaks and their totals."""
    clients = tables.clients.select(
        col("client_id").alias("client"), lit(True).alias("found")
    )
    accounts = (
        skew_join(tables.accounts, clients.distinct(), ["client"], "left")
        .groupBy("account_num")
        .agg((count("found") > 0).alias("has_client"))
    )
    cards = (
        skew_join(conform(tables.cards), accounts, ["account_num"], "left")
        .groupBy("card_num")
        .agg(F.max("has_client").alias("has_client"), lit(True).alias("is_known"))
    )
    broken_at = (
        when(col("is_known").isNull(), "card")
        .when(col("has_client").isNull(), "account")
        .when(~col("has_client"), "client")
    )
    totals = facts.card_totals(fact)
    return (
        totals.join(cards, "card_num", "left")
        .select("card_num", broken_at.alias("broken_at"), *totals.columns[1:])
        .filter(col("broken_at").isNotNull())
    )


def find_misformatted_cards(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Return used card numbers that miss the dimension only due to spacing, and so bypass every rule.

    ``known_as`` is the lowest card number in the dimension that matches once spaces are removed.
    """
    known_cards = cards.select(card_key()).distinct()
    normalized_num = remove_spaces("card_num").alias("number")
    card_lookup = known_cards.groupBy(normalized_num).agg(
        F.min("card_num").alias("known_as")
    )
    unknown_cards = facts.card_totals(fact).join(known_cards, "card_num", "left_anti")
    matched = skew_join(
        unknown_cards.select("*", normalized_num), card_lookup, ["number"]
    )
    return matched.select("card_num", "known_as", *unknown_cards.columns[1:])


def find_unlisted_terminals(fact: DataFrame, terminal_lists: DataFrame) -> DataFrame:
    """Return transaction totals for terminals missing from every list. A null terminal counts as unlisted."""
    listed_terminals = terminal_lists.select(
        col("terminal_id").alias("terminal")
    ).distinct()
    return (
        fact.groupBy("terminal")
        .agg(
            count("*").alias("transactions"),
            F.sum("amt").alias("total_amt"),
            F.min("trans_date").alias("first_trans_date"),
            F.max("trans_date").alias("last_trans_date"),
        )
        .join(listed_terminals, "terminal", "left_anti")
    )
