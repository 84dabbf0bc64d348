"""Link analysis: clients linked by passport, phone or name, and cards linked by terminal."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    substr,
    trim,
    when,
)

from cardsentry.functions.text import card_key
from cardsentry.functions.times import date_literal
from cardsentry.operators import graphs
from cardsentry.operators.frames import union_all
from cardsentry.operators.holders import HolderTables, blacklist_as_of, earliest_dates
from cardsentry.operators.joins import SaltedRows, skew_join
from cardsentry.operators.lookup import Lookup
from cardsentry.operators.similarity import find_similar_pairs
from cardsentry.storage.scratch import materialize

# Placeholder that offices enter when a client gives no phone number.
PLACEHOLDER_PHONE = "+0 000 000 00 00"

# Node ids are prefixed by type, so that equal values of different types do not collide.
CLIENT, PASSPORT, PHONE = "c", "p", "t"

# Weight of a client-to-client edge. A path through a shared value is two edges of half this weight.
LINK_WEIGHT = 2

# Risk propagation: the weight of a card's base score, and how often scores are materialized.
BASE_SHARE = 0.15
ITERATIONS_PER_WRITE = 5


def _node(prefix: str, value: Column | str) -> Column:
    return concat(lit(prefix), value)


def _client_id(node: Column | str) -> Column:
    return substr(node, lit(2))


def build_link_edges(clients: DataFrame) -> DataFrame:
    """Build the edge list linking clients who share a passport or phone number.

    Two clients who share a value get a direct edge. A value shared by more becomes a hub node with
    an edge to each client, so that the edge count grows linearly rather than quadratically.
    """
    passport = col("passport_num")
    phone = col("phone")
    values = array(
        when(trim(passport) != "", _node(PASSPORT, passport)),
        when((trim(phone) != "") & (phone != PLACEHOLDER_PHONE), _node(PHONE, phone)),
    )
    links = clients.select(
        _node(CLIENT, "client_id").alias("a"), explode(values).alias("value")
    )
    # Unlike ``dropna``, these filters leave Spark none to infer, so the join sides share a shuffle.
    links = links.filter(col("a").isNotNull() & col("value").isNotNull()).distinct()
    shared_values = (
        links.groupBy("value")
        .agg(count("*").alias("holders"), F.max("a").alias("last_holder"))
        .filter(col("holders") > 1)
    )
    is_pair = col("holders") == 2
    return (
        skew_join(links, shared_values, ["value"])
        .select(
            "a",
            when(is_pair, col("last_holder")).otherwise(col("value")).alias("b"),
            when(is_pair, LINK_WEIGHT).otherwise(LINK_WEIGHT // 2).alias("weight"),
        )
        .filter(col("a") != col("b"))
        .distinct()
    )


def identity_groups(clients: DataFrame) -> DataFrame:
    """Assign each client to a connected component, identified by its minimum client id."""
    members = materialize(
        graphs.connected_components(build_link_edges(clients))
        .filter(col("node").startswith(CLIENT))
        .select(_client_id("node").alias("client_id"), "component")
    )
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"), count("*").alias("group_size")
    )
    client_ids = clients.select("client_id").dropna().distinct()
    linked_clients = skew_join(members, groups, ["component"])
    return client_ids.join(linked_clients, "client_id", "left").select(
        "client_id",
        coalesce("group_id", "client_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def distance_to_blacklisted(
    clients: DataFrame, blacklist: DataFrame, day: date
) -> DataFrame:
    """Return each client's hop count to the nearest client blacklisted on ``day``, if reachable."""
    blacklisted = skew_join(
        clients, blacklist_as_of(blacklist, day), ["passport_num"], "left_semi"
    )
    sources = blacklisted.select(_node(CLIENT, "client_id").alias("node")).dropna()
    return (
        graphs.nearest_sources(build_link_edges(clients), sources)
        .filter(col("node").startswith(CLIENT))
        .select(
            _client_id("node").alias("client_id"),
            (col("distance") / LINK_WEIGHT).cast("int").alias("distance"),
            _client_id("source").alias("nearest_barred"),
        )
    )


def fuzzy_name_matches(clients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pair clients with the same birth date whose last and first name are within ``max_edits``."""
    client_names = clients.select(
        col("date_of_birth").alias("block"),
        lower(concat("last_name", lit(" "), "first_name")).alias("text"),
        "client_id",
        "passport_num",
    ).dropna(subset=["block", "text", "client_id"])
    name_pairs = materialize(
        find_similar_pairs(client_names.select("block", "text"), max_edits)
    )

    def match_clients(*extra_keys: str) -> DataFrame:
        """Expand name pairs into client pairs that also match on the extra join keys."""
        candidates = client_names.select(
            "block", "text", "client_id", *extra_keys
        ).distinct()
        left, right = (
            candidates.toDF("block", f"text_{s}", f"id_{s}", *extra_keys) for s in "ab"
        )
        left_matches = skew_join(left, name_pairs, ["block", "text_a"])
        return skew_join(left_matches, right, ["block", "text_b", *extra_keys])

    pair = least("id_a", "id_b").alias("client_a"), greatest("id_a", "id_b").alias(
        "client_b"
    )
    return (
        union_all([match_clients(), match_clients("passport_num")])
        .filter(col("id_a") != col("id_b"))
        .groupBy(*pair)
        .agg(
            F.min("distance").alias("distance"),
            (count("passport_num") > 0).alias("same_passport"),
        )
    )


def terminal_risk(
    fact: DataFrame, tables: HolderTables, day: date, iterations: int = 10
) -> DataFrame:
    """Propagate risk from blacklisted holders' cards through the card-terminal graph.

    A terminal's score is the mean of its cards' scores. A card's score weights its blacklist flag
    by ``BASE_SHARE`` and the mean score of its terminals by the remainder. The edges are shuffled
    once and Spark reuses that shuffle, so each iteration only transfers scores.
    """
    blacklisted = earliest_dates(tables).filter(
        col("blacklisted_from") <= date_literal(day)
    )
    base_scores = Lookup(
        blacklisted.select("card_num", lit(1).alias("base")), ["card_num"]
    )
    pairs = fact.select(card_key(), "terminal").dropna()
    edges = materialize(base_scores.join(pairs, "left").fillna({"base": 0}).distinct())

    scored_edges = edges.withColumn("score", col("base"))
    initial = Lookup(_terminal_means(scored_edges), ["terminal"])
    score_cards = (
        _make_broadcast_step(edges)
        if initial.is_small
        else _make_salted_join_step(edges)
    )
    for iteration in range(1, iterations):
        risks = initial.rows if iteration == 1 else _terminal_means(scored_edges)
        scored_edges = score_cards(
            risks if iteration % ITERATIONS_PER_WRITE else materialize(risks)
        )
    return scored_edges.groupBy("terminal").agg(
        count("*").alias("cards"),
        F.sum("base").alias("barred_cards"),
        avg("score").alias("risk"),
    )


def _terminal_means(scored_edges: DataFrame) -> DataFrame:
    return scored_edges.groupBy("terminal").agg(avg("score").alias("risk"))


def _card_score(mean_risk: Column) -> Column:
    return BASE_SHARE * col("base") + (1 - BASE_SHARE) * mean_risk


def _make_broadcast_step(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build the propagation step for a terminal table small enough to broadcast.

    A card has at most one edge per terminal, so no card can be a hot key.
    """
    by_card = edges.repartition("card_num").sortWithinPartitions("card_num")
    score = _card_score(avg("risk").over(Window.partitionBy("card_num")))
    return lambda risks: by_card.join(broadcast(risks), "terminal").withColumn(
        "score", score
    )


def _make_salted_join_step(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build the propagation step for any number of terminals, salting hot cards and terminals."""
    by_card = SaltedRows(edges, ["card_num"])
    by_terminal = SaltedRows(edges, ["terminal"])

    def score_cards(risks: DataFrame) -> DataFrame:
        cards = (
            by_terminal.join(risks)
            .groupBy("card_num")
            .agg(avg("risk").alias("mean_risk"))
        )
        return by_card.join(cards).withColumn("score", _card_score(col("mean_risk")))

    return score_cards
