"""Iterative graph algorithms implemented with joins and aggregations.

``edges`` has one row per undirected edge, with string or long node ids in ``a`` and ``b``. Each
iteration is materialized to shared storage, which truncates lineage and limits recomputation after
an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cardsentry.operators.frames import union_all
from cardsentry.operators.joins import skew_join
from cardsentry.session import run_parallel
from cardsentry.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, from ``node`` to ``target``."""
    directions = (("a", "b"), ("b", "a"))
    arcs = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("target"))
            for src, dst in directions
        )
    )
    return edges.select(inline(arcs), "*").drop("a", "b")


def connected_components(
    edges: DataFrame, union_find_threshold: int = 100_000
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the node with
    the lowest hash among itself and its neighbours. Each iteration shrinks the graph by a constant
    factor, so even a long chain converges in O(log n) iterations. Once fewer than
    ``union_find_threshold`` edges remain, union-find in one task is faster than iterating further.
    """
    mappings, edges = [], materialize(edges)
    while True:
        priorities = (
            _hash_priority(col(endpoint), seed=len(mappings))
            for endpoint in ("node", "target")
        )
        representative = F.min(least(*priorities))["node"].alias("component")
        mappings.append(
            materialize(_bidirectional_edges(edges).groupBy("node").agg(representative))
        )
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, mappings[-1].toDF(endpoint, f"moved_{endpoint}"), [endpoint]
            )
        endpoints = least("moved_a", "moved_b").alias("a"), greatest(
            "moved_a", "moved_b"
        ).alias("b")
        edges, edge_count = materialize_with_count(
            edges.select(*endpoints).filter("a != b").distinct()
        )
        if edge_count < max(union_find_threshold, 1):
            break

    components = _union_find_components(edges)
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Compute the components of the small contracted graph with union-find in a single task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: Hashable) -> Hashable:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    schema = edges.select(col("a").alias("node"), col("a").alias("component")).schema
    return edges.coalesce(1).mapInArrow(union_find, schema)


def _hash_priority(node: Column, seed: int) -> Column:
    return struct(xxhash64(lit(seed), node).alias("hash"), node.alias("node"))


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and shortest-path ``distance`` for each reachable ``node``.

    Edges must be distinct and have a positive ``weight``. Ties go to the smallest source id.
    Distances propagate from the frontier of newly improved nodes until convergence. Along chains
    (ignoring attached leaves), pointer jumping doubles the length of shortcut edges each iteration,
    so a chain of n nodes takes O(log n) iterations instead of O(n).
    """
    spark = edges.sparkSession
    arcs, arc_count = materialize_with_count(_with_degree(_bidirectional_edges(edges)))
    shortcuts = materialize(_with_degree(_prune_leaves(arcs))).withColumns(
        {"first_hop": col("target"), "last_hop": col("node"), "grown": lit(False)}
    )
    initial_label = _distance_label(lit(0), col("node")).alias("label")
    best = materialize(
        sources.distinct().select("node", initial_label, lit(True).alias("gained"))
    )
    # Shortcuts would grow forever on a cycle, so stop once they cover the longest possible path.
    doublings_left = arc_count.bit_length()
    improved = True
    while improved:
        steps = [partial(_spread, best, arcs, shortcuts)]
        if doublings_left:
            steps.append(partial(_double_shortcuts, shortcuts))
        (best, improved), *doubling_results = run_parallel(spark, *steps)
        if doubling_results:
            shortcuts, extended = doubling_results[0]
            doublings_left = doublings_left - 1 if extended else 0
    return best.select("node", "label.*")


def _distance_label(distance: Column, source: Column) -> Column:
    return struct(distance.cast("bigint").alias("distance"), source.alias("source"))


def _with_degree(arcs: DataFrame) -> DataFrame:
    degrees = arcs.groupBy("node").agg(count("*").alias("degree"))
    return skew_join(arcs, degrees, ["node"]).withColumn(
        "weight", col("weight").cast("bigint")
    )


def _prune_leaves(arcs: DataFrame) -> DataFrame:
    """Drop arcs that start or end at a leaf node."""
    leaves = arcs.filter(col("degree") == 1).select(col("node").alias("target"))
    from_inner_nodes = arcs.filter(col("degree") > 1).drop("degree")
    return skew_join(from_inner_nodes, leaves, ["target"], "left_anti")


def _spread(
    best: DataFrame, arcs: DataFrame, shortcuts: DataFrame
) -> tuple[DataFrame, bool]:
    """Run one edge relaxation step and return the labels and whether any improved.

    Newly improved labels propagate along all arcs and shortcuts, others only along new shortcuts.
    """
    candidate_label = _distance_label(
        col("label.distance") + col("weight"), col("label.source")
    )
    frontier_paths = skew_join(arcs, best.filter("gained"), ["node"])
    shortcut_paths = skew_join(shortcuts, best, ["node"]).filter("gained or grown")
    candidates = (
        paths.select(col("target").alias("node"), candidate_label.alias("label"))
        for paths in (frontier_paths, shortcut_paths)
    )
    merged = (
        union_all([best.withColumn("before", col("label")), *candidates])
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        .select(
            "node", "label", (~col("label").eqNullSafe(col("before"))).alias("gained")
        )
    )
    materialized, improved_count = materialize_with_metric(merged, count_if("gained"))
    return materialized, improved_count > 0


def _double_shortcuts(shortcuts: DataFrame) -> tuple[DataFrame, bool]:
    """Extend each shortcut that ends at a degree-2 node with the next shortcut along the chain."""
    outgoing = shortcuts.filter(col("degree") == 2).select(
        col("node").alias("target"),
        struct("first_hop", "last_hop", "target", "weight").alias("way"),
    )
    outgoing_pairs = outgoing.groupBy("target").agg(
        F.min("way").alias("one"), F.max("way").alias("other")
    )
    is_backtrack = col("one.first_hop") == col("last_hop")
    doubled = (
        skew_join(shortcuts, outgoing_pairs, ["target"], "left")
        .withColumn("way", when(is_backtrack, col("other")).otherwise(col("one")))
        .select(
            "node",
            "degree",
            "first_hop",
            coalesce("way.last_hop", "last_hop").alias("last_hop"),
            coalesce("way.target", "target").alias("target"),
            (col("weight") + zeroifnull("way.weight")).alias("weight"),
            col("way").isNotNull().alias("grown"),
        )
    )
    materialized, extended_count = materialize_with_metric(doubled, count_if("grown"))
    return materialized, extended_count > 0
