"""Test graph algorithms against reference implementations on adversarial graphs."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from cardsentry.operators import graphs
from tests.support import collect_tuples


def make_adversarial_edges() -> list[tuple[str, str, int]]:
    """Build edges for a long shuffled chain, a cycle, a star and a random weighted graph."""
    rng = random.Random(0)
    chain = ["chain start", *rng.sample([f"chain {n}" for n in range(200)], 200)]
    cycle = [f"ring {n % 11}" for n in range(12)]
    random_edges = {tuple(sorted(rng.sample(range(30), 2))) for _ in range(36)}
    return [
        *((a, b, 2) for path in (chain, cycle) for a, b in pairwise(path)),
        *(("hub", f"spoke {n}", 1) for n in range(100)),
        *(
            (f"tangle {a}", f"tangle {b}", rng.randint(1, 3))
            for a, b in sorted(random_edges)
        ),
    ]


EDGES = make_adversarial_edges()


def make_edges_df(spark):
    return spark.createDataFrame(
        pa.table(list(zip(*EDGES)), names=["a", "b", "weight"])
    )


def reference_shortest_paths(sources: list[str]) -> dict[str, tuple[int, str]]:
    neighbours, shortest_paths = defaultdict(list), {}
    for a, b, weight in EDGES:
        neighbours[a].append((b, weight))
        neighbours[b].append((a, weight))
    queue = sorted((0, source, source) for source in sources)
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (distance, source)
            for neighbour, weight in neighbours[node]:
                heapq.heappush(queue, (distance + weight, source, neighbour))
    return shortest_paths


@pytest.mark.parametrize("finish_below", [0, 100_000])
def test_connected_components_match_reference_reachability(spark, finish_below):
    members = defaultdict(list)
    for node, component in collect_tuples(
        graphs.connected_components(make_edges_df(spark), finish_below)
    ):
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in EDGES for node in edge[:2]}
    )
    for component, nodes in members.items():
        assert sorted(nodes) == sorted(reference_shortest_paths([component]))


def test_nearest_sources_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    iterations, original_spread = [], graphs._spread
    monkeypatch.setattr(
        graphs, "_spread", lambda *args: iterations.append(1) or original_spread(*args)
    )
    sources = [
        "chain start",
        "ring 0",
        "ring 4",
        "spoke 7",
        "spoke 3",
        "tangle 1",
        "alone",
    ]
    sources_df = spark.createDataFrame(pa.table({"node": sources * 2}))
    actual = collect_tuples(graphs.nearest_sources(make_edges_df(spark), sources_df))
    assert sorted(actual) == sorted(
        (node, *nearest) for node, nearest in reference_shortest_paths(sources).items()
    )
    assert len(iterations) <= 12


def test_leaf_nodes_do_not_slow_convergence_on_chain(spark, monkeypatch):
    iterations, original_spread = [], graphs._spread
    monkeypatch.setattr(
        graphs, "_spread", lambda *args: iterations.append(1) or original_spread(*args)
    )
    holders = (
        (n, holder) for n in range(30) for holder in (f"c{n}", f"c{n + 1}", f"twig{n}")
    )
    edges = pa.Table.from_pylist(
        [{"a": a, "b": f"phone{n}", "weight": 1} for n, a in holders]
    )
    dfs = map(spark.createDataFrame, (edges, pa.table({"node": ["c0"]})))
    distances = dict(collect_tuples(graphs.nearest_sources(*dfs), "node", "distance"))
    assert (len(distances), distances["c30"], distances["twig14"]) == (91, 60, 30)
    assert len(iterations) <= 10
