"""Tests for SimHash fingerprints, edges and duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cardsentry.llm import pigeonring, queries, simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    split_words,
)
from tests.support import to_multiset, read_rows, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_groups(fingerprints, distance: int = 3) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= distance)
    )


def reference_result(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = reference_groups([value for _, value in fingerprints])
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(groups[value], doc_id)
    return [
        (doc_id, value, min_id_by_group.get(groups[value]))
        for doc_id, value in fingerprints
    ]


ROWS = [
    *((n, generate_prose(n, 80), "a") for n in range(40)),
    *((100 + n, generate_prose("copied", 200), "a") for n in range(60)),
    *(
        (
            200 + n,
            f"{generate_prose('varied', 400)} {generate_prose(n, 1 + n % 12)}",
            "a",
        )
        for n in range(80)
    ),
    (None, generate_prose("copied", 200).upper(), "a"),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def expected():
    return reference_result(ROWS)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_differences_within_hamming_distance_have_matching_key_and_viable_chain(
    distance,
):
    ring = pigeonring.Ring(distance)
    flips = (
        bits
        for count in range(distance + 1)
        for bits in combinations(range(0, 64, 2), count)
    )
    differences = np.array(
        [sum(1 << n for n in bits) for bits in flips], np.uint64
    ).view(np.int64)
    is_found = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        matches = np.flatnonzero(differences & mask == 0)
        is_found[
            matches[ring.viable(differences[matches], np.full(len(matches), start))]
        ] = True
    assert is_found.all()


@pytest.mark.parametrize(
    "distance, max_bucket, broadcast",
    [(3, 1024, "8k"), (3, 24, "-1"), (5, 1024, "10m")],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, max_bucket, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rng, fingerprints = random.Random(0), set()
    for cluster_size, n_noisy_bits, n_flips in (
        (400, 14, 5),
        (150, 64, 3),
        *[(4, 64, 2)] * 40,
    ):
        center, noisy_bits = rng.getrandbits(64), rng.sample(range(64), n_noisy_bits)
        fingerprints |= {
            center ^ sum(1 << n for n in set(rng.choices(noisy_bits, k=n_flips)))
            for _ in range(cluster_size)
        }
    table = pa.table(
        {"fingerprint": np.array(sorted(fingerprints), np.uint64).view(np.int64)}
    )
    edges = pigeonring.spanning_edges(
        session.createDataFrame(table), distance, max_bucket
    )
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in collect_tuples(edges)]
    assert find_connected_components(fingerprints, unsigned_edges) == reference_groups(
        fingerprints, distance
    )


def test_groups_match_brute_force_reference(shuffling_spark, expected):
    actual = collect_tuples(
        simhash.near_duplicate_groups(documents(shuffling_spark, ROWS))
    )
    assert to_multiset(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == to_multiset(expected)
    assert len({value for _, value, group in expected if group == 200}) > 10


def test_deduplication_keeps_one_row_per_group(shuffling_spark, expected):
    docs = documents(shuffling_spark, ROWS)
    deduplicated = simhash.drop_near_duplicates(docs)
    # Expect one shuffle for the document text and two for the keys of the retained rows.
    assert get_executed_plan(deduplicated).count("Exchange") == 3
    actual = deduplicated.toArrow()
    assert actual.column_names == docs.columns
    assert not to_multiset(actual) - to_multiset(docs)
    groups = reference_groups([value for _, value, _ in expected])
    canonical_ids = {
        groups[value]: (canonical_id,) for _, value, canonical_id in expected
    }
    assert to_multiset(actual, "doc_id") == to_multiset(canonical_ids.values())


def test_query_matches_brute_force_reference(spark, folder_of):
    data_dir = folder_of("sf0.001")
    reference_rows = reference_result(
        [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    )
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in reference_rows
    ]
    assert to_multiset(queries.near_duplicates(spark, data_dir)) == to_multiset(
        expected_hex
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
