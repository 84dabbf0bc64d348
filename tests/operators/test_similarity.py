"""Test that the similarity join returns exactly the pairs found by brute-force comparison."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

import pyarrow as pa
import pytest

from cardsentry.operators.similarity import find_similar_pairs
from tests.support import to_multiset, edit_distance


@pytest.mark.parametrize("max_edits, max_bucket", [(1, 32), (2, 1000), (2, 12)])
def test_similar_pairs_match_brute_force_regardless_of_bucket_splits(
    spark, max_edits, max_bucket
):
    rng = random.Random(max_edits)
    words = ("".join(rng.choices("аб𝄞", k=rng.randrange(9))) for _ in range(300))
    rows = sorted({(rng.choice([0, 0, 0, 1]), word) for word in words})
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations_with_replacement(
            rows, 2
        )
        if left_block == right_block
        and (distance := edit_distance(left, right)) <= max_edits
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=["block", "text"]))
    assert to_multiset(find_similar_pairs(df, max_edits, max_bucket)) == to_multiset(
        expected
    )
