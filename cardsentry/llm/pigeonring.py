"""Exact Hamming-distance self-join of 64-bit fingerprints, using the pigeonring principle.

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments has at most l * d / m
differing bits (Qin and Xiao, 2018). Short chains, with a distance budget of zero or one, provide
the join keys for candidate pairs. Longer chains prune the candidates before the full distance check.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    transform,
)

from cardsentry.llm.batches import slice_by_size
from cardsentry.llm.columns import let
from cardsentry.operators.frames import union_all
from cardsentry.operators.lookup import Lookup
from cardsentry.session import task_count
from cardsentry.storage.scratch import materialize_with_metric

FINGERPRINT_BITS = 64
MAX_DISTANCE = 10
MEMBERS_PER_STEP = 1 << 18


class Ring:
    """Segments and budgets for a distance threshold, e.g. 8 segments and 24 32-bit keys for 3 bits."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
        self.max_distance = max_distance
        self.segments = 2 * (max_distance + 1)
        positions = range(self.segments)
        masks = [
            [self.mask(start, range(last + 1)) for start in positions]
            for last in positions
        ]
        self._chain_masks = np.array(masks, np.int64)

    def budget(self, chain_length: int) -> int:
        return chain_length * self.max_distance // self.segments

    def mask(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask, as a signed long, of the segments at ``offsets`` from ``start``."""
        selected = {(start + offset) % self.segments for offset in offsets}
        mask = sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.segments // FINGERPRINT_BITS in selected
        )
        return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` of each join key.

        A pair that is within budget from a given start matches on at least one of that start's masks.
        """
        prefix = [
            offset for offset in range(self.segments) if self.budget(offset + 1) <= 1
        ]
        wildcard_offsets = [offset for offset in prefix if self.budget(offset + 1)] or [
            None
        ]
        return [
            (start, self.mask(start, set(prefix) - {wildcard}))
            for start in range(self.segments)
            for wildcard in wildcard_offsets
        ]

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of bit differences whose chains from ``starts`` are all within budget.

        Each chain checks only candidates that passed the shorter ones. The last chain is the full
        Hamming distance check.
        """
        candidates = np.arange(len(differences))
        for length, masks in enumerate(self._chain_masks, 1):
            chain_bits = (differences[candidates] & masks[starts[candidates]]).view(
                np.uint64
            )
            candidates = candidates[np.bitwise_count(chain_bits) <= self.budget(length)]
        return candidates


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each cluster of distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``, but their
    count is roughly linear rather than quadratic in the size of a dense cluster.

    Buckets are counted before their members are collected. Those above ``max_bucket_size`` are split
    without losing matches, by also requiring a match on one of ``max_distance + 1`` parts of the
    remaining bits. Splitting terminates at the latest when the remaining bits can distinguish at
    most ``2 ** max_distance`` fingerprints.
    """
    ring = Ring(max_distance)
    size_limit = max(max_bucket_size, 2**max_distance)
    keys = ", ".join(
        f"struct({start} as start, {mask}L as mask)" for start, mask in ring.keys()
    )
    # Repartition first: Spark sizes tasks by stored bytes, but each 8-byte value explodes to dozens of rows.
    repartitioned = fingerprints.repartition(
        task_count(fingerprints.sparkSession), "fingerprint"
    )
    entries = repartitioned.select("fingerprint", inline(expr(f"array({keys})")))
    is_oversized, edge_dfs = col("is_crowded"), []
    while True:
        candidates = _drop_singleton_buckets(entries, size_limit)
        candidates, oversized_count = materialize_with_metric(
            candidates, count_if(is_oversized)
        )
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy("start", "mask", "masked")
            .agg(collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            buckets.mapInArrow(partial(_link_buckets, ring), "a long, b long")
        )
        if not oversized_count:
            return union_all(edge_dfs)
        extended_mask = explode(_extend_mask(col("mask"), max_distance + 1)).alias(
            "mask"
        )
        entries = (
            candidates.filter(is_oversized)
            .select("fingerprint", "start", extended_mask)
            .distinct()
        )


def _drop_singleton_buckets(entries: DataFrame, size_limit: int) -> DataFrame:
    """Drop single-entry buckets and flag entries of buckets above ``size_limit`` as ``is_crowded``."""
    bucket_keys = ["start", "mask", "masked"]
    entries = entries.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))
    sizes = entries.groupBy(bucket_keys).count().filter(col("count") > 1)
    buckets = sizes.select(
        *bucket_keys, (col("count") > size_limit).alias("is_crowded")
    )
    return Lookup(buckets, bucket_keys).join(entries)


def _extend_mask(mask: Column, num_parts: int) -> Column:
    """Split the unset bits round-robin into ``num_parts`` and return ``mask`` ORed with each part."""

    def extend_with_part(unset: Column, part: Column) -> Column:
        part_bits = F.filter(unset, lambda _, index: index % num_parts == part)
        return aggregate(part_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    single_bits = expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    unset_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) == 0)
    part_ids = sequence(lit(0), lit(num_parts - 1))
    return let(
        unset_bits,
        lambda unset: transform(part_ids, lambda part: extend_with_part(unset, part)),
    )


def _link_buckets(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["members"].value_lengths().to_numpy(), MEMBERS_PER_STEP
        ):
            yield _spanning_forest(ring, batch[row_slice])


def _spanning_forest(ring: Ring, buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Build a spanning forest of matches, comparing members at increasing offsets in all buckets at once."""
    members = buckets["members"].flatten().to_numpy()
    sizes = buckets["members"].value_lengths().to_numpy()
    starts = np.repeat(buckets["start"].to_numpy(), sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, member_to_node = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            ring.viable(members[indices] ^ members[indices + offset], starts[indices])
        ]
        roots = _union_components(
            roots, member_to_node[matches], member_to_node[matches + offset]
        )
    has_parent = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[roots][has_parent], "b": nodes[has_parent]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left``, ``right`` pair (union-find) and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
