"""Joins between facts and a much smaller lookup table that minimize shuffling of the facts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from cardsentry.operators.bloom import BloomFilter
from cardsentry.operators.joins import (
    SaltedRows,
    broadcast_limit,
    estimate_hot_keys_from_head,
)
from cardsentry.storage.scratch import materialize_with_metric

# Memory overhead in a broadcast hash table, excluding string and binary contents.
ROW_OVERHEAD_BYTES = 32
FIELD_OVERHEAD_BYTES = 12

Prefilter = Callable[[DataFrame], DataFrame]


class Lookup:
    """A materialized lookup table of scalar columns whose size determines the join strategy.

    Within ``broadcast_limit``, the table is broadcast and the facts are not shuffled. Otherwise
    both sides are shuffled, with the facts' hot keys salted. Facts that the join would drop are
    prefiltered with a Bloom filter (about 5% of the table's size), provided it fits the limit.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        row_bytes = lit(ROW_OVERHEAD_BYTES + FIELD_OVERHEAD_BYTES * len(rows.columns))
        for name, dtype in rows.dtypes:
            if dtype.startswith(("struct", "array", "map")):
                raise TypeError(f"cannot measure the column {name} of type {dtype}")
            if dtype in ("string", "binary"):
                row_bytes += coalesce(octet_length(name), lit(0))
        metrics = struct(count("*"), zeroifnull(F.sum(row_bytes)))
        self._on = list(on)
        keyed = rows.dropna(subset=self._on)
        self.rows, (self._count, size_bytes) = materialize_with_metric(keyed, metrics)
        self.is_small = size_bytes <= broadcast_limit(rows.sparkSession)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` (left side) to this table. Supports inner, left, left_semi, left_anti."""
        if self.is_small:
            return facts.join(broadcast(self.rows), self._on, how)
        return SaltedRows(self._screened(facts, how), self._on).join(self.rows, how)

    def join_in_one_scan(
        self, facts: DataFrame, how: str = "inner", prefilter: Prefilter | None = None
    ) -> DataFrame:
        """Like ``join``, but estimate hot keys from the first rows to scan large facts only once.

        ``prefilter`` replaces the default Bloom filter when only a subset of matches is needed.
        """
        if self.is_small:
            return self.join(facts, how)
        filtered = prefilter(facts) if prefilter else self._screened(facts, how)
        salted = SaltedRows(
            filtered, self._on, estimate_hot_keys_from_head(facts, self._on)
        )
        return salted.join(self.rows, how)

    def _screened(self, facts: DataFrame, how: str) -> DataFrame:
        if how in ("inner", "left_semi"):
            return prefilter_by_keys(facts, self.rows.select(self._on), self._count)
        return facts


def prefilter_by_keys(
    facts: DataFrame, keys: DataFrame, key_count: int, exempt: Column | None = None
) -> DataFrame:
    """Keep facts that match ``keys`` or are ``exempt``, without shuffling them.

    May keep false positives. Returns all facts if the Bloom filter is too large to broadcast.
    """
    bloom_filter = BloomFilter.of(keys, key_count)
    return (
        bloom_filter.screen(facts, keys.columns, exempt)
        if bloom_filter.is_small
        else facts
    )
