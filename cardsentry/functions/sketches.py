"""Approximate distinct counts using compact, mergeable HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a sketch, hashing first so that empty strings are counted."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes it independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
