"""DataFrame transformations shared across pipeline steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

SAMPLE_RESOLUTION = 2**40


def document_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, as ids may be null or duplicated."""
    return struct("doc_id", xxhash64(*columns).alias("digest"))


def join_documents(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Join decisions to documents on ``key``, adding all document columns as struct ``document``.

    Steps compute their decisions on narrow rows, so this is the only time they shuffle the text.
    Documents are deduplicated by key, keeping an arbitrary row.
    """
    # Non-null numeric keys need no cast or null-safe comparison, so dedup and join share a shuffle.
    join_keys = {"key_id": zeroifnull("key.doc_id"), "key_hash": xxhash64("key")}
    keyed = docs.select(key.alias("key"), struct("*").alias("document")).withColumns(
        join_keys
    )
    return (
        keyed.drop("key")
        .dropDuplicates(list(join_keys))
        .join(decisions.withColumns(join_keys), list(join_keys))
    )


def with_offset(
    df: DataFrame,
    size_col: str,
    group_col: str,
    order_by: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows of the same group.

    Groups are split by ``bucket``, which must be non-decreasing in ``order_by``, so that no task
    has to process a whole group. Each bucket is summed separately, and only the bucket totals are
    combined. Rows with a null ``group_col`` form one group.
    """
    bucketed = df.withColumn(
        "place", struct(col(group_col).alias("group"), bucket.alias("at"))
    )
    totals = bucketed.groupBy("place").agg(F.sum(size_col).alias("total"))
    group_window = Window.partitionBy("place.group").orderBy(asc_nulls_last("place.at"))
    base_offsets = totals.select(
        "place", (F.sum("total").over(group_window) - col("total")).alias("base")
    )
    bucket_window = (
        Window.partitionBy("place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("base") + F.sum(size_col).over(bucket_window) - col(size_col)
    return bucketed.join(base_offsets, "place").select(
        *df.columns, offset.alias("offset")
    )


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], limit: int, total: int
) -> DataFrame:
    """Deterministically sample at most ``limit`` of the ``total`` rows by hashing ``key_cols``.

    Rows are pre-filtered so that each task does not emit ``limit`` candidates of its own.
    """
    row_hash = pmod(xxhash64(*key_cols), lit(SAMPLE_RESOLUTION))
    fraction = min(1.0, (1.25 * limit + 50) / max(total, 1))
    return (
        df.filter(row_hash < fraction * SAMPLE_RESOLUTION)
        .orderBy(row_hash, *key_cols)
        .limit(limit)
    )
