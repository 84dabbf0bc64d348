"""Join helpers that keep partitions balanced when join keys are skewed.

The left side is the one that may be skewed, and ``how`` is inner, left, left_semi or left_anti. To
join facts with a much smaller table, use ``Lookup``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cardsentry.session import task_count

HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_SAMPLED = 20
LEADING_ROWS_PER_TASK = 200
MAX_LEADING_ROWS = 200_000
# Hot keys beyond this limit are left unsalted for adaptive query execution (AQE) to split.
MAX_SALTED_KEYS = 64
# Spark cannot hash these types, even when nested, so such columns are excluded from the salt.
UNHASHABLE_TYPE = re.compile(r"\b(map<|variant\b)")

# Approximate compression ratio. Spark compares its broadcast threshold with compressed file sizes.
UNPACKED_BYTES_PER_STORED = 6
# Half of Spark's hard limit on broadcast size.
MAX_BROADCAST_BYTES = 4 * 1024**3


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that AQE is always able to split skewed partitions.

    AQE only does so if both sides come directly from a shuffle and nothing downstream relies on
    their partitioning, which fails when an adjacent step groups by the join key. Adding the key's
    hash to the join keys gives the join its own partitioning and a cheap leading sort key.
    """
    left, right = (
        df.select(F.hash(*on).alias("key_hash"), "*") for df in (rows, other)
    )
    return left.join(right, ["key_hash", *on], how).drop("key_hash")


def skew_left_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], other_keys: DataFrame
) -> DataFrame:
    """Left join with skew handling on both sides. ``other_keys`` holds only the right-side keys.

    AQE can split both sides of an inner join but not the right side of a left join, so this unions
    an inner join with an anti join. No splitting is needed if the keys fit in a broadcast.
    """
    stored_bytes = (
        other_keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if int(str(stored_bytes)) * UNPACKED_BYTES_PER_STORED <= broadcast_limit(
        rows.sparkSession
    ):
        return skew_join(rows, other, on, "left")
    unmatched = skew_join(rows, other_keys.distinct(), on, "left_anti")
    return skew_join(rows, other, on).unionByName(unmatched, allowMissingColumns=True)


def sample_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of keys frequent enough to overload a task, based on a random sample."""
    # The rollup's grand total sorts first.
    top_counts = (
        rows.select(xxhash64(*on).alias("key"))
        .sample(HOT_KEY_SAMPLE, seed=0)
        .rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .take(MAX_SALTED_KEYS + 1)
    )
    return _select_hot_keys(
        rows.sparkSession, top_counts[1:], top_counts[0]["count"] if top_counts else 0
    )


def may_be_hot(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching hot keys, or all rows if there are too many hot keys to list."""
    hot_keys = sample_hot_keys(rows, on)
    return (
        xxhash64(*on).isin(hot_keys) if len(hot_keys) < MAX_SALTED_KEYS else lit(True)
    )


def estimate_hot_keys_from_head(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hot key hashes estimated from the first rows, avoiding a full scan.

    Assumes the table is not sorted by the key.
    """
    sample_size = min(
        LEADING_ROWS_PER_TASK * task_count(rows.sparkSession), MAX_LEADING_ROWS
    )
    key_counts = Counter(key for (key,) in rows.select(xxhash64(*on)).take(sample_size))
    return _select_hot_keys(
        rows.sparkSession, key_counts.most_common(MAX_SALTED_KEYS), key_counts.total()
    )


def _select_hot_keys(
    spark: SparkSession, commonest: Iterable[tuple[int, int]], total: int
) -> list[int]:
    threshold = max(HOT_KEY_MIN_SAMPLED, total / task_count(spark) / 4)
    return [key for key, count in commonest if count >= threshold]


class SaltedRows:
    """A DataFrame with hot keys salted across all tasks, reusable for multiple joins.

    Hot keys are detected by sampling unless ``hot_keys`` is given; the choice does not affect the
    result. The salt hashes the row together with its input partition id, so exact duplicates are
    spread too. It is deterministic, so a retried task sends each row to the same partition. The
    hash reads every column, so select only the required columns first.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], hot_keys: list[int] | None = None
    ):
        num_tasks = task_count(rows.sparkSession)
        key_hash = xxhash64(*on)
        self.hot_keys = sample_hot_keys(rows, on) if hot_keys is None else hot_keys
        self._on = [*on, "salt"]
        self._slices = when(key_hash.isin(self.hot_keys), num_tasks).otherwise(1)
        hashable_columns = (
            name for name, dtype in rows.dtypes if not UNHASHABLE_TYPE.search(dtype)
        )
        row_hash = F.hash(spark_partition_id(), *hashable_columns)
        self.rows = rows.withColumn("salt", pmod(row_hash, self._slices))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``other``, replicating its hot key rows once per salt value."""
        replicated = other.withColumn(
            "salt", explode(sequence(lit(0), self._slices - 1))
        )
        return self.rows.join(replicated, self._on, how).drop("salt")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the in-memory broadcast limit in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
    return min(threshold * UNPACKED_BYTES_PER_STORED, MAX_BROADCAST_BYTES)
