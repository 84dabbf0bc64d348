"""A distributed blocked Bloom filter, stored as a DataFrame of 64-bit words.

All bits for a key fall in one word (Putze, Sanders and Singler, 2007). The filter is built with a
``bit_or`` aggregation and probed with a join, so it does not have to fit on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from cardsentry.operators.joins import broadcast_limit, skew_join
from cardsentry.storage import paths

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6

WORDS_PER_FILE = 8_000_000
BROADCAST_BYTES_PER_WORD = 56


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``word_count`` words. ``words`` holds the ``bits`` of each non-zero ``word``."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> BloomFilter:
        """Build a filter from the rows of ``keys``, sized for ``key_count`` keys."""
        word_count = max(1, math.ceil(key_count / KEYS_PER_WORD))
        hashed = _with_bit_positions(keys, keys.columns, word_count)
        return cls(
            hashed.groupBy("word").agg(bit_or("key_bits").alias("bits")), word_count
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load a filter saved by ``write``."""
        (partition_dir,) = paths.list_child_names(spark, path)
        reader = spark.read.schema("word bigint, bits bigint")
        words = reader.parquet(paths.escape_glob(f"{path}/{partition_dir}"))
        return cls(words, int(partition_dir.removeprefix("words=")))

    def write(self, path: str) -> None:
        """Write the filter to a new directory, using less than four bytes per key."""
        (
            self.words.repartitionByRange(
                math.ceil(self.word_count / WORDS_PER_FILE), "word"
            )
            .sortWithinPartitions("word")
            .write.parquet(f"{path}/words={self.word_count}", compression="zstd")
        )

    @property
    def is_small(self) -> bool:
        """Whether the filter is small enough to broadcast, so probing needs no shuffle."""
        return self.word_count * KEYS_PER_WORD <= broadcast_capacity(
            self.words.sparkSession
        )

    def screen(
        self, df: DataFrame, on: Sequence[str], exempt: Column | None = None
    ) -> DataFrame:
        """Keep rows whose key columns ``on`` may be in the filter, plus any ``exempt`` rows."""
        hashed = _with_bit_positions(df, on, self.word_count)
        how = "inner" if exempt is None else "left"
        if self.is_small:
            probed = hashed.join(broadcast(self.words), "word", how)
        else:
            probed = skew_join(hashed, self.words, ["word"], how)
        may_match = expr("key_bits & bits = key_bits")
        condition = may_match if exempt is None else may_match | exempt
        return probed.filter(condition).select(df.columns)


def broadcast_capacity(spark: SparkSession) -> int:
    """Return the maximum number of keys a filter can be sized for and still be broadcast."""
    return broadcast_limit(spark) // BROADCAST_BYTES_PER_WORD * KEYS_PER_WORD


def _with_bit_positions(
    df: DataFrame, key_columns: Sequence[str], word_count: int
) -> DataFrame:
    """Add each key's ``word`` index and ``key_bits`` mask, with one bit per 6-bit hash slice."""
    positions = (
        f"int(shiftright(key_digest, {6 * i}) & 63)" for i in range(BITS_SET_PER_KEY)
    )
    mask_sql = " | ".join(f"shiftleft(1L, {position})" for position in positions)
    word_index = pmod(xxhash64("key_digest"), lit(word_count))
    hashed = df.withColumn("key_digest", xxhash64(*key_columns))
    return hashed.withColumns({"word": word_index, "key_bits": expr(mask_sql)})
