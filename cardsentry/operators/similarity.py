"""String similarity self-join on edit distance, without an all-pairs comparison.

Uses the Pass-Join filter (Li, Deng, Wang and Feng, 2011): if a string is split into k + 1 segments,
k edits leave at least one segment intact at nearly the same position. Strings are compared only
within the bucket of a shared segment. With that segment removed, the remainders must still be
within k edits, so oversized buckets are split recursively until they are small. The result is
exact: no matching pair is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from cardsentry.operators.frames import union_all
from cardsentry.operators.joins import skew_join
from cardsentry.session import task_count
from cardsentry.storage.scratch import materialize, materialize_with_count

# (how much shorter the target string is, segment index, segment position shift)
SegmentSpec = tuple[int, int, int]


def find_similar_pairs(
    texts: DataFrame, max_edits: int, max_bucket_size: int = 32
) -> DataFrame:
    """Find pairs of strings in the same block with a Levenshtein distance of at most ``max_edits``.

    ``texts`` has ``block`` and ``text`` columns. The result has ``block``, ``text_a`` <= ``text_b``
    and ``distance``, with one row per pair, including each string paired with itself.
    """
    segment_count = max_edits + 1
    texts = _deduplicate_and_repartition(texts)
    index_specs = [(0, segment_index, 0) for segment_index in range(segment_count)]
    index_entries = probes = texts.withColumns({"bucket": lit(0), "rest": col("text")})
    join_keys, candidates = ["bucket", "block"], []
    while True:
        index_entries = _explode_segments(index_entries, index_specs, segment_count)
        probes = _explode_segments(
            probes, _probe_segment_specs(max_edits), segment_count
        )
        # A remainder too short to split has few possible values, so its bucket size is bounded.
        bucket_sizes = (
            index_entries.filter(length("rest") >= segment_count)
            .groupBy(join_keys)
            .count()
        )
        oversized, oversized_count = materialize_with_count(
            bucket_sizes.filter(col("count") > max_bucket_size)
        )
        small_bucket_entries = (
            skew_join(index_entries, oversized, join_keys, "left_anti")
            if oversized_count
            else index_entries
        )
        matches = skew_join(
            probes,
            small_bucket_entries.select(*join_keys, col("text").alias("other")),
            join_keys,
        )
        candidates.append(matches.select("block", "text", "other"))
        if not oversized_count:
            break
        index_entries, probes = (
            _deduplicate_and_repartition(
                skew_join(side, oversized, join_keys, "left_semi")
            )
            for side in (index_entries, probes)
        )
    # Equal-length strings match in both directions, so verify only one ordering of each pair.
    text, other = col("text"), col("other")
    is_canonical_order = (length(text) > length(other)) | (text > other)
    pairs = (
        union_all(candidates)
        .filter(is_canonical_order)
        .select(
            "block",
            least(text, other).alias("text_a"),
            greatest(text, other).alias("text_b"),
            levenshtein(text, other, max_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
    return pairs.union(texts.select("block", text, text, lit(0)))


def _deduplicate_and_repartition(df: DataFrame) -> DataFrame:
    """Materialize distinct rows in one partition per task, as they are small but compute-heavy."""
    repartitioned = df.repartition(task_count(df.sparkSession), "block", "text")
    return materialize(repartitioned.distinct())


def _probe_segment_specs(max_edits: int) -> list[SegmentSpec]:
    """List the positions where a string can contain an intact segment of a string no longer."""
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _explode_segments(
    df: DataFrame, specs: list[SegmentSpec], segment_count: int
) -> DataFrame:
    """Emit one row per spec, with the segment hashed into ``bucket`` and removed from ``rest``."""
    specs_sql = ", ".join(
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff, segment_index, shift in specs
    )
    rest, target_length, segment_index, start, end = map(
        col, ("rest", "sought", "piece", "start", "end")
    )
    bucket = xxhash64(
        "bucket", target_length, segment_index, substr(rest, start + 1, end - start)
    )
    remainder = concat(left(rest, start), substr(rest, end + 1))

    def get_boundary(preceding_segments: Column) -> Column:
        return floor(preceding_segments * target_length / segment_count).cast(
            "int"
        ) + col("shift")

    return (
        df.selectExpr("*", f"inline(array({specs_sql})) as (shorter, piece, shift)")
        .withColumn("sought", length(rest) - col("shorter"))
        .withColumns(
            {
                "start": get_boundary(segment_index),
                "end": get_boundary(segment_index + 1),
            }
        )
        .filter((target_length >= 0) & (start >= 0) & (end <= length(rest)))
        .select("block", "text", bucket.alias("bucket"), remainder.alias("rest"))
    )
