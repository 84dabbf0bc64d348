"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pigeonring filtering.

Fingerprints are deduplicated before the search. ``pigeonring.spanning_edges`` builds a graph over
the distinct fingerprints, and its connected components are the near-duplicate groups.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
)

from cardsentry.llm.batches import iter_texts
from cardsentry.llm.frames import document_key, join_documents
from cardsentry.llm.pigeonring import spanning_edges
from cardsentry.operators.graphs import connected_components
from cardsentry.operators.lookup import Lookup
from cardsentry.storage.scratch import materialize

HASH_SEED = 42
SHINGLES_PER_VOTE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed long: the bits set in over half the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased; every occurrence counts. A text with
    too few words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_texts(texts)], pa.int64()
        )

    return simhash_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. No match is missed. Null and
    empty texts are matched like any others. Rows with null ids are included, but ``component_id``
    is null only if every id in the component is null.
    """
    doc_components = _with_components(docs, shingle_words, max_distance).drop("digest")
    canonical_ids = (
        doc_components.groupBy("component")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return (
        Lookup(canonical_ids, ["component"])
        .join(doc_components, "left")
        .select(
            "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, preserving all columns."""
    key = struct("doc_id", "digest")
    canonical_keys = (
        _with_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_by(key, struct(isnull("doc_id"), key)).alias("key"))
    )
    return join_documents(docs, document_key("text"), canonical_keys).select(
        "document.*"
    )


def _with_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key fields, ``fingerprint`` and ``component`` (a fingerprint in its group)."""
    keyed = docs.select(
        document_key("text").alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(keyed.select("key.*", "fingerprint"))
    edges = spanning_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    joined = Lookup(components, ["fingerprint"]).join(fingerprints, "left")
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )


def _simhash(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, SHINGLES_PER_VOTE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority_bits = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)
