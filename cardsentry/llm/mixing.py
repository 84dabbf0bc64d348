"""Block-level mixing of corpus sources to target weights, using only built-in Spark functions.

1. Each source's documents are concatenated in pseudorandom order, and their words, which serve
   as tokens, are split into fixed-length blocks.
2. A source is sampled for every slot of every output shard, giving multinomial counts per shard.
   Sampling is stratified over the whole output, so totals match their targets without noise.
3. A source's n-th slot maps to a block through a pseudorandom permutation, reseeded each epoch.
4. Slots and blocks are joined by index.

Only sizes and indices are shuffled, and the mix is deterministic given the rows and the seed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsentry.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, let, int_div, words
from cardsentry.llm.frames import document_key, join_documents, with_offset
from cardsentry.session import task_count
from cardsentry.storage.scratch import materialize, materialize_with_count

Source = str | None

# Weights are configuration: one row per source is held in memory and broadcast.
MAX_SOURCES = 100_000

PERMUTATION_STEPS = 48
ROWS_PER_BUCKET = 100_000
MIN_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixLayout:
    """Output block and shard sizes, and the random seed for ordering."""

    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mapping from document word spans to output positions.

    ``pieces`` has one row per document span in an output block: the block's ``shard`` and ``slot``,
    the ``block_offset`` within it, and the ``doc_id``, ``epoch``, ``start`` and ``length`` in
    words. Only the last block of an epoch and the last block sampled from a source can be partial.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        Includes ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
        """
        join_keys = ["source_no", "offset", "size"]
        sampled_words = self.pieces.groupBy(join_keys).agg(
            F.sum("length").alias("taken")
        )
        usage_df = self.documents.join(sampled_words, join_keys, "left").fillna(
            0, "taken"
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with the columns of ``docs``, one row per sampled document and epoch.

        For partially sampled documents, ``text`` is trimmed to the sampled spans and ``n_chars``,
        if present, is recomputed.
        """
        spans = sort_array(collect_list(struct("start", "length")))
        copies = self.pieces.groupBy("key", "offset", "size", "epoch").agg(
            when(F.sum("length") < col("size"), spans).alias("spans")
        )
        text = _extract_word_spans(col("document.text"), col("spans"))
        trimmed = col("document").withField("text", text)
        if "n_chars" in docs.columns:
            trimmed = trimmed.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        document = when(col("spans").isNull(), col("document")).otherwise(trimmed)
        return join_documents(docs, _mix_document_key(), copies).select(
            inline(array(document))
        )


def source_names(docs: DataFrame) -> list[Source]:
    """Return the distinct source names sorted by code point, with null last."""
    names = [name for (name,) in docs.select("source").distinct().take(MAX_SOURCES + 1)]
    _check_source_count(len(names))
    return sorted(names, key=_source_sort_key)


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    weights = {name: Fraction(weights[name]) for name in sizes if weights[name] > 0}
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(weights.values())
    for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
        share = remaining_words * weights[name] / remaining_weight
        targets[name] = min(share, Fraction(max_epochs * sizes[name]))
        remaining_words = remaining_words - targets[name]
        remaining_weight = remaining_weight - weights[name]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    layout: MixLayout = MixLayout(),
) -> MixPlan:
    """Plan a weighted mix of ``total_words``, which defaults to the size of the weighted sources.

    Each source contributes its target rounded to the nearest word, and no word is sampled more than
    ``max_epochs`` times. Null is a valid source. Sources missing from ``weights`` contribute nothing
    and have no size or target. Texts without words are never sampled. Every row is treated as a
    separate document, even if its id is null or duplicated. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    _check_source_count(len(weights))
    names = sorted(weights, key=_source_sort_key)
    doc_sizes, doc_count = materialize_with_count(_document_sizes(docs, names))
    totals = (
        doc_sizes.dropna(subset="source_no")
        .groupBy("source_no")
        .agg(F.sum("size"))
        .collect()
    )
    sizes = dict.fromkeys(names, 0) | {
        names[source_no]: size for source_no, size in totals
    }
    total_words = sum(sizes.values()) if total_words is None else total_words
    targets = capped_targets(sizes, weights, total_words, max_epochs)
    budgets = [round(target) for target in targets.values()]
    source_rows = zip(sizes.values(), map(float, targets.values()), budgets)
    sources = _build_source_lookup(
        spark, source_rows, source_size="long", target="double", budget="long"
    )

    bucket_bits = max(MIN_BUCKET_BITS, (doc_count // ROWS_PER_BUCKET).bit_length())
    sort_hash = xxhash64(lit(layout.seed), "key")
    doc_offsets = materialize(
        with_offset(
            doc_sizes,
            "size",
            "source_no",
            [sort_hash, "key"],
            shiftright(sort_hash, 64 - bucket_bits),
        )
    )
    quotas = [
        _block_count(*pair, layout.block_words) for pair in zip(budgets, sizes.values())
    ]
    slots = _assign_slots(_shard_counts(spark, quotas, layout), layout).join(
        sources, "source_no"
    )
    pieces = _build_pieces(doc_offsets, _with_block(slots, layout), layout.block_words)
    return MixPlan(doc_offsets.join(sources, "source_no", "left"), pieces)


def permute_index(index: Column, size: Column, *seeds: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any size.
    """

    def swap_or_not(position: Column, key: Column) -> Column:
        partner = pmod(pmod(key, size) - position, size)
        return when(xxhash64(key, greatest(position, partner)) < 0, partner).otherwise(
            position
        )

    steps = sequence(lit(1), lit(PERMUTATION_STEPS))
    round_keys = transform(steps, lambda step: xxhash64(step, *seeds))
    return aggregate(round_keys, index.cast("long"), swap_or_not)


def _mix_document_key() -> Column:
    return document_key("source", "text")


def _source_sort_key(name: Source) -> tuple[bool, Source]:
    return name is None, name


def _check_source_count(count: int) -> None:
    if count > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )


def _build_source_lookup(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Build a broadcast lookup table with ``source_no`` and the given typed columns per source."""
    rows_json = lit(json.dumps([dict(zip(columns, row)) for row in rows]))
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    indexed_rows = posexplode(from_json(rows_json, f"array<struct<{fields}>>"))
    lookup_df = spark.range(0, 1, 1, 1).select(indexed_rows.alias("source_no", "row"))
    return broadcast(lookup_df.select("source_no", "row.*"))


def _document_sizes(docs: DataFrame, names: Sequence[Source]) -> DataFrame:
    size = F.size(words("text")).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _mix_document_key().alias("key"), size.alias("size")
    )
    source_lookup = _build_source_lookup(docs.sparkSession, zip(names), name="string")
    return doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name")), "left"
    ).drop("name")


def _block_count(budget: int, source_size: int, block_words: int) -> int:
    """Return the number of blocks needed to sample ``budget`` words from a source."""
    if not budget:
        return 0
    epochs, remainder = divmod(budget, source_size)
    return epochs * -(-source_size // block_words) + -(-remainder // block_words)


def _shard_counts(
    spark: SparkSession, quotas: Sequence[int], layout: MixLayout
) -> DataFrame:
    """Return the ``count`` of slots assigned to each ``source_no`` in each ``shard``.

    Each source owns an index range as long as its quota. A slot is assigned to the source whose
    range contains its permuted index, which amounts to sampling without replacement.
    """
    *range_starts, total = accumulate(quotas, initial=0)
    starts = expr(f"cast(array({', '.join(map(str, range_starts))}) as array<bigint>)")
    strides = lit([2**bit for bit in range(len(quotas).bit_length(), -1, -1)])

    def find_source(index: Column) -> Column:
        def bisect(low: Column, stride: Column) -> Column:
            return when(get(starts, low + stride) <= index, low + stride).otherwise(low)

        return aggregate(strides, lit(0), bisect)

    source = let(permute_index(col("id"), lit(total), lit(layout.seed)), find_source)
    shard = int_div(col("id"), layout.shard_blocks)
    slots = spark.range(total, numPartitions=task_count(spark))
    return materialize(
        slots.groupBy(shard.alias("shard"), source.alias("source_no")).count()
    )


def _assign_slots(counts: DataFrame, layout: MixLayout) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a ``source_no`` and a per-source sample index, ``draw``."""
    shard = col("shard")
    count = col("count")
    nth = col("nth")
    shard_window = Window.partitionBy("shard")
    slot = permute_index(col("before") + nth, col("slots"), lit(layout.seed), shard)
    return (
        with_offset(
            counts, "count", "source_no", [shard], int_div(shard, ROWS_PER_BUCKET)
        )
        .repartition(task_count(counts.sparkSession), shard)
        .withColumn(
            "before", F.sum(count).over(shard_window.orderBy("source_no")) - count
        )
        .withColumn("slots", F.sum(count).over(shard_window))
        .withColumn("nth", explode(sequence(lit(0), count - 1)))
        .select(
            shard, slot.alias("slot"), "source_no", (col("offset") + nth).alias("draw")
        )
    )


def _with_block(slots: DataFrame, layout: MixLayout) -> DataFrame:
    """Add each slot's ``epoch``, ``block`` and ``wanted``, the word count to read from that block."""
    length = layout.block_words
    source_size = col("source_size")
    draw = col("draw")
    num_blocks = int_div(source_size + length - 1, length)
    num_full_blocks = int_div(source_size, length)
    epoch, rank = col("epoch"), col("rank")
    permuted_rank = permute_index(
        rank, num_full_blocks, lit(layout.seed), col("source_no"), epoch
    )
    remaining_in_epoch = (
        least(source_size, col("budget") - epoch * source_size) - rank * length
    )
    return slots.withColumns(
        {"epoch": int_div(draw, num_blocks), "rank": draw % num_blocks}
    ).select(
        "shard",
        "slot",
        "source_no",
        "epoch",
        # Keep the partial block last so the number of preceding words can be derived from the rank.
        when(rank < num_full_blocks, permuted_rank).otherwise(rank).alias("block"),
        least(lit(length), remaining_in_epoch).alias("wanted"),
    )


def _build_pieces(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    blocks = sequence(
        int_div(doc_start, block_words), int_div(doc_end - 1, block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return (
        documents.filter(col("size") > 0)
        .withColumn("block", explode(blocks))
        # Force a sort-merge join: Spark sizes slots from the unexploded counts and would broadcast them.
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("block_offset", piece_start - block_start)
        .withColumn("start", piece_start - doc_start)
        .withColumn("length", least(doc_end, block_start + col("wanted")) - piece_start)
        .filter(col("length") > 0)
        .drop("wanted")
    )


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words in ``spans``, preserving each word's trailing whitespace."""

    def concat_spans(tokens: Column) -> Column:
        parts = transform(
            spans, lambda span: F.slice(tokens, span["start"] + 1, span["length"])
        )
        return array_join(flatten(parts), "")

    return let(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        concat_spans,
    )
