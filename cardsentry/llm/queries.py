"""Corpus processing steps, each run as ``query(spark, data_dir)`` on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from cardsentry.llm import (
    licenses,
    mixing,
    packing,
    quality_ranking,
    quality_rules,
    simhash,
    toxicity,
)
from cardsentry.llm.labels import assign_fold
from cardsentry.llm.neighbours import VectorIndex
from cardsentry.llm.tokenizer import Tokenizer
from cardsentry.storage import paths

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(paths.escape_glob(f"{data_dir}/{name}.parquet"))


def source_weights(docs: DataFrame) -> dict[mixing.Source, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name."""
    return dict(zip(mixing.source_names(docs), cycle(SOURCE_WEIGHTS)))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality training labels, holding out a quarter of the documents."""
    return _read_training_labels(spark, data_dir, "quality", _held_out_for_quality())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, source_weights(docs)).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_documents(docs, licenses.train(docs))


def rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it and its source pass the quality rules."""
    evaluated = quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    return evaluated.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept"
    )


RULE_VERDICTS_SQL = r"""
with texts as (
    select doc_id, source, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), windows as (
    select doc_id, place,
        word || ' ' || lead(word) over along || ' ' || lead(word, 2) over along as three
    from placed window along as (partition by doc_id order by place)
), repeated as (
    select doc_id, place from windows where three is not null
    qualify count(*) over (partition by doc_id, three) > 1
), covered as (
    select doc_id, count(distinct place) as n
    from (select doc_id, unnest(range(place, place + 3)) as place from repeated) group by doc_id
), counts as (
    select doc_id, source, len(words) as n_words,
        coalesce(length(array_to_string(words, '')), 0) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(n, 0) as n_repeat_words,
        n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
    from texts left join covered using (doc_id)
), hosts as (
    select source, count(*) as size, avg((base_failed or n_symbols > 0.25 * n_words
        or n_dup_lines > 0.1 * n_words or word_chars > 15 * n_words)::int) as observed
    from counts where source is not null group by source
), moments as (
    select *, avg(observed) over () as mean, var_pop(observed) over () as variance,
        avg(1 / size) over () as chance_share
    from hosts
), shrunk as (
    select source, observed, variance - chance_share * mean * (1 - mean) as excess,
        if(excess <= 1e-12, 1000,
            least(greatest((mean * (1 - mean) - variance) / excess, 2), 1000)) as strength,
        (observed * size + mean * strength) / (size + strength) as rate,
        rate - 2 * sqrt(rate * (1 - rate) / (size + strength + 1)) as lower_bound
    from moments
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    not base_failed and coalesce(least(lower_bound, observed) <= 0.5, true) as kept
from counts left join shrunk using (source)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.explode_pieces(packing.pack_documents(docs, Tokenizer(spark))).drop(
        "token_ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_ranking.score_documents(docs, quality_labels(spark, data_dir))
    return _to_predictions(
        scores, _held_out_for_quality(), quality_ranking.PASSING_SCORE
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.train(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _to_predictions(
        toxicity.score_documents(docs, model), held_out, TOXICITY_THRESHOLD
    )


def _in_fold(fold: int, of: int) -> Column:
    return assign_fold(col("doc_id"), of).eqNullSafe(fold)


def _held_out_for_quality() -> Column:
    return _in_fold(2, of=4)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
