"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing
``documents.parquet`` and ``labels.parquet``. Every stage but the last preserves the columns of
``docs``, including any extra ones.

All stages treat null and empty texts as having no words, read long texts without truncation, and
return empty output for empty input. Rows are never dropped for a null ID or source. Rows with the
same text get the same classifier result, and near-dedup keeps one, even if the rows are identical.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import (
    mixing,
    packing,
    quality_ranking,
    quality_rules,
    queries,
    simhash,
)
from cardsentry.llm.tokenizer import Tokenizer
from cardsentry.session import build_session
from cardsentry.storage import paths
from cardsentry.storage.scratch import new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources that mostly fail the rules."""
    return quality_rules.drop_rejected(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the remaining labelled documents and drop low-ranking documents."""
    return quality_ranking.drop_low_quality(docs, queries.quality_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. A document may appear up to three times, or partially."""
    return mixing.mix_sources(docs, queries.source_weights(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return each piece's position and IDs."""
    return packing.explode_pieces(packing.pack_documents(docs, Tokenizer(spark)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(paths.escape_glob(stage_path))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
