"""Helpers for the binary label tables used to train classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from cardsentry.llm.frames import bounded_sample
from cardsentry.operators.frames import union_all


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a fold that any tool can reproduce: CRC-32 of the id string, modulo ``n_folds``."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, conflicts and non-binary values."""
    valid = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    bounds = valid.groupBy("doc_id").agg(
        F.min("label").alias("least"), F.max("label").alias("most")
    )
    return bounds.filter("least = most").selectExpr(
        "bigint(doc_id) doc_id", "int(most) label"
    )


def stratified_sample(df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` rows per label, adding its total row count as ``of_label``."""
    label_counts = dict.fromkeys((0, 1), 0) | dict(
        df.groupBy("label").count().collect()
    )
    return union_all(
        bounded_sample(
            df.filter(col("label") == label), ["doc_id"], max_per_label, total
        ).withColumn("of_label", lit(total).cast("long"))
        for label, total in label_counts.items()
    )
