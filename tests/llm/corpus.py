"""Synthetic corpora and plain Python reference implementations for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the pipeline steps use internally.
CONFLICTING_COLUMN_NAMES = (
    "block component count digest document family features fingerprint host kept key label length"
    " n_words name offset paragraph part pass place score shard size source_no start tree vector"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break and\x1cseparator\x85next line",
    "ÉCOLE Straße İstanbul 日本語の文章、句点。 🙂🙂 é",
    "a b c\na b c\n\n \n \na b c\r\n#*$%&|<>",
    "nul\x00byte <|endoftext|> it's 12,345.6",
)

SYLLABLES = "ba ke lo mi nu ra se ti vo an er in on st th".split()
STOP_WORDS = "the of and to in a is that for with".split()


def generate_prose(seed: object, num_words: int) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = random.Random(str(seed))
    pieces = []
    starts_sentence = True
    for _ in range(num_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.3 else pseudoword
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        pieces.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(pieces).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: unusual or very long text, null IDs/sources and duplicate rows/IDs."""
    duplicate_row = (9100, generate_prose("twice", 70), "odd")
    return [
        *((9000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (9100, generate_prose("rival", 80), "odd"),
        (None, generate_prose("no id", 60), "odd"),
        (None, None, None),
        (9101, generate_prose("no source", 90), None),
        (9102, generate_prose("long", 120_000), "odd"),
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with internal pipeline columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(spark, DOCUMENT_SCHEMA, rows)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(
        spark, pa.schema({"doc_id": pa.int64(), "label": pa.int32()}), rows
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
