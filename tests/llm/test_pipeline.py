"""End-to-end tests that run the corpus pipeline stages in order and check their outputs."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from cardsentry.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import collect_tuples

CLEAN = [(n, generate_prose(n, 300), "abc"[n % 3]) for n in range(90)]
SHORT = [(100 + n, generate_prose(100 + n, 9), "a") for n in range(5)]
# Deliberately corrupted text that still passes the base quality rules.
JUNK = [
    (200 + n, "$$$ ".join(generate_prose(200 + n, 99).split()), "abc"[n % 3])
    for n in range(18)
]
DUPLICATES = [(300, CLEAN[0][1], "b"), (301, CLEAN[1][1].replace(" ", "  ", 3), "c")]


def write_tables(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(row[0], int(row not in JUNK)) for row in rows[::2]]
    labels(spark, label_rows).withColumnRenamed("label", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = CLEAN + SHORT + JUNK + DUPLICATES + make_edge_case_rows()
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.toArrow()
    return results


def test_each_filter_drops_expected_documents(outputs):
    def get_remaining_ids(stage: str) -> list[int]:
        return sorted(
            n for n in outputs[stage]["doc_id"].drop_null().to_pylist() if n < 9000
        )

    assert get_remaining_ids("quality_rules") == [
        row[0] for row in CLEAN + JUNK + DUPLICATES
    ]
    assert get_remaining_ids("quality_classifier") == [
        row[0] for row in CLEAN + DUPLICATES
    ]
    assert get_remaining_ids("simhash_near_dedup") == [row[0] for row in CLEAN]


def test_all_stages_except_last_preserve_schema(outputs):
    *tables, _ = outputs.values()
    assert {tuple(zip(table.schema.names, table.schema.types)) for table in tables} == {
        tuple(zip(tables[0].schema.names, tables[0].schema.types))
    }


def test_mixing_preserves_word_count_and_reweights_sources(outputs):
    before, after = Counter(), Counter()
    for word_counts, stage in ((before, "simhash_near_dedup"), (after, "mix_sources")):
        for source, text in collect_tuples(outputs[stage], "source", "text"):
            word_counts[source] += len(split_words(text))
    assert after.total() == pytest.approx(before.total(), abs=len(before))
    assert after["c"] > 1.4 * before["c"]


def test_packing_preserves_token_counts_of_mixed_corpus(outputs, plain_ids):
    mixed_counts, packed_counts = Counter(), Counter()
    for doc_id, text in collect_tuples(outputs["mix_sources"], "doc_id", "text"):
        mixed_counts[doc_id] += len(plain_ids(text)) + 1
    for doc_id, token_bytes in collect_tuples(
        outputs["packing"], "doc_id", "token_ids"
    ):
        packed_counts[doc_id] += len(token_bytes) // 4
    assert packed_counts == mixed_counts


def test_stages_preserve_nested_metadata_without_broadcast_joins(
    shuffling_spark, tmp_path
):
    data_dir = write_tables(shuffling_spark, tmp_path, CLEAN + JUNK)
    docs = documents(shuffling_spark, CLEAN + JUNK).selectExpr(
        "*", "map('id', doc_id) as `a.b`"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(shuffling_spark, docs, data_dir))
    assert set(collect_tuples(docs.selectExpr("`a.b`['id'] = doc_id"))) == {(True,)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_tables(spark, tmp_path, []), f"{tmp_path}/packed"])
    assert spark.read.parquet(f"{tmp_path}/packed").isEmpty()
