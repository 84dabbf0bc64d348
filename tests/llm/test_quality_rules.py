"""Tests for quality metrics against a brute-force reference and filtering of synthetic hosts."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cardsentry.llm import quality_rules, queries
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, split_words
from tests.support import to_multiset, collect_tuples


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def make_host_rows(
    host: str, first_id: int, n_passing: int, n_failing: int
) -> list[tuple]:
    return [
        (first_id + n, generate_prose((host, n), 60 if n < n_passing else 5), host)
        for n in range(n_passing + n_failing)
    ]


ROWS = [
    *(row for n in range(8) for row in make_host_rows(f"fair{n}", 100 * n, 50 - n, n)),
    *make_host_rows("spam", 1000, 6, 74),
    *make_host_rows("tiny", 2000, 1, 2),
    *make_host_rows("odd", 3000, 40, 0),
    *(
        (4000 + n, " ".join(random.Random(n).choices("abcde", k=40 + n)), None)
        for n in range(40)
    ),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def judged(shuffling_spark):
    return quality_rules.evaluate_documents(documents(shuffling_spark, ROWS)).toArrow()


def test_metrics_match_brute_force_reference(judged):
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in ROWS]
    assert to_multiset(
        judged, "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed"
    ) == to_multiset(expected)


def test_host_rejection_requires_sufficient_evidence(judged):
    for host, base_failed, is_kept in collect_tuples(
        judged, "host", "base_failed", "kept"
    ):
        assert is_kept == (not base_failed and host != "spam")


def test_failure_rate_shrinkage_is_stronger_for_small_hosts(judged):
    rates = dict(collect_tuples(judged, "host", "host_failure_rate"))
    assert 2 / 3 - rates["tiny"] > 5 * (74 / 80 - rates["spam"]) > 0
    assert rates[None] is None


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    hosts = spark.createDataFrame(pa.table({"documents": sizes, "failures": failures}))
    assert quality_rules.estimate_beta_prior(hosts) == pytest.approx(
        (0.2, 15), rel=0.15
    )


def test_drop_rejected_returns_accepted_rows_with_all_columns(spark, judged):
    docs = documents(spark, ROWS)
    filtered = quality_rules.drop_rejected(docs).toArrow()
    assert filtered.column_names == docs.columns
    assert to_multiset(filtered, "doc_id") == to_multiset(
        judged.filter(judged["kept"]), "doc_id"
    )
    assert not to_multiset(filtered) - to_multiset(docs)


def test_extract_domain_normalizes_url_variants(spark):
    # These URLs and credentials are fake.
    domains = {
        "https://WWW.Example.org:8080/a?b=c@d#e": "example.org",
        " http://user:secret@example.org./": "example.org",
        "example.org/path//more": "example.org",
        "//blog.example.org?from=http://other.example": "blog.example.org",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "file:///notes.txt": None,
        "": None,
        None: None,
    }
    urls = spark.createDataFrame(pa.table({"url": list(domains)}))
    assert (
        dict(collect_tuples(urls.select("url", quality_rules.extract_domain("url"))))
        == domains
    )


def test_pages_are_evaluated_by_url_domain(spark, judged):
    pages = [
        (n, text, host and f"https://{host}.example/{n}") for n, text, host in ROWS
    ]
    actual = quality_rules.evaluate_documents(
        documents(spark, pages), host=quality_rules.extract_domain("source")
    )
    assert to_multiset(actual, "doc_id", "kept") == to_multiset(
        judged, "doc_id", "kept"
    )


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.evaluate_documents(documents(spark, [])).isEmpty()


def test_host_filtering_matches_reference_sql(spark, judged):
    conn = duckdb.connect().register("documents", documents(spark, ROWS[:-7]).toArrow())
    expected = conn.sql(queries.RULE_VERDICTS_SQL).to_arrow_table()
    assert not to_multiset(expected) - to_multiset(judged, *expected.column_names)


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.RULE_VERDICTS_SQL).to_arrow_table()
    actual = queries.rule_results(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
