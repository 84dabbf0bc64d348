"""Tests for the license scanner on unseen notice wordings and hard negatives."""

from __future__ import annotations

import pytest

from cardsentry.llm import licenses, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
)
from tests.support import read_rows, collect_tuples

# Synthetic notices whose wording is not in the classifier's training data.
NOTICES = {
    "We publish these scripts under the MIT licence, so help yourself.": "MIT",
    "Copyright 2020 Acme. All rights reserved. Provided under the Apache\nLicense 2.0.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Copying is governed by version 2 of the GNU General Public License.": "GPL",
    "The library comes under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is free software (GNU Affero General Public License).": "AGPL",
    "Photo by A. Person, CC BY-SA 3.0, cropped.": "CC-BY-SA",
    "Figure reused with thanks (CC BY 4.0).": "CC-BY",
    "Slides: Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "This is free and unencumbered software released into the public domain.": "public-domain",
    "© 2024 Acme Corporation. ALL RIGHTS RESERVED.": "rights-reserved",
}
HARD_NEGATIVES = (
    "You need a fishing license for this lake.",
    "Mit der Lizenz ist das so eine Sache.",
    "This work is licensed under the Acme Evaluation License.",
    "The general was released from public duties.",
    "Apache helicopters flew over the reserved area.",
)


def embed_in_prose(seed: int, notice: str) -> str:
    return f"{generate_prose(seed, 80)}\n{notice}\n\n{generate_prose(-seed, 40)}"


ROWS = [
    *(
        (n, embed_in_prose(n, text))
        for n, text in enumerate([*NOTICES, *HARD_NEGATIVES])
    ),
    (100, "Released under the MIT License.\nData: CC BY-NC 4.0."),
    (101, f"{generate_prose(101, 100_000)}\nReleased under the MIT License."),
    (
        102,
        "Copyright Acme.\nAll rights reserved.\n\nShared under the BSD 3-Clause License.",
    ),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(documents(spark, ROWS), max_paragraphs=500)


@pytest.fixture(scope="module")
def scanned(spark, model):
    rows = licenses.scan_documents(documents(spark, ROWS), model).collect()
    assert len(rows) == len({row[0] for row in ROWS})
    return {row.doc_id: row for row in rows}


def test_detects_licenses_with_unseen_wording(scanned):
    assert [scanned[n].licenses for n in range(len(NOTICES))] == [
        [name] for name in NOTICES.values()
    ]


def test_hard_negatives_and_edge_cases_are_unknown(scanned):
    negative_ids = range(len(NOTICES), len(NOTICES) + len(HARD_NEGATIVES))
    for doc_id in [*negative_ids, *(row[0] for row in make_edge_case_rows())]:
        assert scanned[doc_id][1:4] == (licenses.UNKNOWN, [], None)


def test_most_restrictive_license_takes_precedence(scanned):
    assert (scanned[100].license, scanned[100].licenses) == (
        "CC-BY-NC",
        ["CC-BY-NC", "MIT"],
    )


def test_detects_multiple_licenses_in_one_paragraph(spark, model):
    # Synthetic notices that name more than one license.
    notices = {
        "Licensed under either the Apache License, Version 2.0 or the MIT license.": "Apache MIT",
        "Code is released under the MIT License, and the data under CC BY-NC 4.0.": "CC-BY-NC MIT",
        "Text: CC BY 4.0. Images: CC BY-ND 4.0. Scripts: BSD License.": "CC-BY-ND CC-BY BSD",
        "Take the GNU General Public License or the GNU Lesser General Public License.": "GPL LGPL",
        "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */": "GPL MIT",
        "# SPDX-License-Identifier: MIT AND BSD-2-Clause AND MPL-2.0": "MPL BSD MIT",
    }
    docs = documents(
        spark, [(n, embed_in_prose(n, text)) for n, text in enumerate(notices)]
    )
    actual = sorted(
        collect_tuples(licenses.scan_documents(docs, model), "doc_id", "licenses")
    )
    assert [" ".join(names) for _, names in actual] == list(notices.values())


def test_explicit_license_overrides_rights_reserved(scanned):
    assert (scanned[102].license, scanned[102].licenses) == (
        "BSD",
        ["BSD", "rights-reserved"],
    )


def test_detects_notice_at_end_of_long_document(scanned):
    assert (scanned[101].license, scanned[101].similarity) == ("MIT", 1)
    assert 0.9 < scanned[101].confidence < 1


def test_finds_notices_in_one_pass_without_shuffle(spark, model):
    notices = licenses.find_notices(
        documents(spark, [(1, "Hello.\nAll rights reserved.")]), model
    )
    assert collect_tuples(notices, "paragraph_no", "paragraph") == [
        (1, "All rights reserved.")
    ]
    assert "Exchange" not in get_executed_plan(notices)
    assert get_executed_plan(notices).count("ArrowEvalPython") == 1


def test_train_and_scan_handle_empty_corpus(spark):
    empty_docs = documents(spark, [])
    assert licenses.scan_documents(empty_docs, licenses.train(empty_docs)).isEmpty()


def test_query_detects_licenses_in_sample_data(spark, sample_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Licensed under the Apache License, Version 2.0.": "Apache",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "rights-reserved",
    }
    docs = read_rows(sample_dir, "documents")
    expected = {
        (doc["doc_id"], notices[line])
        for doc in docs
        for line in notices
        if line in doc["text"]
    }
    result = collect_tuples(
        queries.license_scan(spark, sample_dir), "doc_id", "licenses"
    )
    assert (
        {(doc_id, name) for doc_id, names in result for name in names}
        == expected
        != set()
    )
