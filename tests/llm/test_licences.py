import pytest

from featurelab.llm.corpus import load
from featurelab.llm.licence_scan import scan_licences, train_licence_model
from featurelab.llm.queries import document_licences
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.support import collect_records

# Synthetic notices and their expected licences. None matches a template exactly.
NOTICES = {
    "This library is released under the MIT license; see the file COPYING.": ["MIT"],
    "# Licensed under the Apache License,\n# Version 2.0, by its authors.": ["Apache"],
    "This tool is distributed under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "The code is available under the GNU General Public License, version 3 or later.": [
        "GPL"
    ],
    "Photos are licensed under CC BY-NC 4.0.\nCopyright 2020. ALL RIGHTS RESERVED.": [
        "CC-BY-NC",
        "proprietary",
    ],
    "Text is available under CC BY-SA 3.0 unless noted.": ["CC-BY-SA"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "He lost his driving license in Apache County.": [],
    "The bird was released under the old bridge.": [],
    "The tickets are sold by ND Rail.": [],
    "Licensed under the Imaginary Frog License.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(make_documents_df(spark, []))


def test_detects_reworded_notices_without_false_positives(spark, model):
    actual = collect_by_id(
        scan_licences(make_documents_df(spark, enumerate(NOTICES)), model)
    )
    assert {
        text: actual[doc_id]["licences"] for doc_id, text in enumerate(NOTICES)
    } == NOTICES
    assert all(
        row["licence"] in (row["licences"] or ["unknown"]) for row in actual.values()
    )


def test_locates_notice_at_end_of_long_document(spark, model):
    text = "Un été ordinaire.\n" * 30_000 + "Released under the MIT License."
    [row] = collect_records(scan_licences(make_documents_df(spark, [(1, text)]), model))
    [finding] = row["findings"]
    paragraph = text.encode()[finding["start"] :][: finding["length"]]
    assert paragraph == b"Released under the MIT License."
    assert finding["similarity"] == pytest.approx(1) and row["probability"] > 0.9


def test_edge_case_rows_have_unknown_licence(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")]
    actual = collect_records(scan_licences(make_documents_df(spark, rows), model))
    predictions = [(row["licence"], row["probability"]) for row in actual]
    assert predictions == [("unknown", None)] * len(rows)
    assert collect_records(scan_licences(make_documents_df(spark, []), model)) == []


def test_detected_licences_match_declared_licences(spark, medium_dir):
    markers = {
        "Apache": "the Apache License",
        "CC-BY-NC": "under CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "the MIT License",
        "proprietary": "All rights reserved",
    }
    actual = collect_by_id(document_licences(spark, medium_dir))
    declared = {
        (doc_id, family)
        for doc_id, row in collect_by_id(load(spark, medium_dir, "documents")).items()
        for family, marker in markers.items()
        if marker in row["text"]
    }
    detected = {
        (doc_id, family) for doc_id, row in actual.items() for family in row["licences"]
    }
    assert len(declared) > 20 and detected == declared
