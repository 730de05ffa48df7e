"""Test license scanning on notices the classifier wasn't trained on. Copyright holders and notices are synthetic."""

import pytest

from starmill.llm.jobs import license_report
from starmill.llm.license_model import LicenseModel
from starmill.llm.licenses import scan_licenses, train_license_model
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, to_tuples

HELD_OUT_LICENSE_CASES = {
    "# Widgetry is released under the Apache License 2.0, like its plugins": "Apache",
    "(c) 2011 Example Ltd. DISTRIBUTED UNDER THE MIT LICENSE": "MIT",
    " * spdx-license-identifier: bsd-3-clause": "BSD",
    "Our firmware is licensed under the GNU General Public License version 2 only.": "GPL",
    "The bindings are distributed under the GNU Lesser General Public License.": "LGPL",
    "The server part is released under the GNU Affero General Public License.": "AGPL",
    "These files are licensed under the Mozilla Public License v2.0 (v. 2.0)": "MPL",
    "Photo by A. Person, licensed under CC BY 4.0": "CC-BY",
    "Map tiles are distributed under CC BY-SA 4.0 by their makers.": "CC-BY-SA",
    "The podcast is released under CC BY-ND 4.0.": "CC-BY-ND",
    "All recipes here are licensed under CC BY-NC-SA 4.0!": "CC-BY-NC",
    "The dataset is released under CC0 1.0.": "public-domain",
    "© 1999 Example Press. All Rights Reserved": "proprietary",
    "Licensed under the Example Corp Shared Source Terms.": "unknown",
    "They lost their fishing license under the bridge.": "unknown",
    "An Apache helicopter flew over the MIT campus.": "unknown",
    "Rights of way are reserved for all residents.": "unknown",
}


@pytest.fixture(scope="module")
def model() -> LicenseModel:
    return LicenseModel.train(
        [generate_text(seed, 5 + seed % 30) for seed in range(300)]
        + ["All rights reserved."] * 300
    )


def test_held_out_accuracy_exceeds_threshold(model):
    assert model.held_out["examples"] > 1000 and model.held_out["accuracy"] > 0.98


def test_classifies_unseen_notices_and_labels_near_misses_unknown(spark, model):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\n{notice}\n")
        for doc_id, notice in enumerate(HELD_OUT_LICENSE_CASES)
    ]
    scanned = scan_licenses(documents(spark, rows), model).collect()
    assert [row.license for row in scanned] == list(HELD_OUT_LICENSE_CASES.values())
    findings = [finding for row in scanned for finding in row.findings]
    assert all(
        f.paragraph == 1 and model.min_probability <= f.probability <= 1
        for f in findings
    )


def test_prediction_requires_template_confirmation(spark, model):
    text = "affero, agpl: gnu affero general public\nReleased under the MIT License.\nAll rights reserved."
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert [(f.family, f.confirmed) for f in row.findings] == [
        ("AGPL", False),
        ("MIT", True),
        ("proprietary", True),
    ]
    assert row.license == "MIT"


def test_preserves_columns_of_edge_case_rows_and_scans_long_texts_in_full(spark, model):
    docs = documents(
        spark,
        [*make_edge_case_rows(), (9, generate_text(9, 300_000) + "\nLicense: MIT")],
    )
    scanned = scan_licenses(docs.withColumn("license", docs.doc_id), model)
    assert_same_rows(scanned.drop("findings", "license"), docs)
    assert to_tuples(
        scanned.where("size(findings) > 0").select("doc_id", "license")
    ) == [(9, "MIT")]


def test_trains_model_on_empty_input(spark):
    empty_docs = documents(spark, [])
    assert to_tuples(scan_licenses(empty_docs, train_license_model(empty_docs))) == []


def test_license_report_detects_notices_in_documents(spark, medium_dir):
    family_by_keyword = {
        "Apache": "Apache",
        "MIT L": "MIT",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights reserved": "proprietary",
    }

    def get_expected_license(text: str) -> str:
        matches = [
            (text.find(keyword), family)
            for keyword, family in family_by_keyword.items()
            if keyword in text
        ]
        return min(matches)[1] if matches else "unknown"

    expected = [
        (doc_id, get_expected_license(text))
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert len({family for _, family in expected}) == 6
    assert_same_rows(license_report(spark, medium_dir).drop("findings"), expected)
