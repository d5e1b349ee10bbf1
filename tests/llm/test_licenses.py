"""Tests for license detection on held-out notice wordings. All examples are synthetic."""

import textwrap

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import edge_case_documents, prose, read_rows, table
from tillwright.llm import queries
from tillwright.llm.license_notices import TEMPLATES
from tillwright.llm.licenses import LicenseScanner

SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}
HELD_OUT_NOTICES = {
    "This project is licenced under the MIT licence - see the file for details.": "MIT",
    "# SPDX-License-Identifier: MIT": "MIT",
    "The code is available under the MIT license.": "MIT",
    "Widgets is released under the Apache License 2.0; you may not use it otherwise.": "Apache",
    "You can redistribute it under the terms of the GNU General Public License, version 2.": "GPL",
    "This library is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is provided under the GNU Affero General Public License v3.": "AGPL",
    "Distributed under the BSD 2-Clause License.": "BSD",
    "These files are subject to the Mozilla Public License, v. 2.0.": "MPL",
    "Offered under the Eclipse Public License v1.0, which accompanies it.": "EPL",
    "This article is under a Creative Commons Attribution 4.0 International licence.": "CC-BY",
    "Photo by A. Nobody, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "Figure 2 (CC BY-NC-ND 4.0)": "CC-BY-NC",
    "The author has dedicated this work to the public domain.": "public-domain",
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    f"{prose(1, 300)}. Released under the MIT License. {prose(2, 300)}": "MIT",
}
NON_LICENSE_TEXTS = [
    "She studied at MIT and got her pilot's license in the same year.",
    "The general public may use the commons under the terms of an old charter.",
    "Apache helicopters were released from service.",
    "Licensed under the Imaginary Community License, Version 7.",
    "All of the tables were reserved, and we knew our rights.",
    "The domain is public, and the software is free of charge.",
    "license " * 2_000,
]
WRAP_OPTIONS = {"break_long_words": False}


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner.train(table(spark, []))


def test_query_detects_sample_notices_without_python_udfs(spark, sample_dir, plan_of):
    expected = [
        (
            doc_id,
            sorted(
                {family for notice, family in SAMPLE_NOTICES.items() if notice in text}
            ),
        )
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.license_scan(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    plan = plan_of(result_df)
    assert "Python" not in plan and "RDD" not in plan and "UDF" not in plan


def test_detects_held_out_notices_without_false_positives(spark, scanner):
    texts = [*HELD_OUT_NOTICES, *NON_LICENSE_TEXTS]
    rows = scanner.scan(table(spark, list(enumerate(texts)))).collect()
    predictions = {texts[row.doc_id]: row.license for row in rows}
    assert {predictions[text] for text in NON_LICENSE_TEXTS} == {"unknown"}
    assert all(
        predictions[text] in (family, "unknown")
        for text, family in HELD_OUT_NOTICES.items()
    )
    assert sum(
        predictions[text] == family for text, family in HELD_OUT_NOTICES.items()
    ) >= 0.85 * len(HELD_OUT_NOTICES)


def test_handles_edge_case_rows_and_multiple_notices(spark, scanner, as_if_large):
    text = (
        f"{prose(3, 50_000)}\r\nAll rights reserved.\n\nLicensed under the ISC License"
    )
    rows = [*edge_case_documents(), *[(None, text)] * 7]
    results = scanner.scan(table(spark, rows, clashing=True)).collect()
    expected_unknown = [
        (doc_id, "unknown", None, [], []) for doc_id, _ in edge_case_documents()
    ]
    assert_same_rows([row for row in results if not row.notices], expected_unknown)
    licensed_rows = [row for row in results if row.notices]
    assert len(licensed_rows) == 7 and licensed_rows[0].licenses == [
        "ISC",
        "proprietary",
    ]
    notices = [
        (n.paragraph, n.family, n.template_share) for n in licensed_rows[0].notices
    ]
    assert notices == [(1, "proprietary", 1.0), (3, "ISC", 1.0)]
    assert licensed_rows[0].probability == max(
        n.probability for n in licensed_rows[0].notices
    )


def test_wrapped_notices_are_confirmed_once_at_any_width(spark, scanner):
    cases = [
        (
            family,
            sep.join(
                textwrap.wrap(max(TEMPLATES[family], key=len), width, **WRAP_OPTIONS)
            ),
        )
        for family in ("BSD", "MIT", "ISC", "LGPL", "CC-BY-NC")
        for width, sep in (
            (1, "\n"),
            (30, "\n\n"),
            (50, "\r\n * "),
            (72, "\n"),
            (80, "\n"),
        )
    ]
    texts = [f"{prose(4, 40)}\n{text}\n{prose(5, 40)}" for _, text in cases]
    rows = (
        scanner.scan(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in rows] == [[family] for family, _ in cases]
    assert all(
        [n.template_share for n in row.notices if n.confirmed] == [1.0] for row in rows
    )


def test_wrapped_notice_is_not_merged_with_adjacent_notices(spark, scanner):
    bsd_notice = textwrap.fill(TEMPLATES["BSD"][0], 70)
    multi_license_text = (
        f"All rights reserved.\n\n{bsd_notice}\nReleased under the MIT License."
    )
    texts = [multi_license_text, "\n".join(NON_LICENSE_TEXTS)]
    licensed, unknown = (
        scanner.scan(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    spans = [(n.family, n.paragraph, n.last_paragraph) for n in licensed.notices]
    assert spans == [("proprietary", 0, 0), ("BSD", 2, 4), ("MIT", 5, 5)]
    assert unknown.licenses == []


def test_license_is_unknown_without_template_match(spark, scanner):
    docs = table(spark, [(1, "The code is available under the MIT license.")])
    row = scanner.scan(docs, min_template_share=0.99).first()
    assert row.license == "unknown"
    assert [(n.family, n.confirmed) for n in row.notices] == [("MIT", False)]


def test_handles_empty_input(scanner, no_docs):
    assert not scanner.scan(no_docs).collect()
