"""Tests for license family classification on held-out notices. The notices are synthetic."""

from __future__ import annotations

import pytest

from fillbook.llm import queries
from fillbook.llm.licenses import UNKNOWN_LICENSE, scan_licenses, train_license_model
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    table,
    write_corpus,
)

HELD_OUT = {
    "The code in this repository is provided under the MIT licence.": "MIT",
    "All samples are made available under the Apache License 2.0 unless noted.": "Apache",
    "Use of this source code is governed by a BSD 3-Clause license.": "BSD",
    "You may copy it under the GNU General Public License (version 2 or later).": "GPL",
    "The bindings are covered by the GNU Lesser General Public License.": "LGPL",
    "Our server is published under the GNU Affero General Public License.": "AGPL",
    "This manual is covered by the GNU Free Documentation License.": "GFDL",
    "These files fall under the Mozilla Public License 2.0.": "MPL",
    "Photo by A. Person, CC BY-SA 4.0": "CC-BY-SA",
    "Figures may be shared under CC BY-NC-SA 4.0 with credit.": "CC-BY-NC",
    "This article is licensed under CC BY 4.0 by its authors.": "CC-BY",
    "The data set is released under CC0 1.0 Universal.": "Public-Domain",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "Proprietary",
    "She got her driving license under difficult conditions.": UNKNOWN_LICENSE,
    "The general was released to the public on Monday.": UNKNOWN_LICENSE,
    "Students at MIT wrote version 2.0 of the program.": UNKNOWN_LICENSE,
    "Licensed under the Purple Giraffe License.": UNKNOWN_LICENSE,
    "We reserved a table for all of them.": UNKNOWN_LICENSE,
}
WRAPPED_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any\n"
    "purpose with or without fee is hereby granted, provided that the above\n"
    "copyright notice and this permission notice appear in all copies."
)


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [random_prose(seed, 40) for seed in range(300)])
    )


def test_classifies_held_out_notices(spark, model):
    scanned = scan_licenses(documents(spark, list(HELD_OUT)), model)
    assert (
        dict(zip(HELD_OUT, collect_by_id(scanned, "license"), strict=True)) == HELD_OUT
    )
    assert "Python" not in get_physical_plan(scanned)


def test_plain_and_edge_case_texts_have_unknown_license(spark, model):
    texts = [*EDGE_CASE_TEXTS, *(random_prose(seed, 200) for seed in range(1000, 1100))]
    assert set(
        collect_by_id(scan_licenses(documents(spark, texts), model), "license")
    ) == {UNKNOWN_LICENSE}


def test_finds_all_notices_in_long_text(spark, model):
    body = random_prose(1, 30_000)
    text = f"All rights reserved.\n{body}\nSee also: released under the MIT License."
    (notices,) = collect_by_id(
        scan_licenses(documents(spark, [text]), model), "notices"
    )
    actual = [
        (notice["paragraph"], notice["family"], notice["confirmed"])
        for notice in notices
    ]
    assert actual == [(0, "Proprietary", True), (body.count("\n") + 2, "MIT", True)]
    assert all(0.8 < notice["probability"] <= 1 for notice in notices)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    garbled = "Permission is hereby granted, free of charge, to some"
    (row,) = scan_licenses(documents(spark, [garbled]), model).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MIT", False)
    ]
    assert row.license == UNKNOWN_LICENSE


def test_detects_license_in_hard_wrapped_paragraph(spark, model):
    text = "intro\n\n# Redistributions of source code\n# must retain the above\n# copyright notice"
    scanned = scan_licenses(documents(spark, [text]), model, paragraph_break=r"\n\s*\n")
    assert collect_by_id(scanned, "license") == ["BSD"]


def test_license_scan_finds_wrapped_notices_and_counts_each_once(spark, tmp_path):
    texts = [
        f"intro\n\n{WRAPPED_GRANT}\n\nend",
        "intro\nReleased under the MIT License.\nend",
    ]
    scanned = queries.license_scan(spark, write_corpus(tmp_path, table(texts)))
    assert_rows(
        scanned.select("doc_id", "license", "n_confirmed"),
        [(0, "ISC", 1), (1, "MIT", 1)],
    )


def test_single_line_notice_does_not_mask_wrapped_notice(spark, model):
    text = f"intro\n\n \n{WRAPPED_GRANT}\nAll rights reserved.\n\nReleased under the MIT License."
    scanned = scan_licenses(documents(spark, [text, text.replace("\n", "\r\n")]), model)
    for notices in collect_by_id(scanned, "notices"):
        actual = [
            (notice["paragraph"], notice["family"])
            for notice in notices
            if notice["confirmed"]
        ]
        assert actual == [(3, "ISC"), (6, "Proprietary"), (8, "MIT")]
