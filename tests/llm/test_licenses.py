"""Tests for license notice detection and SPDX expression evaluation."""

import re

import pytest

from siltworks.llm.license_expressions import evaluate
from siltworks.llm.licenses import scan_licenses
from siltworks.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    read_corpus_table,
)

BASE_LICENSE_BY_PHRASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", {"mit"}, 0.2),
        ("GPL-3.0-or-later OR BSD-3-Clause */ and more", {"gpl", "bsd"}, 0.2),
        ("CC0-1.0 or MIT and AGPL-3.0", {"cc0", "mit", "agpl"}, 0.0),
        ("(CC0-1.0 OR MIT) AND AGPL-3.0", {"cc0", "mit", "agpl"}, 0.7),
        ("MIT AND GPL-2.0+ WITH Classpath-exception-2.0", {"mit", "gpl"}, 0.4),
        (
            "Apache-2.0 WITH LLVM-exception OR CC-BY-NC-SA-4.0",
            {"apache", "cc-by-nc-sa"},
            0.2,
        ),
        ("LicenseRef-Own WITH Some-exception", {"unknown"}, 1.0),
        ("MIT) or GPL-2.0", {"mit"}, 0.2),
        ("MIT\nAND GPL-2.0", {"mit"}, 0.2),
        pytest.param("(" * 50_000 + "ISC" + ")" * 50_000, {"isc"}, 0.2, id="deep"),
        *(
            (malformed, {"unknown"}, 1.0)
            for malformed in (
                "",
                "MIT OR",
                "(MIT",
                "AND MIT",
                "()",
                "MIT WITH (a OR b)",
            )
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, restriction):
    assert evaluate(expression) == (labels, restriction)


def test_combines_tags_and_notices_and_scores_by_longest_match(spark):
    texts = [
        "/* SPDX-License-Identifier: GPL-2.0 OR MIT */",
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: 0BSD SPDX-License-Identifier: (MPL-2.0)\nTous droits réservés",
        "ends in cc",
        "by the next text",
        "acc by, cc bye, cc\N{EN DASH}by",
        "SPDX-License-Identifier",
    ]
    actual = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts, "labels", "n_words").coalesce(1))
    )
    assert [(row.labels, row.restriction) for row in actual] == [
        (["gpl", "mit"], 0.2),
        (["gpl", "lgpl"], 0.4),
        (["0bsd", "mpl", "reserved"], 1.0),
        *[([], 0.0)] * 3,
        (["unknown"], 1.0),
    ]


def test_report_matches_brute_force_search(spark, corpus, tmp_path):
    texts = [
        row["text"] for row in read_corpus_table(corpus, "documents")
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "CC-BY cc\n\nBY_cc cc by",
        "é ALL rights... Reserved; General Public License" * 3000,
    ]
    make_documents_df(spark, texts, "score").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for text, row in zip(
        texts, collect_sorted_by_id(license_report(spark, tmp_path)), strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSE_BY_PHRASE.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
