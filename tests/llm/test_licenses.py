"""Test license scanning against a brute-force search, and SPDX expressions against known results."""

import re

import pytest

from fareledger.llm.corpus import read_table
from fareledger.llm.license_terms import LICENSE_CATEGORIES, evaluate_spdx_expression
from fareledger.llm.licenses import scan_licenses
from fareledger.llm.queries import license_report
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values

BASE_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
REPORT_COLUMNS = [
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
]


def brute_force_license_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for phrase, label in BASE_LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    match_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *match_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_base_phrases_match_consecutive_words_at_any_position(
    spark, medium_data, tmp_path
):
    texts = [
        "MIT License",
        "# Apache\n# _LICENSE_ mit-license mit license",
        "submit license, mit licenses, émit license, mit license",
        "GNU Lesser General Public License",
        f"{random_text(1, 300_000)} general public license",
        "mit license " * 20_000,
    ]
    sample_rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    rows = with_edge_case_rows([*enumerate(texts, start=-10), *sample_rows])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = license_report(spark, str(tmp_path))
    assert values(report_df, *REPORT_COLUMNS) == sort_nulls_first(
        brute_force_license_report(*row) for row in rows
    )
    for base_labels, labels, score in values(
        report_df, "base_labels", "labels", "score"
    ):
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("MIT", "permissive"),
        ("MIT OR GPL-3.0-only", "permissive"),
        ("MIT AND GPL-2.0+", "copyleft"),
        ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", "permissive"),
        ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", "restricted"),
        ("ISC AND GPL-2.0 WITH Classpath-exception-2.0", "weak_copyleft"),
        ("GPL-2.0 WITH Some-exception", "copyleft"),
        ("CC0-1.0 */ other text (", "public_domain"),
        ("LicenseRef-Own AND MIT", "unknown"),
        ("MITNFA", "unknown"),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, "permissive", id="deep"),
    ],
)
def test_spdx_expressions_follow_operator_precedence(expression, terms):
    assert LICENSE_CATEGORIES[evaluate_spdx_expression(expression).strictness] == terms


@pytest.mark.parametrize(
    "text", ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT OR ISC) WITH X"]
)
def test_malformed_spdx_expressions_return_none(text):
    assert evaluate_spdx_expression(text) is None


def test_spdx_tags_and_license_notices_set_labels_and_terms(spark):
    rows = [
        (1, "é // SPDX-License-Identifier: (MIT OR GPL-2.0)\nAND more prose"),
        (2, "SPDX-License-Identifier: ISC SPDX-License-Identifier: AGPL-3.0"),
        (3, "under the GNU Lesser General Public License"),
        (4, "SPDX-License-Identifier"),
        (5, "Licensed under CC BY-NC 4.0."),
        (6, None),
    ]
    assert values(
        scan_licenses(documents(spark, rows)), "doc_id", "labels", "terms"
    ) == [
        (1, ["gpl", "mit"], "permissive"),
        (2, ["agpl", "isc"], "copyleft"),
        (3, ["gpl", "lgpl"], "weak_copyleft"),
        (4, ["other"], "unknown"),
        (5, ["cc-by-nc"], "restricted"),
        (6, [], None),
    ]


def test_empty_input_returns_no_scan_results(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
