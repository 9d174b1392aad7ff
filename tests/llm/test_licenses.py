import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from wardscore.llm.licenses.alignment import GAP, MATCH, MISMATCH, align
from wardscore.llm.licenses.catalogue import TEMPLATES, Template
from wardscore.llm.licenses.scan import TemplateIndex, scan_licenses
from wardscore.llm.licenses.winnowing import GRAM, WINDOW, NormalizedText
from wardscore.llm.queries import license_matches

INDEX = TemplateIndex(TEMPLATES)
MIT = next(template.text for template in TEMPLATES if template.license == "MIT")


def find_licenses(text: str) -> list[tuple[str, str]]:
    return [
        (match.license, text[match.start : match.end])
        for match in INDEX.search(text, 0.6)
    ]


@given(st.text("abé1", min_size=GRAM + WINDOW - 1), st.text(), st.text())
def test_long_common_substring_shares_a_fingerprint(passage, prefix, suffix):
    assert set(NormalizedText(passage).fingerprints()[0]) & set(
        NormalizedText(prefix + passage.upper() + suffix).fingerprints()[0]
    )


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_finds_optimal_local_alignment(template, text):
    dp = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal_score = dp[i][j] + (MATCH if a == b else MISMATCH)
            dp[i + 1][j + 1] = max(
                0, diagonal_score, dp[i][j + 1] + GAP, dp[i + 1][j] + GAP
            )
    score, pairs = align(template, text, 0, 12)
    assert score == max(map(max, dp))
    assert all(template[i] == text[j] for i, j in pairs)


def test_each_template_matches_only_its_own_license_with_full_coverage():
    for template in TEMPLATES:
        [match] = INDEX.search(f"{prose(1, 9)} 😀\n{template.text}\n{prose(2, 9)}", 0.6)
        assert (match.license, match.coverage) == (template.license, 1.0)


def test_edits_reduce_coverage_but_preserve_span():
    words = MIT.split()
    edited = " ".join(
        [*words[:40], "Example", "Corp", *words[40:90], *words[100:]]
    ).replace("Software", "Work")
    text = f"{prose(3)}\n# " + edited.replace(", ", ",\n# ") + f"\n{prose(4)}"
    [match] = INDEX.search(text, 0.6)
    assert match.license == "MIT" and 0.85 < match.coverage < 0.95
    assert (match.start, match.end) == (
        text.index("Permission"),
        text.rindex("SOFTWARE") + len("SOFTWARE"),
    )


def test_each_occurrence_has_its_own_span():
    text = "😀 All rights reserved. " * 2000 + "released UNDER the\nMIT license"
    expected = [("all-rights-reserved", "All rights reserved")] * 2000 + [
        ("MIT", "released UNDER the\nMIT license")
    ]
    assert find_licenses(text) == expected


def test_license_keywords_alone_do_not_match():
    assert (
        find_licenses(
            "Released under the Imaginary License. She studied at MIT and is licensed to drive."
        )
        == []
    )


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License",
            ["CC-BY-SA-3.0"],
        ),
        ("Photo licensed under CC BY-NC 2.5", ["CC-BY-NC-2.5"]),
        ("License: Apache License, Version 2.0", ["Apache-2.0"]),
        (
            "modify it under the terms of the GNU General Public License version 2 as published",
            ["GPL-2.0"],
        ),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991", ["LGPL-2.0"]),
        (
            "A talk compared the GNU General Public License, version 3 and the Apache License, Version 2.0.",
            [],
        ),
    ],
)
def test_matches_tags_headings_and_notices_but_not_mentions(text, licenses):
    assert [name for name, _ in find_licenses(text)] == licenses


def test_templates_dir_extends_catalogue(spark, tmp_path):
    (tmp_path / "House Rules-1.0.txt").write_text(prose(7, 200))
    rows = [(1, f"{prose(8)} {prose(7, 200)} All rights reserved."), (2, prose(9))]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    matches = license_matches(spark, str(tmp_path), templates_dir=str(tmp_path))
    assert_rows(
        matches.select("doc_id", "license_ids"),
        [(1, "House Rules-1.0,all-rights-reserved"), (2, "")],
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [(1, "Нельзя копировать без разрешения автора!"), *make_edge_case_rows()]
    templates = [Template("own", "нельзя копировать без разрешения")]
    result = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "licenses"), templates
    )
    expected = [(1, 32), *((doc_id, None) for doc_id, _ in make_edge_case_rows())]
    assert_rows(result.selectExpr("doc_id", "get(licenses, 0).end"), expected)
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_rejects_template_too_short_to_match():
    with pytest.raises(ValueError, match="too short"):
        TemplateIndex([Template("x", "free")])


def test_detects_license_notices_in_sample_data(spark, sample_dir):
    license_by_marker = {
        "Apache License": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
        "MIT License": "MIT",
    }
    license_by_marker["rights reserved"] = "all-rights-reserved"
    docs = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            ",".join(
                name for marker, name in license_by_marker.items() if marker in text
            ),
        )
        for doc_id, text in docs
    ]
    assert any(names for _, names in expected)
    assert_rows(
        license_matches(spark, sample_dir).select("doc_id", "license_ids"), expected
    )
