"""Tests for license detection against known notices and a brute-force window search."""

import re

import pytest

from peershelf.llm.license_templates import TEMPLATES, LicenseTemplate
from peershelf.llm.licenses import find_licenses, plan_templates, summarise_licenses
from peershelf.llm.queries import declared_licenses
from tests.compare import values
from tests.llm.made_up import replace_random_words, prose


def make_shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def test_declared_licenses_match_sample_notices(spark, data_dir, corpus_sql, capsys):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                sorted(
                    license_id
                    for notice, license_id in notices.items()
                    if notice in row["text"]
                )
            ),
        )
        for row in corpus_sql("FROM documents ORDER BY doc_id").to_pylist()
    ]
    report_df = declared_licenses(spark, data_dir)
    assert values(report_df, "doc_id", "licenses") == expected and any(
        licenses for _, licenses in expected
    )
    report_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_matches_each_template_at_any_offset_without_confusing_similar_licenses(corpus):
    texts = [
        f"{prose(7 * n, n)}\n * {template.text.upper()} {prose(9, n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    matches = set(
        values(
            find_licenses(corpus(texts)),
            "doc_id",
            "license",
            "containment",
            "first_word",
        )
    )
    assert matches == {
        (n, template.license, 1.0, 7 * n) for n, template in enumerate(TEMPLATES)
    }


def test_versions_match_exactly_and_license_overrides_all_rights_reserved(corpus):
    # The copyright holders in these notices are fictional.
    bsd_notice = """Copyright (c) 2020, Example Works. All rights reserved.
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: * Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""
    third_clause = """* Neither the name of Example Works nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    format_gnu_notice = """This library is free software; you can redistribute it and/or modify it under the terms of the {0} as
        published by the Free Software Foundation; either version {1} of the License, or any later version. It is
        distributed in the hope that it will be useful. See the {0} for more details.""".format
    notices = {
        "GNU Affero General Public License, version 1": ("AGPL-1.0", "copyleft"),
        "GNU Lesser General Public License, version 2.0": ("LGPL-2.0", "copyleft"),
        "GNU Lesser General Public Licence v2.1.": ("LGPL-2.1", "copyleft"),
        "GNU General Public License v3.0": ("GPL-3.0", "copyleft"),
        "GNU General Public License, version 2.1": ("LicenseRef-GPL", "copyleft"),
        format_gnu_notice("GNU Lesser General Public License", "2.1"): (
            "LGPL-2.1",
            "copyleft",
        ),
        format_gnu_notice("GNU General Public License", "4"): (
            "LicenseRef-GPL",
            "copyleft",
        ),
        "GPLv3": ("GPL-3.0", "copyleft"),
        "AGPLv3+": ("AGPL-3.0", "copyleft"),
        "License: MIT": ("MIT", "permissive"),
        "CC BY-NC 2.0": ("CC-BY-NC-2.0", "restricted"),
        "Creative Commons Attribution Non-Commercial Share Alike 2.5": (
            "CC-BY-NC-SA-2.5",
            "restricted",
        ),
        "Creative Commons Attribution-NoDerivs 7.0": (
            "LicenseRef-CC-BY-ND",
            "restricted",
        ),
        "SPDX-License-Identifier: EPL-2.0": ("EPL-2.0", "copyleft"),
        "SPDX-License-Identifier: EPL-2.5": ("NOASSERTION", "unknown"),
        "Served by Apache 2.0": ("", "undeclared"),
        bsd_notice: ("BSD-2-Clause", "permissive"),
        bsd_notice + third_clause: ("BSD-3-Clause", "permissive"),
        "Copyright Example Works. All rights reserved.": (
            "LicenseRef-All-Rights-Reserved",
            "restricted",
        ),
    }
    docs_df = corpus(notices)
    summary = values(
        summarise_licenses(docs_df, find_licenses(docs_df)),
        "doc_id",
        "licenses",
        "terms",
    )
    assert [row[1:] for row in summary] == list(notices.values())


def test_lsh_banding_matches_brute_force_search(corpus):
    templates = [
        LicenseTemplate(f"L{seed}", "permissive", prose(length, seed))
        for seed, length in enumerate([20, 60, 150])
    ]
    texts = [
        f"{prose(seed, 100 + seed)} {replace_random_words(template.text, seed % 15, seed)} {prose(50, 200 + seed)}"
        for seed in range(60)
        for template in templates
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        template_shingles = set(make_shingles(templates[doc_id % 3].text))
        n_matched = len(template_shingles & set(make_shingles(text)))
        if 5 * n_matched >= 4 * len(template_shingles):
            expected.append((doc_id, doc_id % 3, n_matched))
    assert 30 < len(expected) < 150
    assert (
        values(
            find_licenses(corpus(texts), templates), "doc_id", "template", "n_matched"
        )
        == expected
    )


@pytest.mark.parametrize("band_rows", [1, 2])
def test_band_counts_bound_false_negative_rate(spark, band_rows):
    plan_df = plan_templates(spark, TEMPLATES, 80, band_rows, 1e-4)
    plan = values(plan_df, "least_similarity", "n_bands", "stride", "span")
    assert len(plan) == len(TEMPLATES)
    assert all(
        (1 - min_similarity**band_rows) ** n_bands <= 1e-4 and stride > span
        for min_similarity, n_bands, stride, span in plan
    )


def test_handles_edge_case_rows_scattered_words_and_long_text(corpus):
    mixed_notice = "Released under the MIT license. Logo: all rights reserved."
    scattered_notice = (
        f"GNU General Public {prose(99, 1)} General Public License version 3"
    )
    long_text = f"{prose(400_000, 2)} CC BY-SA 4.0"
    docs_df = corpus(
        [
            (1, None),
            (2, ""),
            (None, "CC0 1.0 Universal"),
            (4, mixed_notice),
            (4, mixed_notice),
            (5, scattered_notice),
            (6, long_text),
        ]
    )
    matches_df = find_licenses(docs_df)
    assert values(matches_df, "doc_id", "first_word") == [
        (None, 0),
        (4, 3),
        (4, 6),
        (6, 400_000),
    ]
    assert values(
        summarise_licenses(docs_df, matches_df).where("doc_id IS NOT NULL"),
        "doc_id",
        "n_matches",
        "terms",
    ) == [
        *[
            (1, 0, "undeclared"),
            (2, 0, "undeclared"),
            (4, 1, "permissive"),
            (4, 1, "permissive"),
        ],
        *[(5, 0, "undeclared"), (6, 1, "copyleft")],
    ]


def test_empty_corpus_or_templates_return_no_matches(corpus):
    assert find_licenses(corpus([])).isEmpty()
    assert find_licenses(corpus(["All rights reserved"]), []).isEmpty()
