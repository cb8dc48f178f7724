"""Tests for license detection, which ranks templates by compression and disambiguates them with a word-level diff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, read_sample_rows
from wattledger.llm import queries
from wattledger.llm.license_templates import TEMPLATES, LicenseTemplate
from wattledger.llm.licenses import LicenseScanner, scan_licenses

SCANNER = LicenseScanner()
NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}


@pytest.mark.parametrize("n_words", [0, 200])
def test_each_template_matches_only_its_own_license(n_words):
    for seed, template in enumerate(TEMPLATES):
        text = f"{generate_text(seed, n_words)}\n{template.text.upper()}\n{generate_text(-seed, n_words)}"
        assert [
            (finding.license, finding.similarity) for finding in SCANNER.scan(text)
        ] == [(template.license, 1)]


def test_edited_license_ranks_its_template_first_and_reports_word_diff():
    template_index, template = next(
        (n, t) for n, t in enumerate(TEMPLATES) if t.license == "MIT"
    )
    text = "é " + template.text.replace("merge, ", "").replace(
        "any person", "any kind person"
    ).replace("\n", "\n * ")
    assert SCANNER.rank_templates(text.lower().split())[0][1] == template_index
    [finding] = SCANNER.scan(text)
    assert (finding.start, finding.end) == (2, len(text) - 1)
    assert (finding.missing_words, finding.added_words) == (["merge"], ["kind"])


@pytest.mark.parametrize(
    "text",
    [
        "She renewed her driving license under the old rules.",
        "Some rights reserved.",
        "This is not released under the MIT License.",
        "GNU General Public License, version 7",
        "Apache License, Version 1.1",
    ],
)
def test_rejects_near_misses(text):
    assert SCANNER.scan(text) == []


def test_custom_template_matches_without_license_keywords():
    scanner = LicenseScanner(
        [
            LicenseTemplate(
                "LicenseRef-House", "reserved", "For internal circulation among staff"
            )
        ]
    )
    [finding] = scanner.scan("NB: for internal circulation among staff!")
    assert finding.license == "LicenseRef-House"


def test_handles_edge_case_rows_and_long_texts_with_many_notices(spark):
    long_text = " ".join(
        f"{generate_text(n, 20)} {notice}" for n in range(40) for notice in NOTICES
    )
    long_text += f"{generate_text(1, 200_000)} CC0 1.0"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    actual = (
        scan_licenses(corpus(spark, rows).withColumn("licenses", F.lit(1)))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in actual[2:]] == [([], None, [])] * len(EDGE_CASE_TEXTS)
    assert actual[0] == actual[1] and len(actual[0].findings) == 201
    assert (actual[0].licenses, actual[0].license_family) == (
        sorted([*NOTICES.values(), "CC0-1.0"]),
        "reserved",
    )
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_query_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    expected = {
        row["doc_id"]: sorted(
            license_id
            for notice, license_id in NOTICES.items()
            if notice in row["text"]
        )
        for row in read_sample_rows(sf_dir, "documents")
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, sf_dir).collect()
    } == expected
