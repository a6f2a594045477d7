"""Tests for detecting license notices embedded in synthetic text."""

import random
import textwrap

import pytest

from staycast.llm.license_templates import LicenseTemplate, build_standard_templates
from staycast.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    check_and_index_by_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def get_license_text(license_id):
    return next(
        template.wording
        for template in build_standard_templates()
        if template.license == license_id
    )


def test_detects_every_template_at_any_offset_without_false_positives(scanner):
    rng = random.Random(5)
    for template in build_standard_templates() * 12:
        prefix, suffix = (generate_text(rng, rng.randint(0, 40)) for _ in range(2))
        (finding,) = scanner.findings(f"{prefix}\n{template.wording}\n{suffix}")
        assert (finding.license, finding.start) == (template.license, len(prefix) + 1)
        assert (
            finding.saved_bytes > 0 and not finding.missing_words + finding.added_words
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("RELEASED UNDER THE TERMS OF THE MIT LICENCE", ["MIT"]),
        (
            "It is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "Under GPLv2; the pictures under CC BY-NC-SA 4.0.",
            ["GPL-2.0", "CC-BY-NC-SA-4.0"],
        ),
        (
            "Do not copy. All rights reserved. All rights reserved.",
            ["LicenseRef-All-Rights-Reserved"] * 2,
        ),
        ("This is not released under the MIT License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("She reserved a table and renewed her driving licence at MIT.", []),
    ],
)
def test_distinguishes_similar_notices(scanner, text, expected):
    assert [finding.license for finding in scanner.findings(text)] == expected


def test_detects_reworded_license_comment_and_reports_word_diff(scanner):
    reworded = " ".join(get_license_text("MIT").split()).replace(
        "any person", "any good individual"
    )
    (finding,) = scanner.findings(textwrap.indent(textwrap.fill(reworded, 50), " * "))
    assert (finding.license, finding.missing_words, finding.added_words) == (
        "MIT",
        ["person"],
        ["good", "individual"],
    )
    assert (
        scanner.findings(reworded.replace("hereby granted", "hereby not granted")) == []
    )


def test_ignores_clause_numbering(scanner):
    numbered = (
        get_license_text("BSD-3-Clause")
        .replace("met: ", "met:\n1. ")
        .replace("Neither", "\n3. Neither")
    )
    assert [finding.license for finding in scanner.findings(numbered)] == [
        "BSD-3-Clause"
    ]


def test_custom_templates_require_a_matching_cue():
    custom_templates = [LicenseTemplate("Beer", "buy the author a beer")]
    assert LicenseScanner(custom_templates, cues="beer").findings(
        "Please buy the author a beer!"
    )[0][:3] == ("Beer", 7, 28)
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner(custom_templates)


def test_detects_license_at_end_of_long_text(spark, scanner):
    row = scan_licenses(
        make_documents_df(spark, [f"{LONG_TEXT} é under CC BY 4.0"]), scanner
    ).first()
    assert (row.licenses, row.findings[0].start) == (["CC-BY-4.0"], len(LONG_TEXT) + 3)


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert all(
        row.licenses == row.findings == []
        for row in check_and_index_by_id(
            scan_licenses(make_edge_case_documents(spark))
        ).values()
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
