"""Test which text variations affect licence matching and which are ignored. Copyright holders are fictional."""

import textwrap

import pytest

from loadledger.llm import frames, licenses, reports
from loadledger.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS
from loadledger.operators import joins
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_runs_no_python,
    collect_by_id,
    make_documents,
    generate_prose,
    sample_texts,
)

NO_LICENSE = None, None, [], None


def reformat_as_comment(text: str) -> str:
    """Rewrap the text as an uppercase block comment with British spelling and CRLF line endings."""
    text = (
        text.replace("icense", "icence")
        .replace("https", "http")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    return "".join(
        f" * {line}\r\n"
        for line in textwrap.wrap(text.upper().replace("HOLDER", "OWNER"), 37)
    )


def collect_findings(spark, texts: list, known_licenses=None) -> list[tuple]:
    rows = collect_by_id(
        licenses.scan(
            make_documents(spark, texts),
            known_licenses or licenses.common_licenses(spark),
        )
    )
    return [tuple(rows[doc_id].values())[1:] for doc_id in range(len(texts))]


def test_matching_ignores_layout_spelling_and_copyright_lines(spark):
    spdx_texts = {
        spdx: text for spdx, text in TEXTS.items() if spdx != ALL_RIGHTS_RESERVED
    }
    headers = [
        "",
        "Copyright (c) 2001 Someone\nAll rights reserved.\n",
        "# © Other. All rights reserved\n(C) 1999 X\n",
    ]
    texts = [
        header + reformat_as_comment(text)
        for text in spdx_texts.values()
        for header in headers
    ]
    assert [finding[:2] for finding in collect_findings(spark, texts)] == [
        (spdx, "document") for spdx in spdx_texts for _ in headers
    ]


def test_matches_only_complete_license_texts(spark):
    long_text = generate_prose(1, 9_000) * 20
    cases = {
        f"The MIT License (MIT)\n\nCopyright <year> <name>\n{TEXTS['MIT']}": (
            "MIT",
            "document",
            ["MIT"],
            True,
        ),
        TEXTS["MIT"] + "The Software shall be used for Good, not Evil.": NO_LICENSE,
        TEXTS["MIT"].replace("free of charge", "for a fee"): NO_LICENSE,
        "This is not released under the MIT License.": NO_LICENSE,
        "Copyright 2020 Some One": NO_LICENSE,
        f"code()\n\n{reformat_as_comment(TEXTS['GPL-3.0'])} *\nmore()": (
            "GPL-3.0",
            "paragraph",
            ["GPL-3.0"],
            False,
        ),
        f"{long_text}\n// SPDX-License-Identifier: Apache-2.0\nend": (
            "Apache-2.0",
            "line",
            ["Apache-2.0"],
            True,
        ),
        "# SPDX-License-Identifier: GPL-2.0-or-later\nend": (
            "GPL-2.0",
            "line",
            ["GPL-2.0"],
            False,
        ),
        "Text.\nCopyright 2020 Some One. All rights reserved.": (
            ALL_RIGHTS_RESERVED,
            "line",
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        "Text.\nAll rights reserved\nLicence: ISC": (
            "ISC",
            "line",
            ["ISC", ALL_RIGHTS_RESERVED],
            True,
        ),
        "License: MIT\nAvailable under CC BY-SA 4.0": (
            "CC-BY-SA-4.0",
            "line",
            ["CC-BY-SA-4.0", "MIT"],
            False,
        ),
    } | dict.fromkeys(ODD_TEXTS, NO_LICENSE)
    assert collect_findings(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("broadcasts", [True, False])
def test_detects_multi_paragraph_license_in_longer_text(spark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(frames, "BROADCAST_LOOKUP_ROWS", 0)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)

    def make_source_file(*texts: str) -> str:
        paragraphs = [
            reformat_as_comment(paragraph)
            for text in texts
            for paragraph in text.split("\n\n")
        ]
        return (
            "/* Copyright 2020 Some One\n"
            + " *\n".join(paragraphs)
            + " */\nint main() {}"
        )

    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    cases = {
        make_source_file(TEXTS["Apache-2.0"]): (
            "Apache-2.0",
            "passage",
            ["Apache-2.0"],
            True,
        ),
        make_source_file(bsd.replace("\n\n", "\n", 2)): (
            "BSD-3-Clause",
            "passage",
            ["BSD-3-Clause"],
            True,
        ),
        make_source_file(*[mit, generate_prose(1, 40), TEXTS["ISC"]] * 200): (
            "ISC",
            "passage",
            ["ISC", "MIT"],
            True,
        ),
        f"{generate_prose(2, 40)}\n\n\n{mit}": ("MIT", "passage", ["MIT"], True),
        make_source_file(mit.replace("all copies", "no copies")): NO_LICENSE,
        make_source_file(mit + "Not for sale."): NO_LICENSE,
        make_source_file("It is untrue that" + mit): NO_LICENSE,
        f"{generate_prose(2, 40)}\n\n{mit[:-200]}": NO_LICENSE,
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_reads_licenses_from_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it\nat home only.\n")
    (tmp_path / "Blank.txt").write_text("Copyright 2020 Some One\n")
    findings = collect_findings(
        spark,
        ["USE IT AT HOME ONLY!", "", "Use it"],
        licenses.read_licenses(spark, str(tmp_path)),
    )
    assert findings == [
        ("House-1.0", "document", ["House-1.0"], False),
        NO_LICENSE,
        NO_LICENSE,
    ]


@pytest.mark.parametrize("size", [0, 4])
def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, size
):
    rows = [
        (1, "License: MIT", "x", 0),
        (1, "License: MIT", "x", 0),
        (1, "License: ISC", None, 0),
        (None, "a", "x", 0),
    ]
    df = spark.createDataFrame(
        rows[:size], "doc_id int, text string, license string, digest int"
    )
    findings = licenses.scan(df, licenses.common_licenses(spark)).collect()
    assert findings == [(1, "ISC", "document", ["ISC", "MIT"], True)][:size]


def test_report_detects_all_notices_and_uses_no_python_udfs(
    spark, sample_dir, monkeypatch
):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    texts = sample_texts(sample_dir)
    report = collect_by_id(reports.document_licenses(spark, sample_dir))
    expected = {
        doc_id: sorted(notices[line] for line in notices.keys() & text.split("\n"))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: row["licenses"] for doc_id, row in report.items()
    } == expected and any(expected.values())
    assert_runs_no_python(
        monkeypatch, lambda: reports.document_licenses(spark, sample_dir)
    )
