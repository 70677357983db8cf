"""Tests for license detection. All copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from cardwatch.llm import licenses
from cardwatch.llm.license_texts import FULL_TEXTS, RIGHTS_RESERVED
from cardwatch.sources.scratch import materialize
from tests.llm.corpus import collect_by_doc_id, make_documents_df

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
# Debian's directory of long license texts, and their file names by SPDX identifier.
COMMON_LICENSES = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic-1.0-Perl": "Artistic",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2-only": "GFDL-1.2",
    "GFDL-1.3-only": "GFDL-1.3",
    "GPL-1.0-only": "GPL-1",
    "GPL-2.0-only": "GPL-2",
    "GPL-3.0-only": "GPL-3",
    "LGPL-2.0-only": "LGPL-2",
    "LGPL-2.1-only": "LGPL-2.1",
    "LGPL-3.0-only": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.fixture(scope="module")
def known(spark):
    return materialize(licenses.build_standard_catalogue(spark))


def test_matches_reformatted_licenses_but_not_modified_terms(spark, known):
    commented = textwrap.fill(" ".join(MIT.split()), 37, subsequent_indent=" * ")
    bulleted = (
        BSD.replace("1. ", "  * ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR")
    )
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & ")
    )
    cases = [
        (f"MIT License\r\n\r\nCopyright (c) 2031 Ann Example\r\n{MIT}", ["MIT"]),
        (f"/* © Example Ltd\n * (C) 1999 Others\n * {commented.upper()} */", ["MIT"]),
        (respelled, ["MIT"]),
        (
            f"Copyright 2030 Example.\nAll rights reserved.\n{bulleted}",
            ["BSD-3-Clause"],
        ),
        (MIT.replace("free of charge", "for a fee"), []),
        (f"{MIT.strip()} The Software shall not be used on Mondays.", []),
        ("Copyright 2030 Example", []),
        ("", []),
        (None, []),
    ]
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [text for text, _ in cases]), known
    )
    assert collect_by_doc_id(result_df, "licenses") == [
        expected for _, expected in cases
    ]
    assert collect_by_doc_id(result_df, "is_license_text") == [
        bool(expected) for _, expected in cases
    ]


@pytest.mark.skipif(
    not COMMON_LICENSES.is_dir(), reason="the long licences are not installed"
)
def test_long_licenses_match_with_or_without_appendix_unless_modified(spark, known):
    cases = []
    for spdx_id, file_name in FILE_NAMES.items():
        text = (COMMON_LICENSES / file_name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.replace("icense", "icence").upper(), "# ")
        cases += [
            (variant, [spdx_id])
            for variant in (f"© 2030 Example\n{text}", terms, commented)
        ]
        cases.append((text.replace(" not ", " ", 1), []))
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [text for text, _ in cases]), known
    )
    assert collect_by_doc_id(result_df, "is_license_text") == [
        bool(expected) for _, expected in cases
    ]
    full_matches_df = result_df.where("is_license_text")
    assert collect_by_doc_id(full_matches_df, "licenses") == [
        expected for _, expected in cases if expected
    ]


def test_detects_line_and_paragraph_notices_in_longer_texts(spark, known, capsys):
    header = """# Licensed under the Apache Licence, Version 2.0 (the "Licence");
# you may not use this file except in compliance with the Licence.
# You may obtain a copy of the Licence at
#
#     http://example.org/"""
    texts = [
        f"{header}\nprint(1)",
        "word " * 400_000
        + "\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT",
        "A story.\n© 2030 Example. All rights reserved.",
        "This is not released under the MIT License.",
    ]
    result_df = licenses.scan_licenses(make_documents_df(spark, texts), known)
    expected = [["Apache-2.0"], ["CC-BY-NC-4.0", "MIT"], [RIGHTS_RESERVED], []]
    assert collect_by_doc_id(result_df, "licenses") == expected
    assert not any(collect_by_doc_id(result_df, "is_license_text"))
    result_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_catalogue_digests_are_unique(known):
    assert known.select("digest").distinct().count() == known.count()


def test_loads_custom_licenses_from_directory(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "You may use this\nif you bring the organisation tea."
    )
    catalogue_df = licenses.build_standard_catalogue(spark, str(tmp_path))
    docs_df = make_documents_df(
        spark, ["YOU MAY USE THIS, IF YOU BRING THE ORGANIZATION TEA!"]
    )
    assert collect_by_doc_id(
        licenses.scan_licenses(docs_df, catalogue_df), "licenses"
    ) == [["Tea-1.0"]]
