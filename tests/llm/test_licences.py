import textwrap
from importlib import resources

from tenorbook.llm import plans
from tenorbook.llm.corpus import read_table
from tenorbook.llm.known_licences import ALL_RIGHTS_RESERVED, read_licence_folder
from tenorbook.llm.licences import scan_licences
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import documents, random_text, with_clashing_columns

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def read_licence_text(licence):
    return (
        resources.files("tenorbook.llm") / "licence_texts" / f"{licence}.txt"
    ).read_text()


def read_licence_body(licence):
    return read_licence_text(licence).partition("\n")[2]


def assert_recognised_as(spark, cases):
    result = scan_licences(documents(spark, enumerate(text for text, _ in cases)))
    assert dict(rows(result, "doc_id", "licence")) == dict(
        enumerate(licence for _, licence in cases)
    )


def test_matching_ignores_formatting_and_spelling_but_rejects_modified_terms(spark):
    # The copyright holders and licence modifications are fictional test data.
    british_mit = (
        read_licence_body("MIT")
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”")
    )
    isc_comment = textwrap.indent(textwrap.fill(read_licence_body("ISC"), 50), " * ")
    texts = [
        f"MIT LICENCE\r\n\r\nCopyright © 2031 Nobody\r\n{textwrap.fill(british_mit.upper(), 40)}",
        "Copyright (c) 2031, Nobody\nAll rights reserved.\n"
        + read_licence_body("BSD-3-Clause").replace("\n1.", "\n*"),
        f"/*\n * (c) 2031 Nobody\n *\n{isc_comment}\n */\nint main() {{}}\n// SPDX-License-Identifier: GPL-2.0-only",
        read_licence_body("MIT").replace("free of charge", "for a fee"),
        "This is not released under the MIT License.",
    ]
    result = scan_licences(documents(spark, enumerate(texts)))
    assert rows(result, "doc_id", "licence", "licences") == [
        (0, "MIT", ["MIT"]),
        (1, "BSD-3-Clause", ["BSD-3-Clause"]),
        (2, None, ["GPL-2.0-only", "ISC"]),
        (3, None, []),
        (4, None, []),
    ]


def test_matching_ignores_titles_and_copyright_holder_names(spark):
    # The copyright holders and licence modifications are fictional test data.
    bsd_with_holder = (
        read_licence_body("BSD-3-Clause")
        .replace("the copyright holder nor", "Nobody & Sons,\nLtd. nor")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "NOBODY")
        .replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "NOBODY")
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2031 Nobody\n{read_licence_body('MIT')}",
            "MIT",
        ),
        (f"Copyright Nobody and other contributors\n{read_licence_body('MIT')}", "MIT"),
        (read_licence_body("ISC").replace("and/or", "and"), "ISC"),
        (f"New BSD License\n{bsd_with_holder}", "BSD-3-Clause"),
        (
            bsd_with_holder.replace(
                "without specific prior written permission", "at any time"
            ),
            None,
        ),
        (
            bsd_with_holder.replace(
                "NOBODY BE LIABLE", f"NOBODY {random_text(0, 40)} BE LIABLE"
            ),
            None,
        ),
        (f"The MIT License\n{read_licence_body('ISC')}", None),
    ]
    assert_recognised_as(spark, cases)


def test_long_licences_match_with_optional_appendix_but_not_with_additional_terms(
    spark,
):
    # The copyright holder and additional term are fictional test data.
    apache = read_licence_text("Apache-2.0_full")
    terms = apache.partition("END OF TERMS")[0]
    cases = [
        *[
            (read_licence_text(f"{licence}_full"), licence)
            for licence in ("CC0-1.0", "GPL-2.0", "GPL-3.0", "MPL-2.0")
        ],
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
            "Apache-2.0",
        ),
        (
            "\n\n".join(
                " ".join(paragraph.split()) for paragraph in terms.split("\n\n")
            ),
            "Apache-2.0",
        ),
        (f"{apache}\nNo use on Sundays.", None),
    ]
    assert_recognised_as(spark, cases)


def test_handles_edge_case_rows_with_catalogue_too_large_to_broadcast(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("tenorbook.llm.licences.MAX_BROADCAST_DIGESTS", 0)
    entries = [
        ("B", "Use it."),
        ("A", "use it"),
        ("A", "USE IT"),
        ("blank", "..."),
        (None, "x"),
        ("none", None),
    ]
    records = [
        (1, None),
        (2, ""),
        (None, "Use it!"),
        (3, "use\nit"),
        (3, "use\nit"),
        (4, f"{random_text(0, 10**5)}\nuse it"),
    ]
    input_df = with_clashing_columns(documents(spark, records), "digest", "licence")
    result = scan_licences(
        input_df, table(spark, "licence string, text string", entries)
    )
    both_licences = ["A", "B"]
    expected = [
        (1, None, []),
        (2, None, []),
        (None, "A", both_licences),
        (3, "A", both_licences),
        (3, "A", both_licences),
        (4, None, both_licences),
    ]
    assert_same_rows(rows(result, "doc_id", "licence", "licences"), expected)


def test_loads_catalogue_from_folder_and_handles_empty_input(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Copyright <year> <owner>\n\nAsk first.\n")
    catalogue = read_licence_folder(spark, str(tmp_path))
    assert rows(
        scan_licences(documents(spark, [(1, "ask first")]), catalogue), "licence"
    ) == [("House-1.0",)]
    assert scan_licences(documents(spark, []), catalogue).collect() == []


def test_plan_finds_exactly_the_notices_in_sample_corpus(spark, sample_book):
    records = rows(read_table(spark, sample_book, "documents"), "doc_id", "text")
    expected = [
        (doc_id, sorted(map(NOTICES.get, NOTICES.keys() & text.split("\n"))))
        for doc_id, text in records
    ]
    assert sum(bool(licences) for _, licences in expected) > 10
    assert_same_rows(
        rows(plans.licence_scan(spark, sample_book), "doc_id", "licences"), expected
    )
