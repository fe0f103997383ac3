"""Licence detection tests. The copyright holders and the custom licence are fictional."""

import textwrap

from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
)
from tests.support import deliver, rows_of, table
from wardbook.llm import licences
from wardbook.llm.licence_texts import FULL_TEXTS, get_known_licence_texts


def scan_texts(spark, texts, catalogue=None) -> list[tuple]:
    results = licences.scan_licences(
        make_documents_from_texts(spark, texts),
        catalogue or licences.builtin_catalogue(spark),
    )
    return rows_of(results.drop("digest"))


def get_full_text_licences(spark, texts, catalogue=None) -> list[str | None]:
    return [
        licence for _, line, licence in scan_texts(spark, texts, catalogue) if line == 0
    ]


def test_identifies_all_known_licence_texts(spark):
    names, texts = zip(*get_known_licence_texts())
    assert get_full_text_licences(spark, texts) == list(names)


def test_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bsd_comment = textwrap.indent(textwrap.fill(bsd, 31), " * ").replace("\n", "\r\n")
    texts = [
        f"The MIT Licence (MIT)\n\nCopyright (c) 2021 Ana Vek\n© Bo Kral{mit.upper()}",
        mit.replace('"', "”")
        .replace(" and ", " & ")
        .replace("fi", "\N{LATIN SMALL LIGATURE FI}"),
        f"/* Copyright 1999, Vek Ltd.\n * All rights reserved.{textwrap.indent(bsd, ' * ')} */",
        bsd.replace("1.", "a)")
        .replace("2.", "•")
        .replace("3.", "iii.")
        .replace("HOLDER", "OWNER"),
        bsd_comment.replace(" 1.", "").replace(" 2.", "").replace(" 3.", ""),
        FULL_TEXTS["Apache-2.0"].replace("http:", "https:"),
    ]
    assert get_full_text_licences(spark, texts) == ["MIT"] * 2 + [
        "BSD-3-Clause"
    ] * 3 + ["Apache-2.0"]


def test_modified_licence_terms_do_not_match(spark):
    mit = FULL_TEXTS["MIT"]
    texts = [
        mit.replace("is hereby", "is not"),
        mit + "Use it for good.",
        mit[:-40],
        mit + "不",
    ]
    assert (
        get_full_text_licences(spark, [*texts, "Not licensed under the MIT License."])
        == [None] * 5
    )


def test_detects_notices_on_standalone_lines(spark):
    text = "Hello.\n\n// SPDX-License-Identifier: MPL-2.0\nIt was released under the MIT License"
    assert scan_texts(
        spark, [text, "Hello\nLicenced under CC BY-NC 4.0.\nAll rights reserved."]
    ) == [
        (0, 0, None),
        (0, 3, "MPL-2.0"),
        (1, 0, None),
        (1, 2, "CC-BY-NC-4.0"),
        (1, 3, "LicenseRef-All-Rights-Reserved"),
    ]


def test_reads_catalogue_from_directory(spark, tmp_path, nothing_is_small):
    catalogue_dir = deliver(
        tmp_path, {"House-1.0.txt": "Copyright <year> <name>\nDo us a favour: share."}
    )
    texts = ["(C) 2020 Ana\ndo us a FAVOR - share"] * 2000
    catalogue = licences.read_catalogue(spark, catalogue_dir)
    shuffle_join_df = licences.scan_licences(
        make_documents_from_texts(spark, texts), catalogue, max_broadcast=0
    ).filter("line = 0")
    assert rows_of(shuffle_join_df.select("licence")) == [("House-1.0",)] * 2000


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    entries = [
        ("b", rows[3][1]),
        ("a", rows[3][1].upper()),
        ("blank", None),
        (None, rows[4][1]),
    ]
    catalogue = table(spark, "licence string, text string", entries)
    results = licences.scan_licences(make_documents(spark, rows), catalogue).collect()
    assert len(results) == 12
    assert {(r.doc_id, r.licence) for r in results if r.licence} == {(4, "a")}
    assert (
        licences.scan_licences(make_documents(spark, rows), catalogue.limit(0)).count()
        == 11
    )
    assert licences.scan_licences(make_documents(spark, []), catalogue).isEmpty()
