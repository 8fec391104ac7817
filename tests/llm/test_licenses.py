"""Tests for license detection on synthetic documents with injected notices."""

import re
import textwrap

import pytest

from skytally.llm.license_templates import LICENSE_KEYWORD_PATTERN, TEMPLATES, Template
from skytally.llm.licenses import scan_licenses, diff_words
from skytally.llm.queries import license_notices
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, prose, read_table_rows


def get_full_license_text(license: str) -> str:
    return max(
        (template.wording for template in TEMPLATES if template.license == license),
        key=len,
    )


def test_diff_words_uses_best_matching_span():
    block = "noise a b x d e extra f h i noise".split()
    assert diff_words("a b c d e f g h i".split(), block) == (
        1,
        10,
        [("c", "x"), ("f", "extra"), ("g", "f")],
    )
    assert diff_words(["a", "b"], []) == (0, 0, [("a", None), ("b", None)])


def test_identifies_every_template_regardless_of_formatting(spark):
    texts = []
    for doc_id, template in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.wording.upper(), 30), " * ")
        layouts = (
            template.wording,
            f"{prose(doc_id, 300)}\n{comment}\n{prose(doc_id + 1000, 300)}",
        )
        texts += [(doc_id, text) for text in layouts]
    expected = [(doc_id, TEMPLATES[doc_id].license, True, []) for doc_id, _ in texts]
    assert (
        rows(
            scan_licenses(make_documents_df(spark, texts)),
            "doc_id",
            "license",
            "confirmed",
            "differences",
        )
        == expected
    )


def test_detects_verbatim_notices_in_short_texts(spark, sample_dir):
    notices = {
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    lines = [
        text[: 40 + doc_id % 81]
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    cases = [
        (license_id, text)
        for license_id, notice in notices.items()
        for line in lines
        if not re.search(LICENSE_KEYWORD_PATTERN, line, re.IGNORECASE)
        for text in (f"{notice}\n{line}", f"{line}\n{notice}")
    ]
    notices_df = scan_licenses(
        make_documents_df(spark, enumerate(text for _, text in cases))
    )
    expected = [
        (doc_id, license_id, True, []) for doc_id, (license_id, _) in enumerate(cases)
    ]
    assert rows(notices_df, "doc_id", "license", "confirmed", "differences") == expected


def test_modified_terms_are_reported_but_not_confirmed(spark):
    header = next(
        template.wording
        for template in TEMPLATES
        if template.license == "GPL-3.0-or-later"
    )
    texts = [
        header.replace("program", "library"),
        header.replace("you can", "you can not"),
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
        "She lost her driving license, and the copyright debate went on.",
    ]
    notices_df = scan_licenses(make_documents_df(spark, enumerate(texts)))
    assert rows(notices_df, "doc_id", "license", "confirmed", "differences") == [
        (0, "GPL-3.0-or-later", True, [("program", "library")]),
        (1, "GPL-3.0-or-later", False, [(None, "not")]),
        (2, "Apache-2.0", False, [("2.0", "1.1")]),
        (3, "MIT", False, [(None, "not")]),
    ]


def test_confirms_bsd_license_with_custom_copyright_holder(spark):
    bsd2 = get_full_license_text("BSD-2-Clause")
    bsd3 = get_full_license_text("BSD-3-Clause")
    assert bsd2.startswith("Redistribution and use in source and binary forms")
    texts = (
        bsd2,
        re.sub("(?i)the copyright holders?", "Example Inc.", bsd3),
        bsd2[: bsd2.index(":")],
    )
    notices_df = scan_licenses(
        make_documents_df(
            spark, enumerate(f"All rights reserved.\n{text}" for text in texts)
        )
    )
    assert rows(notices_df.filter("start > 0"), "doc_id", "license", "confirmed") == [
        (0, "BSD-2-Clause", True),
        (1, "BSD-3-Clause", True),
        (2, "BSD-2-Clause", False),
    ]


@pytest.mark.parametrize(
    ("license", "place"),
    [("MIT", "sell copies of the Software"), ("ISC", "in all copies.")],
)
def test_restriction_added_to_full_license_is_reported_but_not_confirmed(
    spark, license, place
):
    # These restrictions are synthetic test data.
    restrictions = ["for academic research", f"for academic research {prose(1, 55)}"]
    texts = [
        get_full_license_text(license).replace(place, f"{place} {clause}")
        for clause in restrictions
    ]
    expected = [
        (i, license, False, [(None, word) for word in clause.split()])
        for i, clause in enumerate(restrictions)
    ]
    notices_df = scan_licenses(make_documents_df(spark, enumerate(texts)))
    assert rows(notices_df, "doc_id", "license", "confirmed", "differences") == expected


def test_handles_edge_case_rows_and_adjacent_notices(spark):
    notice = "Released under the MIT License"
    long_text = prose(1, 200_000)
    texts = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, f"{long_text} {notice}"),
    ]
    actual = rows(
        scan_licenses(
            make_documents_df(
                spark, [*texts, (5, f"{notice}. All rights reserved. " * 60)]
            )
        )
    )
    start = len(long_text) + 1
    assert [row[:3] for row in actual[:4]] == [
        (None, 0, 30),
        (3, 0, 30),
        (3, 0, 30),
        (4, start, start + 30),
    ]
    assert [row[3:5] for row in actual[4:]] == [
        ("MIT", True),
        ("LicenseRef-All-Rights-Reserved", True),
    ] * 60
    assert rows(scan_licenses(make_documents_df(spark, []))) == []


def test_rejects_template_without_license_keyword(spark):
    with pytest.raises(ValueError, match="Beerware"):
        scan_licenses(
            make_documents_df(spark, []),
            [Template("Beerware", "You can buy me a beer in return.")],
        )


def test_sample_corpus_notices_match_regex_search(spark, sample_dir):
    phrases = {
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "MIT": "released under the mit license",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    expected = [
        (doc_id, license_id)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
        for license_id, phrase in phrases.items()
        for _ in re.findall(phrase.replace(" ", r"\W+"), text.lower())
    ]
    actual = rows(
        license_notices(spark, sample_dir).filter("confirmed"), "doc_id", "license"
    )
    assert expected and actual == sorted(expected)
