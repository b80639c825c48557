import re
from itertools import product

import pytest

from starmart.llm import queries
from starmart.llm.license_templates import LicenseTemplate
from starmart.llm.licenses import scan_licenses
from starmart.llm.markup import TemplateAutomaton, tokenize_license_text
from tests.llm.made_up import make_corpus
from tests.support import assert_same_rows, get_final_plan, rows

# The copyright holder is fictional.
ISC_LICENSE = """Copyright 2001 Ada Example. Permission to use, copy, modify, and distribute this software for any purpose
 * with or without fee is hereby granted, provided that the above copyright notice and this permission notice
 * appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND ADA EXAMPLE AND FRIENDS DISCLAIM ALL WARRANTIES."""
BSD_LICENSE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. %s THIS SOFTWARE IS PROVIDED BY THE HOLDERS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES"""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a [b c] a", "a(bc)?a"),
        ("a {2} c", "a.{1,2}c"),
        ("{a|b [c]} [{1}] b", "(a|bc?).?b"),
        ("[{2}] c [a [b|c]]", ".{0,2}c(a[bc]?)?"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = TemplateAutomaton(markup)
    for letters in (
        letters for length in range(7) for letters in product("abc", repeat=length)
    ):
        text, matches = "".join(letters), automaton.matches(
            [letter.encode() for letter in letters]
        )
        assert bool(matches) == bool(re.search(pattern, text))
        assert all(re.fullmatch(pattern, text[start:end]) for start, end, _ in matches)
        assert not matches or automaton.mandatory <= {
            letter.encode() for letter in letters
        }


def test_match_span_includes_optional_and_wildcard_words():
    words = tokenize_license_text(
        b"x Copyright 2020 Ada. All RIGHTS\nreserved, worldwide; all rights reserved"
    )
    assert TemplateAutomaton("[copyright {2}] all rights reserved [worldwide]").matches(
        words
    ) == [(1, 8, 5), (8, 11, 3)]


@pytest.mark.parametrize("markup", ["", "[a]", "a [b", "a b]", "{a|b]", "a|b"])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        ISC_LICENSE: ["isc"],
        ISC_LICENSE.replace("and distribute", "and/or distribute"): ["isc"],
        ISC_LICENSE.replace("any purpose", "any peaceful purpose"): [],
        ISC_LICENSE.replace("with or without", "with"): [],
        BSD_LICENSE % "": ["bsd-2-clause"],
        BSD_LICENSE % NON_ENDORSEMENT_CLAUSE: ["bsd-3-clause"],
        BSD_LICENSE % "3. You must buy us a drink.": [],
        "under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": [
            "cc-by-nc-sa-4.0"
        ],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    }
    scanned = {
        row.text: row
        for row in scan_licenses(make_corpus(spark, list(cases))).collect()
    }
    assert {text: row.licenses for text, row in scanned.items()} == cases
    assert (
        scanned[ISC_LICENSE].license_score == 1
        and scanned["Licensed under CC BY-NC 4.0."].license_score == 0.25
    )


def test_mentions_match_sql(spark, mixed_folder, answer_of):
    result = rows(queries.license_labels(spark, mixed_folder))
    assert_same_rows([row[:6] for row in result], answer_of("license_mentions"))
    for *_, base_labels, labels, score in result:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")}
            and 0 <= score <= 1
            and bool(labels) == bool(score)
        )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_licenses(
        odd_docs.withColumn("N_WORDS", odd_docs.lang),
        [LicenseTemplate("own", "notice", "one")],
    )
    assert scanned_df.columns == [
        *odd_docs.columns,
        "n_words",
        "license_matches",
        "licenses",
        "license_score",
    ]
    assert_same_rows([row[:-4] for row in rows(scanned_df)], odd_docs)
    results = {row[0]: row[-4:] for row in rows(scanned_df)}
    assert results[1] == results[2] == results[3] == (0, [], [], 0.0) and results[4][
        2
    ] == ["own"]
    assert "Exchange" not in get_final_plan(scanned_df)
    assert rows(scan_licenses(no_docs)) == []
