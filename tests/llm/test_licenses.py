"""Test license scanning against a brute-force search, and expression parsing against Python's parser."""

import ast
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from garoa.llm import jobs
from garoa.llm.license_expressions import TERMS, evaluate, get_restriction_level, parse
from garoa.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, count_value_combinations

EXPRESSIONS = st.recursive(
    st.sampled_from(["cc0", "mit", "lgpl", "gpl", "proprietary"]),
    lambda inner: st.builds(
        "{} {} {}".format, inner, st.sampled_from(["and", "or"]), inner
    )
    | inner.map("({})".format),
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@given(EXPRESSIONS)
def test_respects_operator_precedence_and_parentheses(expression):
    def get_expected_level(node):
        if isinstance(node, ast.Name):
            return get_restriction_level(node.id)
        return (max if isinstance(node.op, ast.And) else min)(
            map(get_expected_level, node.values)
        )

    assert evaluate(parse(expression))[0] == get_expected_level(
        ast.parse(expression, mode="eval").body
    )


@pytest.mark.parametrize(
    "expression, terms, labels",
    [
        (
            "gpl-2.0-only with classpath-exception-2.0 and mit */",
            "weak-copyleft",
            ["gpl-2", "mit"],
        ),
        ("gpl-3.0+ with font-exception-2.0", "copyleft", ["gpl-3"]),
        (
            "(cc-by-nc-4.0 or apache-2.0)) and gpl",
            "permissive",
            ["apache-2", "cc-by-nc"],
        ),
        ("mit and licenseref-own\nor cc0-1.0", "unknown", ["licenseref-own", "mit"]),
        ("(" * 5000 + "mit" + ")" * 5000, "permissive", ["mit"]),
    ],
    ids=range(5),
)
def test_evaluates_expressions_to_terms_and_labels(expression, terms, labels):
    assert evaluate(parse(expression)) == (TERMS.index(terms), labels)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "mit or",
        "and mit",
        "(mit",
        "()",
        "(mit) with x",
        "a with b with c",
        "a with (",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        parse(text)


def test_derives_document_terms_from_spdx_tags_and_notices(spark):
    rows = [
        (
            1,
            "é /* SPDX-License-Identifier: GPL-2.0 OR MIT */ (c) Nobody. All rights reserved.",
        ),
        (2, "All rights\nreserved"),
        (3, "SPDX-License-Identifier: (MIT\nLicensed under CC BY-NC 4.0"),
    ]
    scanned_df = scan_licenses(documents(spark, rows + EDGE_CASE_ROWS))
    assert count_value_combinations(
        scanned_df, "doc_id", "n_words", "terms", "findings.word", "findings.labels"
    ) == Counter(
        [
            (
                1,
                14,
                "permissive",
                (1, 11),
                (("gpl-2", "mit"), ("all-rights-reserved",)),
            ),
            (2, 3, "proprietary", (0,), (("all-rights-reserved",),)),
            (3, 11, "unknown", (0, 6), ((), ("cc-by-nc",))),
            *[
                (doc_id, len(tokenize(text)), None, (), ())
                for doc_id, text in EDGE_CASE_ROWS
            ],
        ]
    )


def test_report_finds_all_notice_occurrences(spark, dataset_of):
    rng = random.Random(6)
    fragments = [
        "Under the",
        "MIT License",
        "Apache License, Version",
        "2.0",
        "20",
        "CC",
        "BY-NC",
        "cc_by",
        "nc",
        "sa",
        "é",
    ]
    texts = [None] + [
        "".join(
            fragment + rng.choice("   \n ") for fragment in rng.choices(fragments, k=50)
        )
        for _ in range(300)
    ]
    for row in jobs.license_notices(
        spark, dataset_of(list(enumerate(texts)))
    ).collect():
        words = tokenize(texts[row.doc_id])
        windows = [" ".join(words[pos : pos + 10]) + " " for pos in range(len(words))]
        matches = [
            (pos, phrase)
            for pos, window in enumerate(windows)
            for phrase in NOTICES
            if window.startswith(phrase + " ")
        ]
        base_matches = {
            pos: NOTICES[phrase]
            for pos, phrase in matches
            if phrase in jobs.BASE_NOTICES
        }
        assert row[1:5] == (
            len(words),
            len(base_matches),
            min(base_matches, default=None),
            max(base_matches, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(base_matches.values())))
        assert row.labels == ",".join(
            sorted({NOTICES[phrase] for _, phrase in matches})
        )
        assert 0 < row.score <= 1 if matches else row.score == 0
