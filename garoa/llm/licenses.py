"""Detect licence notices and SPDX tags by running a single Aho-Corasick automaton over each text's words."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from garoa.llm.documents import map_texts
from garoa.llm.license_expressions import TERMS, evaluate, get_restriction_level, parse
from garoa.llm.words import ALPHANUMERIC, split_words

TAG = "spdx license identifier"

# Maps standard notice phrases, as lower-case words, to licence labels.
NOTICES = {
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "boost software license": "bsl-1",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl-3",
    "gnu free documentation license": "gfdl",
    "cc0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "proprietary and confidential": "proprietary",
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SCAN_RESULT_TYPE = (
    "struct<n_words: bigint, terms: string,"
    " findings: array<struct<word: bigint, phrase: string, labels: array<string>, terms: string>>>"
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id, n_words, terms`` and ``findings(word, phrase, labels, terms)`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, matched ignoring ASCII case. A finding is a
    match of a notice phrase or SPDX tag, located by its zero-based word index; findings may overlap. A tag's labels
    and terms come from its expression, and a malformed expression yields no labels and unknown terms.

    A document's ``terms`` are the most restrictive among its findings, except that any other finding overrides
    "all rights reserved", which appears in copyright lines even when a licence grant follows. ``terms`` is null if
    there are no findings, as in a null or empty text. Ids are unchanged, and other columns are ignored.
    """
    scan_result = map_texts(partial(_LicenseScanner, dict(notices)), _SCAN_RESULT_TYPE)
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


class _LicenseScanner:
    def __init__(self, notices: dict[str, str]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def __call__(self, texts: pa.StringArray) -> list[tuple]:
        lowercase_texts = pc.ascii_lower(texts)
        words = split_words(lowercase_texts, ALPHANUMERIC)
        rows = zip(
            lowercase_texts,
            pc.binary_join(words, " ").to_pylist(),
            pc.list_value_length(words).to_pylist(),
        )
        results = []
        for text, normalized_text, n_words in rows:
            matches = self._places(f" {normalized_text} ")
            findings = self._findings(text.as_py(), matches) if matches else []
            results.append((n_words, _get_strictest_terms(findings), findings))
        return results

    def _places(self, normalized_text: str) -> list[tuple[int, str]]:
        matches, word_index, prev_start = [], 0, 0
        for start, phrase in sorted(
            (end - len(phrase) - 1, phrase)
            for end, phrase in self.automaton.iter(normalized_text)
        ):
            word_index = word_index + normalized_text.count(" ", prev_start, start)
            prev_start = start
            matches.append((word_index, phrase))
        return matches

    def _findings(self, text: str, matches: list[tuple[int, str]]) -> list[tuple]:
        expressions = _extract_text_after_tags(
            text, [word_index for word_index, phrase in matches if phrase == TAG]
        )
        findings = []
        for word_index, phrase in matches:
            if phrase == TAG:
                try:
                    level, labels = evaluate(parse(expressions[word_index]))
                except ValueError:
                    level, labels = TERMS.index("unknown"), []
            else:
                level = get_restriction_level(self.notices[phrase])
                labels = [self.notices[phrase]]
            findings.append((word_index, phrase, labels, TERMS[level]))
        return findings


def _extract_text_after_tags(text: str, tag_indices: list[int]) -> dict[int, str]:
    """Map each tag's word index to the text that follows it, up to the next tag."""
    if not tag_indices:
        return {}
    spans = [match.span() for match in _WORD.finditer(text)]
    ends = [spans[i][0] for i in tag_indices[1:]] + [len(text)]
    return {
        i: text[spans[i + TAG.count(" ")][1] : end].lstrip(":=\"' \t")
        for i, end in zip(tag_indices, ends)
    }


def _get_strictest_terms(findings: list[tuple]) -> str | None:
    applicable_findings = [
        finding for finding in findings if finding[2] != ["all-rights-reserved"]
    ] or findings
    return max(
        (terms for *_, terms in applicable_findings), key=TERMS.index, default=None
    )
