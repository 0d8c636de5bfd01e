"""Secret detection in text, including secrets that can only be recognized from context.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are reported on their
own. Weak patterns, such as a user name, a URL or a high-entropy string, are common, so they are reported only when an
interval join finds a complementary part in the same scope. A bare high-entropy string has no key name to identify
it, so it must also be close to that part. Scopes never span documents, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from garoa.llm.documents import map_texts

MAX_LINK_DISTANCE_CHARS = 200

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

# A blank line, a [section] heading or a --- rule ends a scope.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?:\[[^\]\n]{1,200}\][ \t\r]*|---+\r?)?(?=\n)")
_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_SCHEME = r"\b[a-z][a-z0-9+]{1,15}://"


@dataclass(frozen=True)
class Detector:
    """A detection rule for a credential part. ``pattern`` must be valid in both Python and RE2.

    The value is the ``value`` group, or the full match if there is no such group. It must have at least
    ``min_chars`` characters and, if ``random`` is set, pass the randomness check. A ``strong`` detector reports the
    full match; a weak one reports only the value.
    """

    kind: str
    role: str
    pattern: str
    min_chars: int = 1
    strong: bool = False
    random: bool = False


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
        True,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Detector(
        "identifier",
        IDENTIFIER,
        rf"(?:\b|_)(?i:user(?:_?name)?|uid|login|account(?:_?name)?|(?:client|key|app|account)_?s?id){_ASSIGNMENT}"
        r"(?P<value>[A-Za-z0-9_.@-]+)",
        2,
    ),
    Detector("identifier", IDENTIFIER, r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b"),
    Detector("identifier", IDENTIFIER, rf"{_SCHEME}(?P<value>[^\s:/@]+):[^\s/@]+@"),
    Detector("secret", SECRET, rf"{_SCHEME}[^\s:/@]*:(?P<value>[^\s/@]+)@"),
    Detector(
        "secret",
        SECRET,
        rf"""(?:\b|_)(?i:pwd|pass(?:phrase)?|(?:account)?key){_ASSIGNMENT}(?P<value>[^\s"',;]+)""",
        6,
    ),
    Detector("secret", SECRET, r"[A-Za-z0-9+/_-]{20,}={0,2}", random=True),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"""{_SCHEME}(?:[^\s/@]+@)?(?P<value>[A-Za-z0-9][^\s"'<>?#,;]*)""",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?:\b|_)(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}(?P<value>[\w-]+(?:[.:][\w-]+)+)",
    ),
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans(kind, role, start, end, strong, linked_to)`` for every row of ``docs``.

    Spans use end-exclusive code point offsets and are ordered by start, then by detector. ``linked_to`` lists the
    complementary roles found anywhere in the same scope; a weak span is reported only if there is at least one.
    The limit of ``reach`` characters applies only to links involving a bare high-entropy string.
    Null and empty texts produce no spans. Document ids pass through unchanged, and other columns are ignored.
    """
    spans = map_texts(
        lambda: partial(_scan_texts, tuple(detectors), reach),
        "array<struct<kind: string, role: string, start: int, end: int, strong: boolean, linked_to: array<string>>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


@dataclass(frozen=True)
class _CredentialPart:
    start: int
    end: int
    detector: Detector


def _scan_texts(
    detectors: Sequence[Detector], reach: int, texts: pa.StringArray
) -> list[list[tuple]]:
    """Return the credential spans in each text, using RE2 as a fast prefilter before extracting match offsets."""
    parts = defaultdict(list)
    for detector in detectors:
        has_match = pc.match_substring_regex(texts, detector.pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            parts[row].extend(_find_matches(detector, texts[row].as_py()))
    return [
        _link_parts(texts[row].as_py(), parts[row], reach) if parts.get(row) else []
        for row in range(len(texts))
    ]


def _find_matches(detector: Detector, text: str) -> Iterator[_CredentialPart]:
    pattern = re.compile(detector.pattern, re.ASCII)
    group = pattern.groupindex.get("value", 0)
    for match in pattern.finditer(text):
        if len(match[group]) >= detector.min_chars and (
            not detector.random or _looks_random(match[group])
        ):
            yield _CredentialPart(
                *match.span(0 if detector.strong else group), detector
            )


def _looks_random(value: str) -> bool:
    """Check for digits, mixed case and at least 3.5 bits of Shannon entropy per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.5


def _link_parts(text: str, parts: list[_CredentialPart], reach: int) -> list[tuple]:
    """Link each part to complementary parts in its scope, within ``reach`` if either is a bare high-entropy string."""
    parts = sorted(
        _drop_overlapping_weak_parts(parts, len(text)), key=lambda part: part.start
    )
    by_role = {
        role: _IntervalIndex([part for part in parts if part.detector.role == role])
        for role in COMPLEMENTARY_ROLES
    }
    named_parts = [part for part in parts if not part.detector.random]
    named_by_role = {
        role: _IntervalIndex(
            [part for part in named_parts if part.detector.role == role]
        )
        for role in COMPLEMENTARY_ROLES
    }
    boundaries = [0, *(match.end() for match in _SCOPE_END.finditer(text)), len(text)]
    spans = []
    for part in parts:
        detector, scope_index = part.detector, bisect_right(boundaries, part.start)
        scope_start, scope_end = boundaries[scope_index - 1], boundaries[scope_index]
        low, high = max(part.start - reach, scope_start), min(
            part.end + reach, scope_end
        )
        linked_to = [
            role
            for role in COMPLEMENTARY_ROLES[detector.role]
            if by_role[role].touch(low, high)
            or (
                not detector.random
                and named_by_role[role].touch(scope_start, scope_end)
            )
        ]
        if detector.strong or linked_to:
            spans.append(
                (
                    detector.kind,
                    detector.role,
                    part.start,
                    part.end,
                    detector.strong,
                    linked_to,
                )
            )
    return spans


def _drop_overlapping_weak_parts(
    parts: list[_CredentialPart], text_length: int
) -> list[_CredentialPart]:
    """Drop weak parts that overlap a higher-priority part, so that a substring cannot be linked to itself."""
    covered = bytearray(text_length)
    selected_parts = set()
    for part in sorted(
        parts, key=lambda part: (not part.detector.strong, part.detector.random)
    ):
        if part.detector.strong or covered.find(1, part.start, part.end) < 0:
            covered[part.start : part.end] = b"\1" * (part.end - part.start)
            selected_parts.add(part)
    return [part for part in parts if part in selected_parts]


class _IntervalIndex:
    """An index for O(log n) overlap queries on parts sorted by start offset."""

    def __init__(self, parts: list[_CredentialPart]):
        self.starts = [part.start for part in parts]
        self.furthest_ends = list(accumulate((part.end for part in parts), max))

    def touch(self, low: int, high: int) -> bool:
        return bisect_left(self.furthest_ends, low) < bisect_right(self.starts, high)
