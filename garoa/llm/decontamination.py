"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

An item with a budget of ``k`` edits is split into ``k + 1`` segments, one of which must match exactly. An Aho-Corasick
automaton finds all segments in one pass, and each hit is verified with the bit-parallel edit distance of Myers (1999).
Verification covers two segments, then four, and so on up to the full item, which rejects false positives early
(Navarro and Baeza-Yates, "Very fast and simple approximate string matching", 1999). No match within the budget is missed.

Partial matches also count as leaks, so every sliding window of words is searched the same way, with its own budget.

Repetitive text can produce a hit at every position. Once verifying an item's hits has cost as much as a full scan of
the text, the search falls back to that scan, so the work per item and window stays linear in the text length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from garoa.llm.documents import pack_with_key, map_texts, row_key, stored
from garoa.llm.words import normalize_text

ERROR_PERCENT = 10
MIN_ITEM_CHARS = 20
WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20

_LEAKS_TYPE = "array<struct<item_id: bigint, distance: int, item_chars: int>>"
_ITEM_OVERHEAD_BYTES = 64
# In scripts without spaces, end a word after two Han or kana characters, or five Thai, Lao, Burmese or Khmer ones.
_WORD = re.compile(r"\S*?(?:[぀-ヿ㐀-鿿]{2}|[฀-໿က-႟ក-៿]{5})|\S+")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_chars: int = MIN_ITEM_CHARS,
    block_bytes: int = BLOCK_BYTES,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return ``doc_id, item_id, distance, item_chars`` for each ``benchmark(item_id, text)`` item in each document.

    A document matches an item if it contains the full item, or any ``window_words`` consecutive words of it, with at
    most ``error_percent`` of those characters edited. Case, punctuation and layout are ignored. ``distance`` is the
    minimum edit distance for the full item if that is within its budget, and otherwise for the closest window found.
    ``item_chars`` is always the length of the full item.

    Items shorter than ``min_chars``, including null and empty ones, are skipped to avoid false positives; windows
    that short are extended with more words. Null texts match nothing, null ids pass through, duplicate items count
    once, and duplicate documents are each reported. Other columns are ignored.

    The benchmark's size is estimated, windows included, and it is sent to tasks in blocks of about ``block_bytes``.
    The documents are scanned once per block and never shuffled.
    """
    num_blocks = _count_blocks(benchmark, block_bytes, window_words)
    search_cols = _build_search_columns(
        benchmark, num_blocks, error_percent, min_chars, window_words
    )
    return _run_searches(docs, search_cols).select(
        "key.doc_id", "item_id", "distance", "item_chars"
    )


def list_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_chars: int = MIN_ITEM_CHARS,
    block_bytes: int = BLOCK_BYTES,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks(item_id, distance, item_chars)``, sorted by item, for every row of ``docs``.

    The array contains the ``find_leaks`` matches for the row's own text, even when ids are null or duplicated. It is
    empty for uncontaminated documents.
    """
    num_blocks = _count_blocks(benchmark, block_bytes, window_words)
    search_cols = _build_search_columns(
        benchmark, num_blocks, error_percent, min_chars, window_words
    )
    if num_blocks == 1:
        return docs.select("doc_id", sort_array(next(search_cols)).alias("leaks"))
    leak = struct("item_id", "distance", "item_chars")
    leaks_df = stored(
        _run_searches(docs, search_cols)
        .groupBy("key")
        .agg(collect_set(leak).alias("leaks")),
        "leak-lists",
    )
    joined_df = docs.select("doc_id", row_key().alias("key")).join(
        leaks_df, "key", "left"
    )
    return joined_df.select(
        "doc_id",
        sort_array(coalesce("leaks", array().cast(_LEAKS_TYPE))).alias("leaks"),
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_chars: int = MIN_ITEM_CHARS,
    block_bytes: int = BLOCK_BYTES,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, preserving all columns."""
    num_blocks = _count_blocks(benchmark, block_bytes, window_words)
    search_cols = _build_search_columns(
        benchmark, num_blocks, error_percent, min_chars, window_words
    )
    if num_blocks == 1:
        return docs.filter(size(next(search_cols)) == 0)
    return (
        pack_with_key(docs)
        .join(
            _run_searches(docs, search_cols).select("key").distinct(),
            "key",
            "left_anti",
        )
        .select("row.*")
    )


def _get_distinct_items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )


def _count_blocks(benchmark: DataFrame, block_bytes: int, window_words: int) -> int:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    # Each word is indexed once for its item and once for every window that contains it.
    indexed_bytes = octet_length("text").cast("long") * (1 + window_words)
    total_bytes = (
        _get_distinct_items(benchmark)
        .agg(F.sum(indexed_bytes + _ITEM_OVERHEAD_BYTES))
        .first()[0]
        or 1
    )
    return -(-total_bytes // block_bytes)


def _build_search_columns(
    benchmark: DataFrame,
    num_blocks: int,
    error_percent: int,
    min_chars: int,
    window_words: int,
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the block's items found in ``text``."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    for block in range(num_blocks):
        rows = (
            _get_distinct_items(benchmark)
            .filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .collect()
        )
        items = [tuple(row) for row in rows]
        yield map_texts(
            partial(ItemMatcher, items, error_percent, min_chars, window_words),
            _LEAKS_TYPE,
        )


def _run_searches(docs: DataFrame, search_cols: Iterator[Column]) -> DataFrame:
    block_dfs = (
        docs.select(row_key().alias("key"), search_col.alias("leaks"))
        for search_col in search_cols
    )
    return reduce(
        DataFrame.unionByName,
        [stored(df.select("key", inline("leaks")), "leaks") for df in block_dfs],
    )


class ItemMatcher:
    """Finds full and partial matches of one block of benchmark items in texts."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        error_percent: int,
        min_chars: int,
        window_words: int = WINDOW_WORDS,
    ):
        normalized_texts = normalize_text(
            pa.array([text for _, text in items], pa.string())
        ).to_pylist()
        ids_by_text = defaultdict(set)
        for (item_id, _), text in zip(items, normalized_texts):
            if len(text) >= max(min_chars, 1):
                ids_by_text[text].add(item_id)
        postings = defaultdict(list)
        for text, item_ids in ids_by_text.items():
            full_item = _SearchItem(text, item_ids, error_percent)
            windows = [
                _SearchItem(window, item_ids, error_percent, full_item)
                for window in _get_word_windows(text, window_words, min_chars)
            ]
            for item in (full_item, *windows):
                for segment, (start, end) in enumerate(pairwise(item.cuts)):
                    postings[item.text[start:end]].append(
                        (item, segment, *item.clues(segment))
                    )
        self.automaton = ahocorasick.Automaton()
        # Insert in sorted order so that states with a common prefix are close together in memory.
        for segment_text in sorted(postings):
            self.automaton.add_word(segment_text, tuple(postings[segment_text]))
        self.automaton.make_automaton()

    def __call__(self, texts: pa.StringArray) -> list[list[tuple]]:
        return [
            self._search(text) if len(self.automaton) else []
            for text in normalize_text(texts).to_pylist()
        ]

    def _search(self, text: str) -> list[tuple]:
        item_distances: dict[_SearchItem, int] = {}
        window_distances: dict[_SearchItem, int] = {}
        verification_cost: dict[_SearchItem, int] = defaultdict(int)
        verified_hits: set[tuple[_SearchItem, int]] = set()
        resolved_items: set[_SearchItem] = set()
        for hit_end, postings in self.automaton.iter(text):
            for item, segment, low, high, substrings in postings:
                context = text[
                    hit_end + low if hit_end + low > 0 else 0 : hit_end + high
                ]
                for substring in substrings:
                    if substring in context:
                        break
                else:
                    continue
                item_start = hit_end + 1 - item.cuts[segment + 1]
                if item in resolved_items or (item, item_start) in verified_hits:
                    continue
                if (
                    item.part_of in item_distances
                    or window_distances.get(item.part_of) == 0
                ):
                    continue
                distance, chars_scanned = item.verify(text, item_start, segment)
                if chars_scanned:
                    verification_cost[item] += chars_scanned
                    if distance != 0 and verification_cost[item] > len(text):
                        distance = item.distance_in(text)
                        resolved_items.add(item)
                if distance is not None:
                    verified_hits.add((item, item_start))
                    distances, full_item = (
                        (window_distances, item.part_of)
                        if item.part_of
                        else (item_distances, item)
                    )
                    distances[full_item] = min(
                        distance, distances.get(full_item, distance)
                    )
                    if distance == 0:
                        resolved_items.add(item)
        matches = window_distances | item_distances
        return list(
            {
                (item_id, distance, len(item.text))
                for item, distance in matches.items()
                for item_id in item.ids
            }
        )


def _get_word_windows(text: str, window_words: int, min_chars: int) -> list[str]:
    """Return distinct windows of ``window_words`` words, extended to reach ``min_chars``, excluding the full text."""
    starts, ends = zip(*(word.span() for word in _WORD.finditer(text)))
    last_indices = (
        max(first + window_words - 1, bisect_left(ends, start + min_chars))
        for first, start in enumerate(starts)
    )
    windows = dict.fromkeys(
        text[start : ends[last]]
        for start, last in zip(starts, last_indices)
        if last < len(ends)
    )
    return [window for window in windows if window != text]


def _get_split_offsets(length: int, num_segments: int) -> list[int]:
    return [segment * length // num_segments for segment in range(num_segments + 1)]


class _SearchItem:
    """A search pattern: either a full benchmark item or a window whose parent item is ``part_of``."""

    def __init__(
        self,
        text: str,
        ids: set[int | None],
        error_percent: int,
        part_of: _SearchItem | None = None,
    ):
        self.text = text
        self.ids = ids
        self.part_of = part_of
        self.pieces = len(text) * error_percent // 100 + 1
        self.cuts = _get_split_offsets(len(text), self.pieces)
        self.masks: dict[str, int] = {}

    def clues(self, segment: int) -> tuple[int, int, tuple[str, ...]]:
        """Return a prefilter for hits on ``segment``: an offset range and substrings, one of which must occur in it.

        Offsets are relative to the hit's last character. This is the pigeonhole filter from the first doubling step
        in ``verify``. It rejects most hits, so it is precomputed.
        """
        width = 1
        while width < self.pieces:
            width *= 2
            first = segment - segment % width
            if max_edits := min(width, self.pieces - first) - 1:
                low, high = (
                    (first, segment)
                    if first < segment
                    else (segment + 1, first + max_edits + 1)
                )
                start, end, hit_end = (
                    self.cuts[low],
                    self.cuts[high],
                    self.cuts[segment + 1] - 1,
                )
                substrings = tuple(
                    self.text[start + a : start + b]
                    for a, b in pairwise(_get_split_offsets(end - start, max_edits + 1))
                )
                return (
                    start - max_edits - hit_end,
                    end + max_edits - hit_end,
                    substrings,
                )
        return 0, 0, ("",)

    def verify(
        self, text: str, item_start: int, segment: int
    ) -> tuple[int | None, int]:
        """Verify a hit on ``segment`` that aligns the item with ``text`` at ``item_start``.

        Return the edit distance (None if it exceeds the budget) and the number of characters scanned to compute it.
        If a group of segments has fewer edits than segments, so does one of its halves. Every true match therefore
        has a segment for which all doubling steps succeed, so a hit can be rejected at its first failure.
        """
        distance = 0
        width = 1
        verified_start = self.cuts[segment]
        verified_end = self.cuts[segment + 1]
        chars_scanned = 0
        while width < self.pieces:
            width *= 2
            first = segment - segment % width
            max_edits = min(width, self.pieces - first) - 1
            start = self.cuts[first]
            end = self.cuts[first + max_edits + 1]
            window = text[
                max(0, item_start + start - max_edits) : item_start + end + max_edits
            ]
            # The pigeonhole filter also applies to the added half, and is far cheaper than computing edit distance.
            extension = self.text[start:verified_start] or self.text[verified_end:end]
            if not any(
                extension[a:b] in window
                for a, b in pairwise(_get_split_offsets(len(extension), max_edits + 1))
            ):
                return None, chars_scanned
            distance = self._distance(start, end, window)
            verified_start = start
            verified_end = end
            chars_scanned += len(window)
            if distance > max_edits:
                return None, chars_scanned
        return distance, chars_scanned

    def distance_in(self, text: str) -> int | None:
        """Return the item's minimum edit distance to any substring of ``text``, or None if it exceeds the budget."""
        distance = self._distance(0, len(self.text), text)
        return distance if distance < self.pieces else None

    def _distance(self, start: int, end: int, window: str) -> int:
        """Return the minimum edit distance from ``self.text[start:end]`` to any substring of ``window`` (Myers)."""
        masks = self.masks
        if not masks:
            for position, char in enumerate(self.text):
                masks[char] = masks.get(char, 0) | 1 << position
        min_score = score = end - start
        full_mask = (1 << score) - 1
        high_bit = 1 << score - 1
        vert_pos, vert_neg = full_mask, 0
        for char in window:
            match_mask = masks.get(char, 0) >> start & full_mask
            diag_zero = (
                ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            if horiz_pos & high_bit:
                score += 1
            elif horiz_neg & high_bit:
                score -= 1
                if score < min_score:
                    min_score = score
            horiz_pos <<= 1
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
            vert_neg = horiz_pos & diag_zero & full_mask
        return min_score
