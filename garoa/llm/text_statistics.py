"""Text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from garoa.llm.documents import map_texts
from garoa.llm.words import (
    NOT_BLANK,
    count_by_text,
    flatten_bytes,
    offsets_to_segment_ids,
    mix64,
    split_words,
    hash_windows,
)

REPEAT_WINDOW = 5

_IS_SYMBOL = bytes(value in b"#*$%&|<>" for value in range(256))
_LEADING_PUNCTUATION = r"""["'(\[«“„‘¿¡]{0,2}"""
_TRAILING_PUNCTUATION = r"""[.,;:!?…]?["')\]»”“’]?[.,;:]?"""

# RE2 patterns for the word categories to count.
_WORD_KINDS = {
    "n_plain_words": rf"^{_LEADING_PUNCTUATION}[\pL\pM]+(?:['’-][\pL\pM]+)*{_TRAILING_PUNCTUATION}$",
    "n_short_words": r"^\p{L}{1,3}[.,;:]?$",
    "n_upper_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_letterless_words": r"^\P{L}+$",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    *_WORD_KINDS,
)


def text_statistics() -> Column:
    """Return a struct of ``COUNTS`` for ``text``, all 0 if it is null or blank. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in any 5-gram that occurs more than once, compared by 64-bit hash.
    - ``n_doubled_words``: words equal to the previous word.
    - Words that are ``plain`` (letters, with ordinary punctuation), ``short`` (up to three letters, as most function
      words are), ``upper`` (all uppercase) and ``letterless``.
    """
    return map_texts(
        lambda: _compute_statistics,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>",
        2 << 20,
    )


def _compute_statistics(texts: pa.StringArray) -> pa.StructArray:
    words = split_words(texts, NOT_BLANK)
    encoded = words.values.dictionary_encode()
    offsets = words.offsets.to_numpy()
    word_ids = encoded.indices.to_numpy()
    text_ids = offsets_to_segment_ids(offsets)
    data, byte_offsets = flatten_bytes(texts)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    lines_by_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    counts = {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(np.r_[0, np.cumsum(lengths)][offsets]),
        "n_symbols": count_by_text(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), byte_offsets
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": count_by_text(
            _in_repeated_window(word_ids, offsets), offsets
        ),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_doubled_words": count_by_text(
            (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1]), offsets
        ),
    }
    for name, pattern in _WORD_KINDS.items():
        is_match = pc.match_substring_regex(encoded.dictionary, pattern).to_numpy(
            zero_copy_only=False
        )
        counts[name] = count_by_text(is_match[word_ids], offsets)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # Include the text index in each word's hash so that windows from different texts do not match.
    word_hashes = mix64(mix64((offsets_to_segment_ids(offsets) + 1 << 32) + word_ids))
    window_hashes, window_offsets = hash_windows(word_hashes, offsets, REPEAT_WINDOW)
    order = window_hashes.argsort()
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_windows = order[np.r_[duplicates, duplicates + 1]]
    starts = (
        repeated_windows
        + (offsets - window_offsets)[
            offsets_to_segment_ids(window_offsets)[repeated_windows]
        ]
    )
    is_covered = np.zeros(len(word_ids) + REPEAT_WINDOW, bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return is_covered[: len(word_ids)]
