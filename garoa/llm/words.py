"""Vectorised word splitting and n-gram hashing on Arrow and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables that mark which byte values are part of a word.
NOT_BLANK = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value >= 0x80 or bytes([value]).isalnum() for value in range(256))

_WIDE_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and their start offsets followed by the final end offset."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray, word_byte_table: bytes) -> pa.ListArray:
    """Split each text into maximal runs of the bytes marked in ``word_byte_table``."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, "", " "))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(data[is_word_byte])
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), words
    )


def plain_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into lowercase runs of Unicode letters, marks and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "),
        ALPHANUMERIC,
    )


def normalize_text(texts: pa.StringArray) -> pa.StringArray:
    """Normalise case, punctuation and whitespace by joining each text's ``plain_words`` with single spaces."""
    return pc.binary_join(plain_words(texts), " ")


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` words and return the hashes with each text's offset into them.

    A text with fewer than ``width`` words gets a single window containing all of them; a text with no words gets none.
    """
    word_counts = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    padded_indices = np.arange(len(word_hashes)) + text_ids * width
    padded = np.zeros(len(word_hashes) + (len(word_counts) + 1) * width, np.uint64)
    padded[padded_indices] = word_hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes = mix64(window_hashes + padded[shift : shift - width])
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    is_window_start = (
        np.arange(len(word_hashes)) < (offsets[:-1] + window_counts)[text_ids]
    )
    return (
        window_hashes[padded_indices[is_window_start]],
        np.r_[0, np.cumsum(window_counts)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values.astype(np.uint64, copy=False) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_by_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment defined by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
