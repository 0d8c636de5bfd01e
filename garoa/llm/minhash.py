"""Word shingling, MinHash signatures and vectorised pairwise similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from garoa.llm.words import (
    offsets_to_segment_ids,
    plain_words,
    hash_windows,
    hash_words,
)

VALUE_TYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words
    per shingle) is at least ``threshold``. A pair is a candidate if it matches on any of ``bands`` LSH bands of
    ``band_values`` MinHash values, and is pruned once its probability of meeting the threshold falls below
    ``tolerance``. With the defaults, the combined false negative rate of these two steps is about one in 100,000 at
    a similarity of exactly 0.8, and under one in 50 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes positive"
            )

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_values

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches in ``num_compared`` values for a pair to remain a candidate.

        Under a uniform prior, the similarity after m matches in n values is Beta(m + 1, n - m + 1). Its mass above
        the threshold t equals P(Binomial(n + 1, t) <= m).
        """
        n, t = num_compared + 1, self.threshold
        posterior = accumulate(comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n))
        return next(
            (
                matches
                for matches, prob in enumerate(posterior)
                if prob >= self.tolerance
            ),
            num_compared,
        )


class MinHasher:
    """Computes each text's content ``fingerprint``, number of ``shingles`` and MinHash ``signature``."""

    def __init__(self, config: SimilarityConfig):
        self.width = config.shingle_words
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(config.values)],
            np.uint64,
        )
        self.masks = (seeds >> np.uint64(32)).astype(np.uint32)
        self.factors = seeds.astype(np.uint32) | np.uint32(1)

    def __call__(self, texts: pa.StringArray) -> list[tuple[bytes, int, bytes | None]]:
        shingles, offsets = _hash_shingles(texts, self.width)
        has_shingles = np.diff(offsets) > 0
        hashes32 = shingles.astype(np.uint32)
        starts = offsets[:-1][has_shingles]
        permuted = np.empty_like(hashes32)
        min_hashes = np.empty((len(self.masks), len(starts)), np.uint32)
        for mask, factor, minima in zip(self.masks, self.factors, min_hashes):
            np.multiply(
                np.bitwise_xor(hashes32, mask, out=permuted), factor, out=permuted
            )
            np.minimum.reduceat(permuted, starts, out=minima)
        signatures = iter(min_hashes.T.astype(VALUE_TYPE))
        return [
            (
                (
                    xxhash.xxh3_128_digest(shingles[start:end]),
                    end - start,
                    next(signatures).tobytes(),
                )
                if start < end
                else (xxhash.xxh3_128_digest(text.as_py().encode(), seed=1), 0, None)
            )
            for text, (start, end) in zip(texts, pairwise(offsets.tolist()))
        ]


def shingle_sets(width: int, texts: pa.StringArray) -> list[bytes]:
    """Return each text's distinct shingles as packed 64-bit hashes."""
    shingles, offsets = _hash_shingles(texts, width)
    sorted_rows = (
        np.sort(shingles[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]).tobytes()
        for row in sorted_rows
    ]


def _hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = plain_words(texts)
    return hash_windows(hash_words(words.values), words.offsets.to_numpy(), width)


class Pruner:
    """Compares signatures in chunks, pruning pairs that are unlikely to meet the threshold after each chunk.

    Implements BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
    search", 2012.
    """

    def __init__(self, config: SimilarityConfig):
        boundaries = [*range(0, config.values, _VALUES_PER_STEP), config.values]
        self.steps = [
            (start, end, config.least_matches(end))
            for start, end in pairwise(boundaries)
        ]

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs ``a, b`` (indices into packed ``signatures``) that may meet the threshold."""
        values = np.frombuffer(b"".join(signatures), VALUE_TYPE).reshape(
            len(signatures), -1
        )
        matches = np.zeros(len(a), np.int32)
        for start, end, min_matches in self.steps:
            chunk = values[:, start:end]
            matches += (chunk.take(a, axis=0) == chunk.take(b, axis=0)).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = matches >= min_matches
            a = a[is_candidate]
            b = b[is_candidate]
            matches = matches[is_candidate]
            if not len(a):
                break
        return a, b


def get_majority_shingles(packed_sets: list[bytes]) -> bytes:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(
        np.frombuffer(b"".join(packed_sets), np.uint64), return_counts=True
    )
    return shingles[2 * counts > len(packed_sets)].tobytes()


def is_near_centre(packed_set: bytes, packed_centre: bytes, threshold: float) -> bool:
    """Check whether a set is close enough to the centre that any two such sets must meet the threshold.

    If two sets are missing m and m' of the centre's c shingles and have e and e' extra ones, their intersection is
    at least c - m - m' and their union at most c + e + e'. Each set is allowed half of the resulting slack.
    """
    shingles = np.frombuffer(packed_set, np.uint64)
    centre = np.frombuffer(packed_centre, np.uint64)
    num_common = len(np.intersect1d(shingles, centre, assume_unique=True))
    num_missing = len(centre) - num_common
    num_extra = len(shingles) - num_common
    return len(centre) - 2 * num_missing > threshold * (len(centre) + 2 * num_extra)


def jaccard(packed_sets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of the pairs ``a, b``, given as indices into ``packed_sets``.

    Intersection sizes come from multiplying the set-by-shingle incidence matrix by its transpose. Shingles that
    occur in only one set are excluded, and the matrix is built in chunks to bound memory use.
    """
    if not len(a):
        return np.empty(0)
    is_used = np.zeros(len(packed_sets), bool)
    is_used[a] = is_used[b] = True
    a, b = (np.cumsum(is_used) - 1)[[a, b]]
    sizes = np.array([len(packed) // 8 for packed in packed_sets[is_used]])
    shingles = np.frombuffer(b"".join(packed_sets[is_used]), np.uint64)
    order = shingles.argsort()
    is_duplicate = np.diff(shingles[order]) == 0
    eq_prev = np.concatenate([[False], is_duplicate])
    eq_next = np.concatenate([is_duplicate, [False]])
    is_shared = eq_prev | eq_next
    row = offsets_to_segment_ids(np.r_[0, np.cumsum(sizes)])[order[is_shared]]
    col = np.cumsum(~eq_prev[is_shared]) - 1

    intersection = np.zeros(len(a))
    num_cols = int(col.max(initial=-1)) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(sizes))
    for first_col in range(0, num_cols, chunk_size):
        start, end = col.searchsorted([first_col, first_col + chunk_size])
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_cols - first_col)), np.float32
        )
        incidence[row[start:end], col[start:end] - first_col] = 1
        intersection += (incidence @ incidence.T)[a, b]
    return intersection / (sizes[a] + sizes[b] - intersection)
