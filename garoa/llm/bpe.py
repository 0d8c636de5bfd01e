"""Byte-level byte-pair encoding (BPE) and decoding, with tiktoken-compatible token ids.

The distinct pre-tokens in a few megabytes of text are stored in one doubly linked list of bytes. Mergeable pairs are
bucketed by rank, a hierarchical bitmap finds the lowest non-empty bucket, and that bucket is merged as a batch.
Pre-tokens are never scanned for their best pair, so the cost per byte does not grow with pre-token length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from garoa.llm.documents import map_texts
from garoa.llm.words import flatten_bytes

# The pre-tokenization pattern used to build the public GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that are unassigned in Unicode 16 (used by tiktoken) but are letters or digits in later versions.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_UNICODE_RANGES).split()) + "]"
)
_NONCHARACTER = "\uffff"

_SLICE_BYTES = 4 << 20


def load_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` file with one Base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row of ``docs``, without special tokens.

    Null and empty texts produce no tokens. Document ids pass through unchanged, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        map_texts(lambda: vocabulary.encode, "array<int>", _SLICE_BYTES).alias("ids"),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes, which are null if ``ids`` is null or has a null or unknown id."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.select("doc_id", decode_ids("ids").alias("decoded"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each document in a single Python UDF, returning ``doc_id, ids, decoded``."""

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(
        lambda: encode_and_decode,
        "struct<ids: array<int>, decoded: binary>",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        self.no_token = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.no_token)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] * (self.no_token + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ranks = zip(
            *sorted(merges), (np.iinfo(np.int64).max, self.no_token)
        )
        self.pair_keys = np.array(keys, np.int64)
        self.pair_ranks = np.array(merged_ranks, np.int32)

    def rank_of_pairs(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the merged token's rank for each pair of ids, or ``no_token`` if the pair cannot merge."""
        keys = left * np.int64(self.no_token + 1) + right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.no_token
        )

    def pre_tokens(self, texts: pa.StringArray) -> Iterator[list[str]]:
        """Yield the pattern's matches in each text, treating letters and digits newer than Unicode 16 as symbols."""
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_UNICODE_PATTERN, _NONCHARACTER
        )
        for text, masked in zip(texts, masked_texts):
            if text == masked:
                yield self.pattern.findall(text.as_py(), concurrent=False)
            else:
                original = text.as_py()
                yield [
                    original[match.start() : match.end()]
                    for match in self.pattern.finditer(masked.as_py())
                ]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_token_arrays = [
            pa.array(pre_tokens, pa.string()) for pre_tokens in self.pre_tokens(texts)
        ]
        dict_encoded = (
            pa.concat_arrays(pre_token_arrays).cast(pa.binary()).dictionary_encode()
        )
        ids = _Merger(self, dict_encoded.dictionary).run().take(dict_encoded.indices)
        text_offsets = np.r_[
            0, np.cumsum([len(pre_tokens) for pre_tokens in pre_token_arrays])
        ]
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.no_token)),
            flat_ids,
            None,
        )
        offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


class RankQueue:
    """A bucket queue of linked-list positions, keyed by rank.

    In its hierarchical bitmap, the bottom level marks non-empty buckets and each higher level marks non-zero words
    of the level below.
    """

    def __init__(self, num_ranks: int):
        self.ranks = num_ranks
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (num_ranks + 63 >> 6)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) + 63 >> 6))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping out-of-range ranks."""
        order = np.flatnonzero(ranks < self.ranks)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        for start, end in pairwise(
            [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        ):
            index = ranks.item(start)
            bucket = self.buckets.setdefault(index, [])
            if not bucket:
                for level in self.levels:
                    index, bit = divmod(index, 64)
                    level[index] |= 1 << bit
            bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, following the first set bit at each bitmap level."""
        rank = 0
        for level in reversed(self.levels):
            rank = rank * 64 + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self.levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


class _Merger:
    """Applies BPE merges to pre-tokens stored in a linked list. A shared sentinel node bounds each at both ends."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.BinaryArray):
        self.rank_of_pairs = vocabulary.rank_of_pairs
        self.no_token = vocabulary.no_token
        data, self.offsets = flatten_bytes(pre_tokens)
        starts, sentinel = self.offsets[:-1], len(data)
        self.token = np.append(vocabulary.byte_ids[data], np.int32(self.no_token))
        # A pre-token that is in the vocabulary is emitted as is, even if no sequence of merges produces it.
        vocab_ids = (
            pc.index_in(pre_tokens, vocabulary.tokens)
            .fill_null(self.no_token)
            .to_numpy()
        )
        in_vocab = vocab_ids != self.no_token
        self.token[:-1][np.repeat(in_vocab, np.diff(self.offsets))] = self.no_token
        self.token[starts[in_vocab]] = vocab_ids[in_vocab]

        self.next = np.arange(1, sentinel + 2)
        self.previous = np.arange(-1, sentinel)
        self.next[self.offsets[1:] - 1] = self.next[sentinel] = self.previous[
            starts
        ] = sentinel
        self.pair = self.rank_of_pairs(self.token, self.token[self.next])
        self.queue = RankQueue(self.no_token)
        self.queue.push(self.pair, np.arange(sentinel + 1))

    def run(self) -> pa.ListArray:
        """Merge until no mergeable pair remains, and return each pre-token's ids."""
        while self.queue:
            rank, candidates = self.queue.pop()
            valid_candidates = candidates[self.pair[candidates] == rank]
            if len(valid_candidates):
                self._merge(rank, np.sort(valid_candidates))
        positions = np.flatnonzero(self.token != self.no_token)
        return pa.ListArray.from_arrays(
            positions.searchsorted(self.offsets).astype(np.int32), self.token[positions]
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Batch-merge the pairs starting at ``candidates``, with the same result as merging left to right."""
        positions = self._without_overlaps(candidates)
        removed = self.next[positions]
        right = self.next[removed]
        follows_merge = np.concatenate([[False], right[:-1] == positions[1:]])
        left_ranks = self.rank_of_pairs(
            np.where(follows_merge, rank, self.token[self.previous[positions]]), rank
        )
        right_ranks = self.rank_of_pairs(rank, self.token[right])

        if min(left_ranks.min(), right_ranks.min()) < rank:
            self._merge_in_turn(rank, candidates)
            return

        self.token[removed] = self.pair[removed] = self.no_token
        self.token[positions], self.pair[positions] = rank, right_ranks
        self.next[positions], self.previous[right] = right, positions
        left = self.previous[positions]
        self.pair[left] = left_ranks
        changed = np.concatenate([positions, left[~follows_merge]])
        self.queue.push(self.pair[changed], changed)

    def _merge_in_turn(self, rank: int, candidates: np.ndarray) -> None:
        """Merge pairs sequentially, for cases where a merge creates a lower-rank pair that takes priority.

        This happens in vocabularies that were extended after training. Such a pair always includes the newly merged
        token, so it can be found without the queue.
        """
        token_ids = self.token
        pair_ranks = self.pair
        changed = []
        for pos in candidates.tolist():
            while pair_ranks[pos] <= rank:
                left, removed = self.previous[pos], self.next[pos]
                right = self.next[removed]
                token_ids[pos] = pair_ranks[pos]
                token_ids[removed] = pair_ranks[removed] = self.no_token
                self.next[pos], self.previous[right] = right, pos
                pair_ranks[[left, pos]] = self.rank_of_pairs(
                    token_ids[[left, pos]], token_ids[[pos, right]]
                )
                changed += [left, pos]
                if pair_ranks[left] <= pair_ranks[pos]:
                    pos = left
        positions = np.unique(changed)
        self.queue.push(pair_ranks[positions], positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each chain of overlapping pairs (e.g. ``aaaa``), starting from the left."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        chain_start = np.maximum.accumulate(np.where(np.r_[False, overlaps], 0, index))
        return positions[(index - chain_start) % 2 == 0]
