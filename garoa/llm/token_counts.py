"""Count the tokens a unigram tokenizer would produce for each text, without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces in a word. The Viterbi recurrence tracks the best score and that
path's piece count at every position, so no backpointers or token lists are needed.

The distinct words in a few megabytes of text are processed as a vectorised batch, one position at a time. Long words
are streamed instead, using a ring buffer sized for the longest piece. Both methods give the same count.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from garoa.llm.documents import map_texts
from garoa.llm.words import flatten_bytes

_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 8 << 20
_LONG_WORD_CHARS = 256
_LATTICE_CHARS = 1 << 17
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)


def mark_spaces(text: str) -> str:
    """Apply minimal SentencePiece normalisation: replace each space with ``▁`` and prepend one."""
    return text and "▁" + text.replace(" ", "▁")


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer's piece scores, text normaliser and byte fallback setting for unknown characters."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces


def load_sentencepiece(path: str) -> UnigramModel:
    """Load the pieces, scores and normaliser from a SentencePiece model file.

    BPE models can also be loaded, but text is then segmented by best total score, as in a unigram tokenizer with the
    same vocabulary. This differs from applying the BPE merges.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = range(sp.get_piece_size())
    special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
    scores = {
        sp.id_to_piece(i): sp.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in special_checks)
    }
    return UnigramModel(
        scores, any(map(sp.is_byte, piece_ids)), lambda text: sp.normalize(text)
    )


def count_tokens(docs_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row of ``docs_df``, excluding BOS and EOS tokens.

    Follows the rules of SentencePiece and Hugging Face tokenizers, using double precision like the latter. Ties
    between paths to a position are broken by the longest final piece. An out-of-vocabulary character scores 10 below
    the lowest-scoring piece and counts as one token per UTF-8 byte; without byte fallback, consecutive unknown
    characters count as a single token. Null and empty texts have no tokens. IDs are passed through unchanged, and
    other columns are ignored.
    """
    if not model.scores:
        raise ValueError("the vocabulary is empty")
    return docs_df.select(
        "doc_id",
        map_texts(partial(TokenCounter, model), "bigint", _SLICE_BYTES).alias(
            "n_tokens"
        ),
    )


class TokenCounter:
    """Counts tokens once per distinct word. If tokens can span word boundaries, each text is treated as one word."""

    def __init__(self, model: UnigramModel, long_word_chars: int = _LONG_WORD_CHARS):
        self.model = model
        self.long_word_chars = long_word_chars
        self.automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(model.scores):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()
        # Represent unknown characters as an extra piece appended to the vocabulary.
        self.unknown = len(model.scores)
        self.pieces = [(len(piece), score) for piece, score in model.scores.items()]
        self.pieces.append((1, min(model.scores.values()) - _UNKNOWN_PENALTY))
        self.lengths, self.scores = map(np.array, zip(*self.pieces))
        self.longest_piece = int(self.lengths.max())
        self.alphabet = frozenset(piece for piece in model.scores if len(piece) == 1)
        self.by_words = "▁" in self.alphabet and not any(
            "▁" in piece.lstrip("▁") for piece in model.scores
        )

    def __call__(self, texts: pa.StringArray) -> pa.Int64Array:
        normalized = pa.array(
            map(self.model.normalize, texts.to_pylist()), pa.string(), size=len(texts)
        )
        words, offsets = (
            _split_on_metaspace(normalized)
            if self.by_words
            else (normalized, np.arange(len(texts) + 1))
        )
        encoded = words.dictionary_encode()
        counts = self._count_words(encoded.dictionary)[encoded.indices.to_numpy()]
        return pa.array(np.diff(np.r_[0, np.cumsum(counts)][offsets]))

    def count(self, text: str) -> int:
        """Return the number of tokens in a single text."""
        return self._streamed(self.model.normalize(text))

    def _count_words(self, words: pa.StringArray) -> np.ndarray:
        word_lengths = pc.utf8_length(words).to_numpy()
        counts = np.zeros(len(words), np.int64)
        for row in np.flatnonzero(word_lengths >= self.long_word_chars):
            counts[row] = self._streamed(words[row].as_py())
        # Batch words of similar length into one lattice so that few vectorised steps are nearly empty.
        short_rows = np.flatnonzero(
            (word_lengths > 0) & (word_lengths < self.long_word_chars)
        )
        short_rows = short_rows[word_lengths[short_rows].argsort()]
        for rows in _split_by_key(
            short_rows, np.cumsum(word_lengths[short_rows]) // _LATTICE_CHARS
        ):
            counts[rows] = self._side_by_side(words.take(rows), word_lengths[rows])
        return counts

    def _side_by_side(
        self, words: pa.StringArray, word_lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi over the concatenated words. A character's ``depth`` is its 1-based position in its word."""
        text = flatten_bytes(words)[0].tobytes().decode()
        word_ends = np.cumsum(word_lengths) - 1
        depth = np.arange(len(text)) - np.repeat(word_ends - word_lengths, word_lengths)
        utf8_widths = (
            np.searchsorted(
                _UTF8_STEPS, np.frombuffer(text.encode("utf-32-le"), "<u4"), "right"
            )
            + 1
        )
        arc_ends, piece_ids = self._arcs(text)
        arc_lengths = self.lengths[piece_ids]
        arc_depths = depth[arc_ends]
        # The sentinel position -1 represents the empty path before the first character of any word.
        predecessors = np.where(arc_lengths == arc_depths, -1, arc_ends - arc_lengths)
        scores = np.r_[np.full(len(text), -np.inf), 0.0]
        counts = np.zeros(len(scores), np.int32)
        ends_in_unk = np.zeros(len(scores), bool)

        # Process arcs by depth, then longest first, so a strict comparison breaks ties in favour of the longest piece.
        steps = (arc_depths + 1) * self.longest_piece - arc_lengths
        valid = np.flatnonzero(arc_lengths <= arc_depths)
        order = valid[
            steps[valid].astype(np.min_scalar_type(steps.max())).argsort(kind="stable")
        ]
        for arcs in _split_by_key(order, steps[order]):
            path_scores = scores[predecessors[arcs]] + self.scores[piece_ids[arcs]]
            improved = np.flatnonzero(path_scores > scores[arc_ends[arcs]])
            best_arcs = arcs[improved]
            end = arc_ends[best_arcs]
            prev = predecessors[best_arcs]
            is_unk = piece_ids[best_arcs] == self.unknown
            num_tokens = np.where(
                is_unk,
                utf8_widths[end] if self.model.byte_fallback else ~ends_in_unk[prev],
                1,
            )
            scores[end], counts[end], ends_in_unk[end] = (
                path_scores[improved],
                counts[prev] + num_tokens,
                is_unk,
            )
        return counts[word_ends]

    def _arcs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and piece ID of every match in ``text``, including unknown characters."""
        arc_ends, piece_ids = (
            np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        unk_positions = np.delete(
            np.arange(len(text)), arc_ends[self.lengths[piece_ids] == 1]
        )
        return (
            np.r_[arc_ends, unk_positions],
            np.r_[piece_ids, np.full(len(unk_positions), self.unknown)],
        )

    def _streamed(self, word: str) -> int:
        # The automaton yields arcs ordered by end position, then longest first.
        arcs = self.automaton.iter(word)
        if not self.alphabet.issuperset(word):
            unk_arcs = (
                (end, self.unknown)
                for end, char in enumerate(word)
                if char not in self.alphabet
            )
            arcs = heapq.merge(arcs, unk_arcs, key=itemgetter(0))
        # Ring buffer of the most recent positions. Position -1 is the empty path before the first character.
        buffer_size = self.longest_piece + 1
        scores = [0.0] * buffer_size
        counts = [0] * buffer_size
        current_end = last_unk_end = None
        for end, piece_id in arcs:
            length, score = self.pieces[piece_id]
            prev_slot = (end - length) % buffer_size
            path_score = scores[prev_slot] + score
            num_tokens = 1
            if end != current_end:
                current_end, slot = end, end % buffer_size
            elif path_score <= scores[slot]:
                continue
            if piece_id == self.unknown:
                num_tokens = (
                    len(word[end].encode())
                    if self.model.byte_fallback
                    else int(last_unk_end != end - 1)
                )
                last_unk_end = end
            scores[slot], counts[slot] = path_score, counts[prev_slot] + num_tokens
        return counts[(len(word) - 1) % buffer_size]


def _split_on_metaspace(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split ``texts`` before each run of ``▁`` and return the words with each text's offset into them."""
    data, offsets = flatten_bytes(texts)
    first, second, third = "▁".encode()
    metaspace_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[metaspace_starts] = True
    is_boundary[metaspace_starts + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, boundaries.searchsorted(offsets)


def _split_by_key(values: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into runs of equal ``keys``."""
    return np.split(values, np.flatnonzero(np.diff(keys)) + 1) if len(values) else []
