"""Test the Arrow array helpers against pure-Python reference implementations."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, unhex

from garoa.llm import words
from garoa.llm.documents import map_texts

TEXTS = st.lists(st.text("aAbÉ9_ .\n\x0b —中", max_size=30), min_size=1, max_size=5)


@given(TEXTS)
def test_split_and_normalize_handle_sliced_arrays(texts):
    array = pa.array(["left out", *texts])[1:]
    assert words.split_words(array, words.NOT_BLANK).to_pylist() == [
        re.findall(r"[^ \t-\r]+", t) for t in texts
    ]
    assert words.normalize_text(array).to_pylist() == [
        " ".join(re.findall(r"[^\W_]+", t.lower())) for t in texts
    ]


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=7), min_size=1, max_size=6))
def test_ngram_hashes_match_iff_words_match(texts):
    word_lists = pa.array(texts, pa.list_(pa.string()))
    hashes, offsets = words.hash_windows(
        words.hash_words(word_lists.values), word_lists.offsets.to_numpy(), 3
    )
    ngrams = [
        [tuple(text[i : i + 3]) for i in range(max(len(text) - 2, bool(text)))]
        for text in texts
    ]
    assert [end - start for start, end in pairwise(offsets)] == list(map(len, ngrams))
    flat_ngrams = sum(ngrams, [])
    assert (
        len(set(zip(flat_ngrams, hashes))) == len(set(flat_ngrams)) == len(set(hashes))
    )


def test_map_texts_passes_bounded_batches_of_unsplit_valid_texts(spark):
    def with_batch_size(texts):
        return [(text, len("".join(texts.to_pylist()))) for text in texts.to_pylist()]

    texts = F.array(
        *map(lit, ["ab", None, "cd", "longer than a slice"]),
        unhex(lit("FF")).cast("string")
    )
    result_col = map_texts(
        lambda: with_batch_size, "struct<text: string, slice: int>", slice_bytes=5
    )
    rows = (
        spark.range(1).select(explode(texts).alias("text")).select(result_col).collect()
    )
    assert [tuple(row[0]) for row in rows] == [
        ("ab", 4),
        ("", 4),
        ("cd", 4),
        ("longer than a slice", 19),
        ("�", 1),
    ]
