"""Test text statistics against a Python reference, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from garoa.llm import jobs, quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_value_combinations,
)


def brute_force_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(10)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "b\n",
        "b\n",
        "\n",
        "é#",
        "<\x0b",
        " ",
        "\r\n",
        "😀 ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 70)))) for n in range(500)
    ] + EDGE_CASE_ROWS
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    scored_df = quality.score_quality(documents(spark, rows))
    assert count_value_combinations(scored_df, "doc_id", *columns) == Counter(
        (n, *brute_force_quality_metrics(text or "")) for n, text in rows
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    good_acc = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    bad_acc = np.array([0.7, 0.9, 0.95, 0.8, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, good_acc, bad_acc)
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = quality.estimate(
        quality.RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], [good_acc, bad_acc], atol=0.02
    )


def test_filter_tolerates_one_negative_vote_and_drops_low_quality_docs(spark):
    good_rows = [(n, generate_text(n)) for n in range(60)] + [
        (None, "It is a short but quite ordinary note of just twelve words.")
    ]
    bad_rows = [
        (100 + n, generate_text(n).replace(" ", separator))
        for n in range(5)
        for separator in ("### ", " | ")
    ]
    docs = documents(
        spark, [*good_rows, good_rows[0], *bad_rows, (200, None), (201, "")]
    )
    negative_vote_df = quality.score_quality(docs).filter(
        "kept AND array_contains(votes, -1)"
    )
    assert (None,) in count_value_combinations(negative_vote_df, "doc_id")
    filtered_df = quality.filter_by_quality(docs, quality.fit_label_model(docs))
    assert filtered_df.columns == docs.columns
    assert count_value_combinations(filtered_df, "*") == count_value_combinations(
        documents(spark, [*good_rows, good_rows[0]]), "*"
    )


def test_clean_corpus_keeps_all_documents(spark):
    docs = documents(spark, [(n, generate_text(n, 12 + n)) for n in range(150)])
    assert quality.score_quality(docs).filter("NOT kept").isEmpty()


def test_predictions_match_held_out_labels(spark, larger_sample_dir):
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    predictions = dict(
        jobs.quality_verdicts(spark, larger_sample_dir)
        .filter("NOT base_failed")["doc_id", "kept"]
        .collect()
    )
    confusion_matrix = Counter(
        (label["quality"], predictions.get(label["doc_id"])) for label in labels
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(20, 19 * confusion_matrix[0, True])
