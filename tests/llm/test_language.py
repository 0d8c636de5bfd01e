"""Test language identification on held-out data and edge cases."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from garoa.llm import jobs
from garoa.llm.language import fit_dictionaries, identify_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
    count_value_combinations,
)

LATIN_TO_CYRILLIC = str.maketrans("abdefghiklmnoprstuvyz", "абдефгхиклмнопрстувыз")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 200)
                if n < 40
                else generate_text(n, 200).translate(LATIN_TO_CYRILLIC)
            ),
        )
        for n in range(70)
    ]
    lang = expr(
        "CASE WHEN doc_id < 40 THEN 'la' WHEN doc_id < 70 THEN 'cy' WHEN doc_id < 902 THEN 'no' END"
    )
    return documents(
        spark, [*rows, (0, generate_text(0, 200)), (80, "123"), *EDGE_CASE_ROWS[:4]]
    ).withColumn("lang", lang)


def test_model_is_size_bounded_and_independent_of_partitioning(labelled):
    model = fit_dictionaries(labelled, sample_rows=5, excerpt_chars=100)
    assert list(model) == ["la", "cy"]
    assert all(480 < len(dictionary.decode()) < 505 for dictionary in model.values())
    assert (
        fit_dictionaries(labelled.repartition(5), sample_rows=5, excerpt_chars=100)
        == model
    )
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(labelled, max_languages=1)


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, labelled):
    mostly_cyrillic = (
        generate_text(1000, 1000)
        + " "
        + generate_text(1001, 20_000).translate(LATIN_TO_CYRILLIC)
    )
    rows = [
        (1, generate_text(100)),
        (2, mostly_cyrillic),
        (3, "12 + 34"),
        (4, "完全不同的文字"),
        *EDGE_CASE_ROWS,
    ]
    predictions = identify_language(
        documents(spark, rows), fit_dictionaries(labelled)
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.margin <= 1 for row in predictions)
    predictions_by_id = {row.doc_id: (row.closest, row.language) for row in predictions}
    assert [predictions_by_id[doc_id] for doc_id in (1, 2, 4)] == [
        ("la", "la"),
        ("cy", "cy"),
        ("la", "und"),
    ]
    assert {predictions_by_id[doc_id] for doc_id in (3, 900, 901, 902)} == {
        ("und", "und")
    }


@pytest.mark.parametrize(
    "model, language",
    [({}, "und"), ({"la": generate_text(1).encode()}, "la"), ({"la": b"a"}, "und")],
)
def test_handles_empty_and_single_language_models(spark, model, language):
    assert count_value_combinations(
        identify_language(documents(spark, [(1, generate_text(1))]), model), "language"
    ) == {(language,): 1}


def test_held_out_accuracy_without_label_leakage(spark, larger_sample_dir, dataset_of):
    docs = load_sample_documents(larger_sample_dir)
    held_out_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        (
            doc["doc_id"],
            doc["text"],
            "xx" if doc["doc_id"] in held_out_labels else doc["lang"],
        )
        for doc in docs
    ]
    predictions = (
        jobs.document_languages(spark, dataset_of(masked_rows))
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in predictions} == set(held_out_labels)
    assert {row.lang_pred for row in predictions} == set(held_out_labels.values())
    assert sum(
        row.lang_pred == held_out_labels[row.doc_id] for row in predictions
    ) >= 0.97 * len(predictions)
