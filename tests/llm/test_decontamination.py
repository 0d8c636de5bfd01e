"""Test benchmark leak detection against a reference edit distance implementation."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import inline

from garoa.llm import decontamination, jobs
from garoa.llm.decontamination import ItemMatcher, find_leaks, list_leaks, remove_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_value_combinations,
)
from tests.rows import make_df

BENCHMARK_ITEM = "Which river flows through the old town of Examplia, and in what year was its first bridge built?"


def min_edit_distance(item, text):
    column = list(range(len(item) + 1))
    min_distance = column[-1]
    for char in text:
        prev_column, column = column, [0]
        for row, item_char in enumerate(item):
            column.append(
                min(
                    prev_column[row] + (char != item_char),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@pytest.mark.parametrize("percent", [0, 10, 25, 50])
@pytest.mark.parametrize("alphabet", ["ab", "abcdé中"])
def test_finds_all_matches_within_edit_threshold_with_correct_distance(
    alphabet, percent
):
    rng = random.Random(percent)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    match_count = 0
    for _ in range(150):
        edited_item = item = random_string(1, 90)
        max_edits = len(item) * percent // 100
        for _ in range(rng.randint(0, max_edits + 3)):
            pos = rng.randint(0, len(edited_item))
            edited_item = (
                edited_item[:pos]
                + random_string(0, 1)
                + edited_item[pos + rng.randint(0, 1) :]
            )
        text = random_string(0, 12) + edited_item + random_string(0, 12)
        distance = min_edit_distance(item, text)
        expected = [(7, distance, len(item))] if distance <= max_edits else []
        assert ItemMatcher([(7, item)], percent, 1)(pa.array([text])) == [expected]
        match_count += len(expected)
    assert match_count > 30


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_finds_partial_matches_within_per_window_edit_threshold(percent):
    rng = random.Random(percent)
    partial_match_count = 0
    for _ in range(100):
        words = [
            "".join(rng.choices("abcé", k=rng.randint(1, 4)))
            for _ in range(rng.randint(12, 26))
        ]
        start = rng.randint(0, len(words) - 12)
        item, text = " ".join(words), " ".join(
            words[start : start + rng.randint(11, 22)]
        )
        for _ in range(rng.randint(0, len(text) * percent // 100 + 1)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", " "])
                + text[pos + rng.randint(0, 1) :]
            )
        text = " ".join(
            f"{rng.choice(['', 'cab '])}{text}{rng.choice(['', ' bac'])}".split()
        )

        def get_match_distances(passages):
            return [
                edits
                for passage in passages
                if (edits := min_edit_distance(passage, text))
                <= len(passage) * percent // 100
            ]

        full_match_distances = get_match_distances([item])
        distances = full_match_distances or get_match_distances(
            " ".join(words[pos : pos + 13]) for pos in range(len(words) - 12)
        )
        expected = [(7, min(distances), len(item))] if distances else []
        assert ItemMatcher([(7, item)], percent, 20)(pa.array([text])) == [expected]
        partial_match_count += bool(distances) and not full_match_distances
    assert partial_match_count > 15


@pytest.mark.parametrize(
    "item",
    [generate_text(6, 90), "".join(map(chr, range(0x4E00, 0x5000)))],
    ids=["spaced", "unspaced"],
)
@pytest.mark.parametrize("min_chars", [20, 120])
def test_flags_long_excerpts_and_ignores_short_ones(item, min_chars):
    texts = pa.array([item[100:260], item[100 : 100 + min_chars * 3 // 4]])
    assert ItemMatcher([(7, item)], 10, min_chars)(texts) == [[(7, 0, len(item))], []]


@pytest.mark.parametrize(
    "unit, ending, distances",
    [
        ("0 ", "1 2 3", [3]),
        ("0 ", "what is the sum of all these numbers", [0]),
        ("00", "what is the sum of all these numbers", []),
    ],
)
def test_edit_distance_work_is_bounded_on_repetitive_text(
    monkeypatch, unit, ending, distances
):
    def distance_spy(item, start, end, window):
        window_lengths.append(len(window))
        return original_distance(item, start, end, window)

    window_lengths = []
    original_distance = decontamination._SearchItem._distance
    text = unit * 5000
    monkeypatch.setattr(decontamination._SearchItem, "_distance", distance_spy)
    (leaks,) = ItemMatcher([(7, unit * 45 + ending)], 10, 20)(pa.array([text]))
    assert [distance for _, distance, _ in leaks] == distances
    assert sum(window_lengths) < 2.1 * len(text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_detects_and_removes_edited_and_reformatted_leaks_among_edge_cases(
    spark, block_bytes
):
    contaminated_rows = [
        (1, f"{generate_text(1)} {BENCHMARK_ITEM} {generate_text(2)}"),
        (1, f"{generate_text(1)} {BENCHMARK_ITEM} {generate_text(2)}"),
        (2, BENCHMARK_ITEM.upper().replace(" ", "!!\n")),
        (
            None,
            generate_text(3, 20_000) + " " + BENCHMARK_ITEM.replace("river", "stream"),
        ),
    ]
    clean_rows = [(4, BENCHMARK_ITEM[:60]), (2, "yes"), *EDGE_CASE_ROWS]
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM.lower()),
        (11, None),
        (12, ""),
        (13, "yes"),
        (14, generate_text(5, 30)),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = make_df(spark, "item_id int, text string", items)

    leak_counts = count_value_combinations(
        find_leaks(docs_df, benchmark_df, block_bytes=block_bytes),
        "doc_id",
        "item_id",
        "distance",
    )
    expected = [(1, 0, 2), (2, 0, 1), (None, 5, 1)]
    assert leak_counts == {
        (doc_id, item_id, distance): count
        for doc_id, distance, count in expected
        for item_id in (10, None)
    }
    annotated_df = list_leaks(docs_df, benchmark_df, block_bytes=block_bytes)
    assert (
        count_value_combinations(
            annotated_df.select("doc_id", inline("leaks")),
            "doc_id",
            "item_id",
            "distance",
        )
        == leak_counts
    )
    assert count_value_combinations(
        annotated_df.filter("size(leaks) = 0"), "doc_id"
    ) == count_value_combinations(documents(spark, clean_rows), "doc_id")
    decontaminated_df = remove_leaks(docs_df, benchmark_df, block_bytes=block_bytes)
    assert decontaminated_df.columns == docs_df.columns
    assert count_value_combinations(decontaminated_df, "*") == count_value_combinations(
        documents(spark, clean_rows), "*"
    )


def test_report_evaluates_rows_independently_without_shuffle(spark, dataset_of, capsys):
    other_item = generate_text(8, 30)
    rows = [
        (1, BENCHMARK_ITEM[:-3]),
        (1, BENCHMARK_ITEM[:-3]),
        (1, generate_text(1)),
        (2, None),
        (None, BENCHMARK_ITEM),
        (None, generate_text(2)),
    ]
    data_dir = dataset_of(
        [*rows, (3, f"{other_item} {BENCHMARK_ITEM}")],
        [(5, BENCHMARK_ITEM), (12, other_item)],
    )
    report_df = jobs.benchmark_contamination(spark, data_dir)
    report_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert count_value_combinations(report_df, "*") == {
        (1, True, 1, 2, "5"): 2,
        (1, False, 0, None, ""): 1,
        (2, False, 0, None, ""): 1,
        (3, True, 2, 0, "5,12"): 1,
        (None, True, 1, 0, "5"): 1,
        (None, False, 0, None, ""): 1,
    }


def test_empty_benchmark_matches_nothing(spark, dataset_of):
    assert jobs.benchmark_contamination(
        spark, dataset_of([(1, BENCHMARK_ITEM)])
    ).collect() == [(1, False, 0, None, "")]
