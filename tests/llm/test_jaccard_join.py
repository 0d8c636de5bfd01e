"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from garoa.llm import jaccard_join, jobs, minhash
from garoa.llm.jaccard_join import JaccardJoin
from garoa.llm.tiles import compare_in_tiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
    count_value_combinations,
)
from tests.rows import make_df, values


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))}
        if words
        else {text or ""}
    )


def brute_force_similar_pairs(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    similarities = {
        (a, b): overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(rows):
    edges = brute_force_similar_pairs(rows)
    components = [{node} for node in range(len(rows))]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[node][0], cluster_id, degrees[node])
        for node, cluster_id in enumerate(cluster_ids)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


LONG_TEXT_WORDS = generate_text(3, 400).split()
ROWS = [
    *[(n, apply_random_edits(generate_text(1, 200), n, n % 6)) for n in range(40)],
    *[(50 + n, " ".join(LONG_TEXT_WORDS[8 * n : 8 * n + 104])) for n in range(12)],
    *[
        (70 + n, generate_text(2, 60) + " " + generate_text(70 + n, 25))
        for n in range(15)
    ],
    (90, generate_text(4, 104)),
    (91, generate_text(4, 84)),
    (92, generate_text(5, 104)),
    (93, generate_text(5, 83)),
    (94, "Two words"),
    (95, "two, WORDS!"),
    (None, generate_text(4, 104)),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("block_texts", [384, 6])
def test_matches_brute_force_on_clusters_chains_shared_passages_and_edge_cases(
    spark, configure, block_texts
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    docs_df = documents(spark, ROWS)
    join = JaccardJoin(docs_df, block_texts=block_texts)
    assert count_value_combinations(join.classes(), "*") == brute_force_clusters(ROWS)

    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    cluster_ids = {cluster_id for _, cluster_id, _ in brute_force_clusters(ROWS)}
    assert count_value_combinations(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [*cluster_ids, 906]
    )

    canonical_ids = {canonical_id for _, canonical_id in join.copies().collect()}
    distinct_rows = [
        row for row in ROWS if row[0] in canonical_ids and row[0] in range(900)
    ]
    expected = {
        (distinct_rows[a][0], distinct_rows[b][0], similarity): 1
        for (a, b), similarity in brute_force_similar_pairs(distinct_rows).items()
    }
    assert (90, 91, 0.8) in expected
    assert count_value_combinations(join.pairs(), "*") == expected


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    def deduplicate(rows):
        return (
            JaccardJoin(
                make_df(spark, "doc_id bigint, text string, source string", rows)
            )
            .deduplicated()
            .collect()
        )

    rows = [(1, generate_text(1), source) for source in ("a", "b", None, "d")]
    (retained_row,) = deduplicate(rows)
    assert deduplicate(rows[::-1]) == [retained_row]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def compare_in_tiles_spy(members_df, compare, schema):
        partner_counts.append(sum(values(members_df, "partners")))
        return compare_in_tiles(members_df, compare, schema)

    partner_counts = []
    base_text = generate_text(6, 300)
    monkeypatch.setattr(jaccard_join, "compare_in_tiles", compare_in_tiles_spy)
    rows = [(n, apply_random_edits(base_text, n, 2)) for n in range(5000)] + [
        (5000, base_text + " " + generate_text(7, 45))
    ]
    clusters_df = JaccardJoin(documents(spark, rows), block_texts=100).classes()
    assert count_value_combinations(clusters_df, "class_id", "n_links") == {
        (0, 5000): 5001
    }
    assert sum(partner_counts) < 2 * len(rows)


@given(
    st.lists(st.sets(st.integers(0, 40), max_size=6), min_size=2, max_size=2),
    st.sampled_from([0.5, 0.8]),
)
def test_sets_near_same_centre_meet_similarity_threshold(differences, threshold):
    centre = set(range(30))
    a, b = (centre ^ difference for difference in differences)
    packed_sets = [
        np.array(sorted(shingle_set), np.uint64).tobytes()
        for shingle_set in (a, b, centre)
    ]
    if all(
        minhash.is_near_centre(packed_set, packed_sets[2], threshold)
        for packed_set in packed_sets[:2]
    ):
        assert len(a & b) / len(a | b) >= threshold


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_documents(sample_dir)]
    assert count_value_combinations(
        jobs.near_duplicate_classes(spark, sample_dir), "*"
    ) == brute_force_clusters(rows)


def test_pruning_cutoff_matches_posterior_probability():
    config = minhash.SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)
    for num_hashes in (32, 96, 160):
        min_matches = config.least_matches(num_hashes)
        densities = [
            grid**matches * (1 - grid) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < config.tolerance <= retained_posterior


@pytest.mark.parametrize("words, similarity, survivors", [(84, 0.8, 500), (44, 0.4, 0)])
def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs(
    words, similarity, survivors
):
    texts = pa.array(
        [generate_text(seed, length) for seed in range(500) for length in (104, words)]
    )
    signatures = np.array(
        [
            signature
            for *_, signature in minhash.MinHasher(minhash.SimilarityConfig())(texts)
        ],
        object,
    )
    pairs = np.frombuffer(b"".join(signatures), minhash.VALUE_TYPE).reshape(500, 2, -1)
    estimates = (pairs[:, 0] == pairs[:, 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() == pytest.approx(
        (similarity * (1 - similarity) / 160) ** 0.5, rel=0.15
    )
    left_indices, _ = minhash.Pruner(minhash.SimilarityConfig()).survivors(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
    )
    assert len(left_indices) == survivors


def test_computes_exact_jaccard_across_multiple_chunks(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 10)
    ranges = [(0, 30), (7, 8), (10, 40), (50, 60)]
    packed_sets = np.array(
        [np.arange(*bounds, dtype=np.uint64).tobytes() for bounds in ranges], object
    )
    assert minhash.jaccard(
        packed_sets, np.array([0, 0]), np.array([2, 3])
    ).tolist() == [0.5, 0.0]
