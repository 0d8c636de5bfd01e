"""End-to-end tests for the corpus pipeline, and empty-input tests for every job."""

import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from garoa.llm import jobs
from garoa.llm.documents import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import values

FOOTER = generate_text(50, 12)
ITEM = generate_text(51, 30)
ROWS = [
    *[(n, f"{generate_text(n)}\n{FOOTER}") for n in range(1, 6)],
    (6, generate_text(6).replace(" ", "$$$ ") + f"\n{FOOTER}"),
    (7, generate_text(7, 200)),
    (8, generate_text(7, 200) + " and more"),
    (9, f"{generate_text(9)} {ITEM[:70]}x{ITEM[70:]}"),
    (10, None),
]


def test_each_stage_consumes_previous_stage_output(spark, dataset_of, tokenizer_dir):
    result = corpus_pipeline.run(spark, dataset_of(ROWS, [(1, ITEM)])).collect()
    # Document 5 keeps its footer because document 6 is filtered out before line deduplication.
    expected = {
        **{n: generate_text(n) for n in range(1, 5)},
        5: ROWS[4][1],
        7: generate_text(7, 200),
    }
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }
    assert sorted((row.doc_id, row.decoded_sha256) for row in result) == sorted(
        digests.items()
    )
    assert all(row.n_tokens == len(row.ids) > 80 for row in result)


def test_shared_line_removal_does_not_hide_contamination(
    spark, dataset_of, tokenizer_dir
):
    item = "\n".join(generate_text(seed, 16) for seed in (60, 61, 62))
    rows = [
        *[
            (n, f"{generate_text(n)} {item} {generate_text(n + 20)}")
            for n in range(1, 4)
        ],
        (4, generate_text(4)),
        (5, generate_text(5)),
    ]
    assert sorted(
        values(corpus_pipeline.run(spark, dataset_of(rows, [(1, item)])), "doc_id")
    ) == [4, 5]


def test_failed_run_resumes_after_last_completed_stage(
    spark, dataset_of, tmp_path, monkeypatch
):
    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            should_fail = started_stages == [1, 2]
            return docs.filter(
                raise_error("stopped").isNull()
                if should_fail
                else docs.doc_id != doc_id
            )

        return f"without_{doc_id}", stage

    started_stages = []
    data_dir = dataset_of(ROWS[:5])
    output_dir = str(tmp_path / "run [1]")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), make_drop_stage(3)],
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    for _ in range(2):
        assert sorted(
            values(corpus_pipeline.run(spark, data_dir, output_dir), "doc_id")
        ) == [4, 5]
        assert started_stages == [1, 2, 2, 3]


@pytest.mark.parametrize(
    "stage, rows_out",
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 12, 9, 12, 12])),
)
def test_stage_handles_edge_case_rows(
    spark, dataset_of, tokenizer_dir, stage, rows_out
):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = stored(stage(spark, docs, dataset_of([], [(1, ITEM)])), "stage")
    assert result.count() == rows_out
    assert stage is corpus_pipeline.encode_tokens or result.dtypes == docs.dtypes


def test_drop_shared_lines_recomputes_n_chars(spark, dataset_of):
    data_dir = dataset_of([(n, f"é\n{FOOTER}", None, None, 99) for n in range(3)])
    cleaned_df = corpus_pipeline.drop_shared_lines(
        spark, jobs.read_table(spark, data_dir), data_dir
    )
    assert values(cleaned_df.sort("doc_id"), "n_chars") == [1, 1, 2 + len(FOOTER)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.shared_lines,
        jobs.shuffled_shards,
        jobs.secret_spans,
        jobs.document_languages,
        jobs.license_notices,
        jobs.unigram_token_counts,
        jobs.near_duplicate_classes,
        jobs.bpe_round_trip,
        jobs.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, dataset_of, tokenizer_dir, job):
    assert job(spark, dataset_of([])).collect() == []
