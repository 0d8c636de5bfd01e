"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage consumes the full output of the previous stage. All but the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, size

from garoa.llm import bpe, decontamination, line_dedup, quality
from garoa.llm.documents import find_materialized, stored
from garoa.llm.jaccard_join import JaccardJoin
from garoa.llm.jobs import BPE_RANKS, read_table, get_tokenizer_path
from garoa.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using a label model fitted on ``docs``. Drops null and empty texts."""
    return quality.filter_by_quality(docs, quality.fit_label_model(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line in only one document. Preserves all rows and recomputes ``n_chars``."""
    cleaned = line_dedup.drop_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster.

    Repeated rows count as duplicates, as do null and empty texts.
    """
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one. Null and empty texts are kept."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, ids`` and a hash of the decoded text. Treats null text as empty."""
    return bpe.round_trip(docs, bpe.load_ranks(get_tokenizer_path(BPE_RANKS))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the stages on the dataset's documents, materializing each result as Parquet.

    Results are written to ``out``, or to the shared directory by default. Rerunning with the same ``out`` resumes
    after the last completed stage, so each dataset needs its own directory. Existing output is never overwritten
    or deleted.
    """
    docs = read_table(spark, sf_dir)
    remaining = STAGES
    for stage_number, (name, _) in enumerate(STAGES, 1):
        if out and (result := find_materialized(spark, name, out)) is not None:
            docs, remaining = result, STAGES[stage_number:]
    for name, stage in remaining:
        docs = stored(stage(spark, docs, sf_dir), name, out)
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out",
        help="where the stages' results go; give it again to resume a stopped run",
    )
    args = parser.parse_args()
    encoded = run(build_session(), args.dataset, args.out)
    doc_count, token_count = encoded.agg(count("*"), F.sum("n_tokens")).first()
    print(f"{doc_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()
