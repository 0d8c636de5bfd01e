"""Jobs that run the corpus operators on a dataset directory with ``documents.parquet`` and ``benchmark.parquet``.

Each job reports on every document. Large outputs such as texts and token ids are returned as digests, so that two runs
can be compared cheaply. Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from garoa.llm import (
    bpe,
    credentials,
    decontamination,
    language,
    licenses,
    line_dedup,
    quality,
    sharding,
    token_counts,
)
from garoa.llm.jaccard_join import JaccardJoin
from garoa.llm.license_expressions import TERMS

SHARDS = 24
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")

# DuckDB reference query that defines the expected output of shared_lines.
SHARED_LINES_SQL = (
    resources.files(__package__)
    .joinpath("shared_lines.sql")
    .read_text(encoding="utf-8")
)


def read_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count, minimum edit distance and item ids."""
    leaks_df = decontamination.list_leaks(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_min("leaks.distance").alias("edit_distance"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias(
            "benchmark_items"
        ),
    )


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of shared lines dropped from each document and a digest of the remaining text."""
    deduplicated_df = line_dedup.drop_shared_lines(
        read_table(spark, sf_dir).select("doc_id", "text"), with_counts=True
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2(_text_bytes(), 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle into equal-length shards."""
    return sharding.assign_shards(
        read_table(spark, sf_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (octet_length(_text_bytes()).cast("long") + 8).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets and multi-part credentials in each document."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_secrets(read_table(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a 75% training split; ``rejected`` flags low-margin predictions."""
    docs = read_table(spark, sf_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return language.identify_language(
        docs, language.fit_dictionaries(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences found in each document. ``score`` rates restrictiveness from 0 (none found) to 1."""

    def format_labels(findings: Column) -> Column:
        return array_join(array_sort(array_distinct(flatten(findings["labels"]))), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    restriction_score = array_position(lit(list(TERMS)), col("terms")) / len(TERMS)
    return licenses.scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        coalesce(restriction_score, lit(0.0)).alias("score"),
        "terms",
    )


def unigram_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best-scoring SentencePiece segmentation."""
    model = token_counts.load_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return token_counts.count_tokens(read_table(spark, sf_dir), model)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at Jaccard >= 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, sf_dir)).classes()


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = bpe.load_ranks(get_tokenizer_path(BPE_RANKS, tokenizer_dir))
    return bpe.round_trip(read_table(spark, sf_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, its probability of good quality, and whether it passes the filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.score_quality(read_table(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good"
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")
