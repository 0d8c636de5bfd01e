"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

# The operators' intermediate and output column names, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row version bitmap hashes line count counts hash bucket number position group node blocks".split(),
    *"spans scan verdict closest ids votes kept n_words leaks item_id signature fingerprint draw rank".split(),
    "a.b c",
)


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic text from pronounceable pseudowords and English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(
                [
                    "the",
                    "of",
                    "and",
                    "a",
                    "to",
                    "in",
                    "is",
                    "it",
                    "for",
                    "as",
                    "on",
                    "by",
                ]
            )
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n "),
    (903, "İß \x00 𝔘 中文 é \x1c!"),
    (904, generate_text(904, 30_000)),
    (905, "x" * 50_000),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (906, generate_text(907)),
    (None, generate_text(908)),
    (None, None),
    (-(2**63), generate_text(909)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.select(
        *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES], "doc_id", "text"
    )


def load_sample_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def count_value_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns``, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))
