"""Test that shards are balanced, contiguously numbered, well shuffled and deterministic."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from garoa.llm import jobs
from garoa.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, count_value_combinations
from tests.rows import values

ROWS = (
    [(n, f"text {n}") for n in range(150)]
    + [(7, "again")] * 60
    + [(None, str(n)) for n in range(30)]
    + EDGE_CASE_ROWS
)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 100, 1057])
def test_permute_index_is_a_permutation_for_any_size(spark, size):
    indices = values(
        spark.range(size).select(permute_index(col("id"), size, 5).alias("place")),
        "place",
    )
    assert sorted(indices) == list(range(size))
    if size > 1000:
        assert abs(np.corrcoef(indices, range(size))[0, 1]) < 0.1
        assert abs(np.corrcoef(indices[1:], indices[:-1])[0, 1]) < 0.1


def test_permute_index_does_not_overflow_at_a_trillion_rows(spark):
    size = 10**12 + 1
    indices = values(
        spark.range(size - 200, size).select(
            permute_index(col("id"), size, 0).alias("place")
        ),
        "place",
    )
    assert (
        len(set(indices)) == 200
        and 0 <= min(indices) < size / 10
        and 0.9 * size < max(indices) < size
    )


def test_shard_assignment_depends_only_on_rows_and_seed(
    spark, as_on_a_cluster, configure
):
    def get_assignments(docs, **options):
        return count_value_combinations(
            assign_shards(docs, 24, **options), "doc_id", "text", "shard", "slot"
        )

    baseline = get_assignments(documents(spark, ROWS).withColumn("slot", lit("theirs")))
    assert Counter(row[:2] for row in baseline) == Counter(ROWS)
    assert sorted(slot * 24 + shard for *_, shard, slot in baseline) == list(
        range(len(ROWS))
    )

    configure("spark.sql.shuffle.partitions", "3")
    assert get_assignments(documents(spark, ROWS[::-1]), flooded_rows=10) == baseline
    assert len(get_assignments(documents(spark, ROWS), seed=1) & baseline) < 30


def test_shards_are_written_in_slot_order(spark, tmp_path, as_on_a_cluster):
    write_shards(
        documents(spark, ROWS[:100]).select("doc_id", "text"),
        str(tmp_path / "shards"),
        3,
    )
    for shard, row_count in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(row_count))


def test_report_uses_no_python_udfs_and_one_shuffle(spark, dataset_of, capsys):
    report_df = jobs.shuffled_shards(spark, dataset_of([(1, "é"), (2, None)]))
    report_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan) and plan.count("- Exchange") == 1
    assert count_value_combinations(
        report_df, "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    ) == {
        (1, 10, zlib.crc32("é".encode()), "rows", 0, None): 1,
        (2, 8, 0, "rows", 0, None): 1,
    }
