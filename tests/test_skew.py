"""Test that skew-aware joins and sorts return exact results and distribute rows across partitions."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from garoa.operators.skew import exact_median, lookup_join, with_global_position
from tests.rows import make_df, values


def max_partition_rows(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "how, expected",
    [("inner", 3000), ("left", 4000), ("left_semi", 3000), ("left_anti", 1000)],
)
def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, as_on_a_cluster, how, expected
):
    facts_df = spark.range(0, 4000, numPartitions=16).select(
        "id", when(col("id") % 2 == 1, col("id")).alias("key")
    )
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(None, "hot"), *[(key, "cold") for key in range(2000)]],
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    ids = values(joined_df, "id")
    assert len(ids) == len(set(ids)) == expected
    assert max_partition_rows(joined_df) < 1500


def test_broadcast_threshold_counts_bytes_not_rows(spark, configure):
    configure("spark.garoa.broadcastBytes", "1000")
    facts_df = spark.range(10)
    small_df, large_df = (
        make_df(spark, "id bigint, names array<string>", [(1, ["x" * size])])
        for size in (10, 2000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts_df, small_df, ["id"])
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        lookup_join(facts_df, large_df, ["id"])
    )


def test_global_position_follows_sort_order_and_distributes_duplicates(
    spark, as_on_a_cluster
):
    df = spark.range(0, 3000, numPartitions=12).select(
        when(col("id") % 3 == 0, -col("id")).alias("value")
    )
    numbered_df = with_global_position(df, ["value"])
    assert values(numbered_df.sort("position"), "position", "value") == list(
        enumerate([None] * 2000 + [*range(-2997, 1, 3)])
    )
    assert max_partition_rows(numbered_df) < 1000


def test_exact_median_matches_statistics_median(spark, as_on_a_cluster):
    rng = random.Random(0)
    groups = {
        key: [float(rng.randrange(50)) for _ in range(size)]
        for key, size in {None: 400, "a": 1, "b": 2, "c": 31}.items()
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = exact_median(
        make_df(spark, "key string, value double", rows), ["key"], "value"
    )
    assert set(map(tuple, medians_df.collect())) == {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
