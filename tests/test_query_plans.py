"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from garoa.grains import DAILY, HOURLY
from garoa.operators import refine
from garoa.operators.extremes import daily_extremes
from garoa.operators.hourly import interpolate_temperature
from garoa.operators.trends import daily_trends
from tests.rows import make_raw_hourly, values


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_refinement_never_shuffles(awkward_data, plan_of):
    history_df = refine.daily_history(
        refine.silver_daily(refine.bronze_daily(awkward_data.raw(DAILY)))
    )
    hourly_df = refine.hourly_analytics(
        refine.silver_hourly(refine.bronze_hourly(awkward_data.raw(HOURLY)))
    )
    assert (
        count_shuffles(plan_of(history_df)) == count_shuffles(plan_of(hourly_df)) == 0
    )


def test_extremes_do_not_shuffle_and_trends_shuffle_once(awkward_data, plan_of):
    silver_df = refine.silver_daily(awkward_data.raw(DAILY))
    assert count_shuffles(plan_of(daily_extremes(silver_df))) == 0
    assert count_shuffles(plan_of(daily_trends(silver_df))) == 1


def test_deduplication_prunes_columns_and_reduces_before_shuffle(awkward_data, plan_of):
    plan = plan_of(awkward_data.daily("temp_max_c"))
    assert (
        "ReadSchema: struct<data:string,temp_max_c:double,codigo_ibge:bigint,landed_at:timestamp>"
        in plan
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_interpolating_a_400_year_gap_produces_balanced_partitions(spark):
    readings = [
        {"data_hora": f"{year}-01-01T00:00", "temperatura_c": 20.0}
        for year in (2025, 2425)
    ]
    interpolated_df = interpolate_temperature(
        refine.type_hourly(make_raw_hourly(spark, *readings))
    )
    partition_sizes = values(
        interpolated_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 146_097 * 24 + 1
    assert len(partition_sizes) >= 8 and max(partition_sizes) < sum(partition_sizes) / 7
