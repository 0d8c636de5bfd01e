"""Test that the approximate monitoring jobs stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, current_date, lit, sign, when

from garoa.operators import sketches
from garoa.plans.hourly.jobs import approx_temperature_percentiles
from garoa.plans.quality.jobs import (
    approx_distinct_coverage,
    approx_most_relanded_places,
)
from garoa.plans.statements import build_statement
from tests.comparison import run_sql
from tests.rows import values


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"""
        SELECT uf, hour(data_hora) AS hora, list(temperatura_c) AS known
        FROM ({build_statement("hourly_latest")})
        WHERE temperatura_c IS NOT NULL
        GROUP BY ALL
    """
    groups = {
        (row["uf"], row["hora"]): np.array(row["known"])
        for row in run_sql(data_dir, sql).to_pylist()
    }
    estimates = approx_temperature_percentiles(spark, data_dir).collect()
    assert {(row.uf, row.hora): row.reading_count for row in estimates} == {
        key: len(temperatures) for key, temperatures in groups.items()
    }
    for row in estimates:
        temperatures = groups[row.uf, row.hora]
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[-3:]):
            assert estimate in temperatures
            assert (temperatures < estimate).mean() <= quantile + 0.01
            assert (temperatures <= estimate).mean() >= quantile - 0.01


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in run_sql(data_dir, build_statement("typed_hourly")).to_pylist():
        if timestamp := row["data_hora"]:
            for label in (f"{timestamp:%Y-%m-%d}", f"{timestamp:%Y-%m}", "all"):
                rows_by_period[label].append(
                    (
                        (
                            row["municipio"],
                            row["uf"],
                            row["latitude"],
                            row["longitude"],
                        ),
                        timestamp,
                    )
                )
    estimates = approx_distinct_coverage(spark, data_dir).collect()
    assert {row.period_label: row.row_count for row in estimates} == {
        label: len(rows) for label, rows in rows_by_period.items()
    }
    for row in estimates:
        readings = set(rows_by_period[row.period_label])
        assert row.readings_estimate == pytest.approx(len(readings), rel=0.05, abs=2)
        assert row.places_estimate == pytest.approx(
            len({location for location, _ in readings}), rel=0.05, abs=2
        )


def test_heavy_hitters_are_reported_with_counts_within_tolerance(spark, data_dir):
    sql = """
        SELECT data_referencia, upper(replace(municipio, 'ß', 'SS')) AS name, estados.uf,
            if(isfinite(latitude), latitude, NULL) AS north, longitude, count(*) AS n
        FROM raw_horario LEFT JOIN estados ON raw_horario.uf = nome_uf
        GROUP BY ALL
    """
    exact_counts = {
        tuple(row.values())[:-1]: row["n"] for row in run_sql(data_dir, sql).to_pylist()
    }
    reported = {
        row[:5]: row for row in approx_most_relanded_places(spark, data_dir).collect()
    }
    daily_totals = defaultdict(int)
    for (day, *_), count in exact_counts.items():
        daily_totals[day] += count
    assert reported and set(reported) <= set(exact_counts)
    for key, count in exact_counts.items():
        total = daily_totals[key[0]]
        if key in reported:
            assert count >= 0.01 * total
            assert reported[key][5:] == (pytest.approx(count, abs=0.005 * total), total)
        else:
            assert count < 0.02 * total


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    latitude = when(col("id") % 50 != 0, col("id") / 1e4)
    locations_df = spark.range(0, 100_000, numPartitions=7).select(
        current_date().alias("data_referencia"),
        lit("VILA").alias("municipio"),
        lit("PA").alias("uf"),
        latitude.alias("latitude"),
        lit(["-0.0", "0.0"])[sign(col("id") % 100).cast("int")]
        .cast("double")
        .alias("longitude"),
    )
    assert set(map(str, values(locations_df.limit(100), "longitude"))) == {
        "-0.0",
        "0.0",
    }
    assert values(
        sketches.find_frequent_places(locations_df), "latitude", "rows_estimate"
    ) == [(None, pytest.approx(2000, abs=500))]
