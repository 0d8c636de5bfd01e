"""Test models against exact NumPy results, or against their baselines on held-out days."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from garoa.models import next_day, patterns, weather_code, zones
from garoa.plans.learning import jobs
from garoa.plans.statements import build_statement
from garoa.schemas import SILVER_DAILY
from garoa.sources.dataset import Dataset
from tests.comparison import run_sql
from tests.rows import make_df, values

TEST_FROM = date(2025, 9, 1)
VALID_TEMPERATURE_FILTER = "abs(temp_max_c) <= 60 AND abs(temp_min_c) <= 60"


def load_daily_rows(data_dir, condition):
    return run_sql(
        data_dir, f"SELECT * FROM ({build_statement('daily_means')}) WHERE {condition}"
    ).to_pandas()


def get_daily_keys(pdf):
    return set(zip(pdf.codigo_ibge, pdf.data))


def filter_with_previous_day(pdf):
    daily_keys = get_daily_keys(pdf)
    return pdf[
        [
            (code, day - timedelta(days=1)) in daily_keys
            for code, day in zip(pdf.codigo_ibge, pdf.data)
        ]
    ]


@pytest.mark.parametrize(
    "temperatures, used", [([20.0], 1), ([20.0] * 3, 1), ([20.0, 20.0, 25.0], 2)]
)
def test_assign_zones_handles_too_few_distinct_locations(spark, temperatures, used):
    schema = "codigo_ibge bigint, " + ", ".join(
        f"{name} double" for name in zones.FEATURES
    )
    profiles_df = make_df(
        spark,
        schema,
        [(code, temp_c, 0.1, 3.0, 18.0) for code, temp_c in enumerate(temperatures)],
    )
    assert len(set(values(zones.assign_zones(profiles_df), "zone"))) == used


@pytest.mark.parametrize(
    "predict, estimate",
    [(next_day.predict_maximum, "predicted_c"), (next_day.predict_rain, "probability")],
)
def test_predictions_do_not_leak_same_day_or_future_data(
    spark, sample_dir, predict, estimate
):
    measures = ("temp_max_c", "temp_min_c", "chuva_mm")
    day = date(2025, 10, 1)
    daily_df = Dataset(spark, sample_dir).daily(*measures)
    perturbed_df = daily_df.withColumns(
        {name: col(name) + (col("data") >= day).cast("int") * 3 for name in measures}
    )
    before, after = (
        dict(
            values(
                predict(df, TEST_FROM).where(col("data") == day),
                "codigo_ibge",
                estimate,
            )
        )
        for df in (daily_df, perturbed_df)
    )
    assert before and after == pytest.approx(before)


def test_models_fall_back_without_training_data(awkward_data):
    daily_df = awkward_data.daily("chuva_mm", *weather_code.INPUT_COLUMNS)
    early_cutoff = date(2000, 1, 1)
    assert (
        next_day.predict_maximum(daily_df, early_cutoff)
        .where("NOT predicted_c <=> previous_c")
        .isEmpty()
    )
    assert set(
        values(
            next_day.predict_rain(daily_df, early_cutoff), "base_rate", "probability"
        )
    ) == {(0.5, 0.5)}
    assert set(
        values(
            weather_code.impute_weather_codes(daily_df, early_cutoff), "predicted_code"
        )
    ) == {None}


def test_models_handle_edge_case_rows(spark, awkward_dir):
    assert np.isfinite(
        values(jobs.next_day_temperature_model(spark, awkward_dir), "predicted_c")
    ).all()
    assert all(
        0 <= prob <= 1
        for prob in values(jobs.rain_tomorrow_model(spark, awkward_dir), "probability")
    )
    assert set(
        values(jobs.weather_code_imputation(spark, awkward_dir), "predicted_code")
    ) <= {0, 3, 61}


def test_weather_code_imputation_supports_150_classes(spark):
    # Codes 100 and above are the rarest classes, and the only ones the features can separate.
    rows = [
        {
            "codigo_ibge": 1,
            "data": day,
            "precipitacao_total_mm": float(max(code, 99)),
            "codigo_tempo_wmo": code,
        }
        for code in range(150)
        for day in [date(2025, 1, 1)] * (5 if code >= 100 else 6) + [TEST_FROM]
    ]
    predictions_df = weather_code.impute_weather_codes(
        make_df(spark, SILVER_DAILY, rows), TEST_FROM, depth=30
    )
    rare_codes_df = predictions_df.where("codigo_tempo_wmo >= 100")
    assert min(values(rare_codes_df, "predicted_code")) >= 100
    assert rare_codes_df.where("predicted_code = codigo_tempo_wmo").count() >= 29


def assert_leading_patterns(patterns_pdf, anomalies_pdf):
    matrix = anomalies_pdf.pivot(
        index="data", columns="codigo_ibge", values="anomaly_c"
    ).fillna(0)
    loadings = patterns_pdf.pivot(
        index="codigo_ibge", columns="pattern_no", values="loading"
    )
    assert list(loadings.index) == list(matrix.columns)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-7)
    eigenvalues = np.square(np.linalg.svd(matrix).S)
    variance_ratios = np.square(matrix @ loadings).sum() / eigenvalues.sum()
    np.testing.assert_allclose(
        patterns_pdf.explained_share,
        variance_ratios[patterns_pdf.pattern_no],
        atol=1e-9,
    )
    assert (np.diff(variance_ratios) <= 1e-12).all()
    assert variance_ratios.sum() >= 0.99 * eigenvalues[:3].sum() / eigenvalues.sum()


def make_anomalies_df(spark, matrix):
    rows = [
        (code, date(2025, 1, 1) + timedelta(days=day), value)
        for (day, code), value in np.ndenumerate(np.array(matrix, float))
    ]
    return make_df(spark, "codigo_ibge bigint, data date, anomaly_c double", rows)


@pytest.mark.parametrize(
    "matrix",
    [[[1, 2, 0, -3], [-1, -2, 0, 3]], np.random.default_rng(0).normal(size=(90, 120))],
    ids=["one direction", "noise"],
)
def test_anomaly_patterns_handle_rank_one_and_noise_matrices(spark, matrix):
    anomalies_df = make_anomalies_df(spark, matrix)
    assert_leading_patterns(
        patterns.anomaly_patterns(anomalies_df).toPandas(), anomalies_df.toPandas()
    )


@pytest.mark.parametrize(
    "matrix",
    [[[1, 2], [3, 4]], np.zeros((3, 3))],
    ids=["two locations", "no anomalies"],
)
def test_anomaly_patterns_are_empty_for_degenerate_input(spark, matrix):
    assert patterns.anomaly_patterns(make_anomalies_df(spark, matrix)).isEmpty()


def test_non_convergence_raises_arithmetic_error(spark, monkeypatch):
    monkeypatch.setattr(patterns, "_MAX_PASSES", 1)
    rows = [
        (code, date(2025, 1, day), float(code * day % 5))
        for code in range(4)
        for day in range(1, 5)
    ]
    with pytest.raises(ArithmeticError):
        patterns.anomaly_patterns(
            make_df(spark, "codigo_ibge bigint, data date, anomaly_c double", rows)
        )

    monkeypatch.setattr(zones, "_MAX_STARTS", 0)
    with pytest.raises(ArithmeticError):
        zones.assign_zones(
            spark.range(9).selectExpr(
                *[f"double(id) AS {name}" for name in zones.FEATURES]
            )
        )
