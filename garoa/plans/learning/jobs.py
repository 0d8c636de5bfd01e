"""Jobs that fit models to the latest daily observations and the recorded forecasts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from garoa.models import (
    forecast_skill,
    next_day,
    patterns,
    seasonal,
    weather_code,
    zones,
)
from garoa.operators.normals import temperature_anomalies
from garoa.plans.defaults import FORECAST_TEST_FROM, MODEL_TEST_FROM
from garoa.sources.dataset import Dataset
from garoa.sources.tables import Table
from garoa.workspace import unique_folder_path

log = logging.getLogger(__name__)

_TEMPERATURES = ("temp_max_c", "temp_min_c")


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into six zones by temperature, diurnal range, precipitation and solar radiation."""
    daily_df = Dataset(spark, data_dir).daily(
        *_TEMPERATURES, "precipitacao_total_mm", "radiacao_solar_mj_m2"
    )
    return zones.assign_zones(zones.climate_profiles(daily_df))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve per location, giving a smoothed normal for any date."""
    return seasonal.fit_seasonal_curves(Dataset(spark, data_dir).daily(*_TEMPERATURES))


def temperature_anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three spatial patterns that explain the most variance in temperature anomalies."""
    return patterns.anomaly_patterns(
        temperature_anomalies(Dataset(spark, data_dir).daily(*_TEMPERATURES))
    )


def next_day_temperature_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = MODEL_TEST_FROM,
    out: str | None = None,
) -> DataFrame:
    """Predict next-day maximum temperature on held-out dates and write model and persistence baseline errors."""
    predictions_df = next_day.predict_maximum(
        Dataset(spark, data_dir).daily(*_TEMPERATURES), test_from
    )
    _store_and_log_scores(
        next_day.evaluate_max_temperature(predictions_df), "temperature_scores", out
    )
    return predictions_df


def rain_tomorrow_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = MODEL_TEST_FROM,
    out: str | None = None,
) -> DataFrame:
    """Predict next-day rain probability on held-out dates and write model and base-rate scores."""
    predictions_df = next_day.predict_rain(
        Dataset(spark, data_dir).daily("chuva_mm"), test_from
    )
    _store_and_log_scores(next_day.rain_scores(predictions_df), "rain_scores", out)
    return predictions_df


def weather_code_imputation(
    spark: SparkSession, data_dir: str, test_from: date = MODEL_TEST_FROM
) -> DataFrame:
    """Predict weather codes from daily measures for days with a missing code and for held-out dates."""
    return weather_code.impute_weather_codes(
        Dataset(spark, data_dir).daily(*weather_code.INPUT_COLUMNS), test_from
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of fallback forecast temperatures against archived observations, by lead time in days."""
    return forecast_skill.error_by_lead(
        forecast_skill.pair_forecasts_with_observations(
            Dataset(spark, data_dir).calls()
        )
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, test_from: date = FORECAST_TEST_FROM
) -> DataFrame:
    """Fit a linear bias correction to forecast temperatures per lead time and evaluate it on later hours."""
    return forecast_skill.evaluate_bias_correction(
        forecast_skill.pair_forecasts_with_observations(
            Dataset(spark, data_dir).calls()
        ),
        test_from,
    )


def _store_and_log_scores(
    scores_df: DataFrame, table_name: str, out: str | None
) -> None:
    table = Table(
        scores_df.sparkSession,
        f"{out or unique_folder_path(scores_df.sparkSession, 'model')}/{table_name}",
    )
    log.info("%s: %s", table.path, table.store(scores_df).first().asDict())
