"""Analyses of the latest version of each hourly reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import hourly, rainfall, sketches
from garoa.schemas import HOURLY_MEASURES
from garoa.sources.dataset import Dataset


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly readings into daily metrics per place, including the hour of peak temperature."""
    return hourly.roll_up_days(Dataset(spark, data_dir).hourly(*HOURLY_MEASURES))


def day_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize typical night, morning, afternoon and evening conditions per place and month."""
    return hourly.day_period_profile(
        Dataset(spark, data_dir).hourly(
            "temperatura_c", "umidade_relativa", "precipitacao_mm"
        )
    )


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more hours in which a place's temperature does not change."""
    return hourly.find_stuck_temperature_runs(
        Dataset(spark, data_dir).hourly("temperatura_c")
    )


def hourly_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build regular hourly temperature series, filling short gaps by interpolation."""
    return hourly.interpolate_temperature(
        Dataset(spark, data_dir).hourly("temperatura_c")
    )


def peak_rain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's peak rainfall over 1, 3, 6 and 24 hours, with the end time of each window."""
    return rainfall.peak_intensity(Dataset(spark, data_dir).hourly("precipitacao_mm"))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate low, median and high temperature percentiles per state and hour of day."""
    return sketches.temperature_percentiles(
        Dataset(spark, data_dir).hourly("temperatura_c")
    )
