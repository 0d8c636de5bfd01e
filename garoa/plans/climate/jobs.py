"""Analyses of the latest version of each daily observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import extremes, normals, reports, spells, trends
from garoa.schemas import EXTREME_MEASURES, WEATHER_CODE
from garoa.sources.dataset import Dataset

_TEMPERATURES = ("temp_max_c", "temp_min_c")


def calendar_day_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day moving averages, rain totals and anomalies, unbiased by gaps, duplicates or zero fill."""
    return trends.calendar_trends(
        Dataset(spark, data_dir).daily(*_TEMPERATURES, "chuva_mm")
    )


def monthly_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperatures, hottest day, rainfall, solar energy and days per class by location and month."""
    daily_df = Dataset(spark, data_dir).daily(
        "municipio", "uf", *_TEMPERATURES, "chuva_mm", "radiacao_solar_mj_m2"
    )
    return reports.monthly_summary(daily_df)


def state_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly weather to state, regional and national level."""
    dataset = Dataset(spark, data_dir)
    return reports.area_rollup(
        dataset.daily("uf", *_TEMPERATURES, "precipitacao_total_mm"),
        dataset.state_regions,
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly weather with the same days of the previous year."""
    return reports.year_over_year(
        Dataset(spark, data_dir).daily(*_TEMPERATURES, "chuva_mm")
    )


def pleasant_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations most likely to be mild and dry in each calendar month."""
    dataset = Dataset(spark, data_dir)
    return reports.pleasant_destinations(
        dataset.daily("temp_max_c", "precipitacao_total_mm"), dataset.locations()
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per state for each of the 16 compass directions."""
    wind_cols = (
        "vento_direcao_dominante_graus",
        "vento_velocidade_max_kmh",
        "rajadas_vento_max_kmh",
    )
    return reports.wind_rose(Dataset(spark, data_dir).daily("uf", *wind_cols))


def weather_code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize day-to-day weather code transitions per state."""
    return reports.weather_code_transitions(
        Dataset(spark, data_dir).daily("uf", WEATHER_CODE)
    )


def monthly_normal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperature anomalies relative to each location's monthly normal."""
    return normals.temperature_anomalies(Dataset(spark, data_dir).daily(*_TEMPERATURES))


def solar_yield_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low, median and high percentiles of daily solar energy per location and calendar month."""
    return normals.solar_percentiles(
        Dataset(spark, data_dir).daily("radiacao_solar_mj_m2")
    )


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly maximum temperature baseline, sigma-clipped to exclude spikes and invalid values."""
    return normals.sigma_clipped_baseline(Dataset(spark, data_dir).daily("temp_max_c"))


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a location broke its own record for heat, cold, rain, wind, gusts or sunshine."""
    return extremes.record_breaking_days(
        Dataset(spark, data_dir).daily(*EXTREME_MEASURES)
    )


def extremes_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by how often they recorded their state's daily extremes in each year."""
    return extremes.leaderboard(Dataset(spark, data_dir).daily("uf", *EXTREME_MEASURES))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days above the location's 90th percentile of maximum temperature."""
    return spells.heat_waves(Dataset(spark, data_dir).daily("temp_max_c"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's longest and current dry spell."""
    return spells.dry_spells(Dataset(spark, data_dir).daily("chuva_mm"))


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily soil water storage, surplus and deficit per location."""
    return spells.soil_water_balance(
        Dataset(spark, data_dir).daily("precipitacao_total_mm", "radiacao_solar_mj_m2")
    )
