"""Spatial analyses of the latest daily observations across nearby locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import maps, nearest, neighbours
from garoa.sources.dataset import Dataset


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each location."""
    return nearest.nearest_locations(Dataset(spark, data_dir).locations())


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily maximum temperatures with those of nearby locations and flag outliers."""
    return neighbours.flag_temperature_outliers(
        Dataset(spark, data_dir).daily("temp_max_c"), nearest_locations(spark, data_dir)
    )


def neighbour_fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures and precipitation from nearby locations."""
    daily_df = Dataset(spark, data_dir).daily(*neighbours.FILLED_MEASURES)
    return neighbours.fill_missing_days(daily_df, nearest_locations(spark, data_dir))


def gridded_daily_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily half-degree grid of temperature and precipitation."""
    columns = (
        "latitude",
        "longitude",
        "temp_max_c",
        "temp_min_c",
        "precipitacao_total_mm",
    )
    return maps.gridded_map(Dataset(spark, data_dir).daily(*columns))


def heat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's very hot locations into contiguous regions."""
    return maps.heat_regions(
        Dataset(spark, data_dir).daily("temp_max_c"), nearest_locations(spark, data_dir)
    )


def rain_system_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the movement of heavy precipitation areas over consecutive days."""
    return maps.rain_systems(
        Dataset(spark, data_dir).daily("latitude", "longitude", "precipitacao_total_mm")
    )
