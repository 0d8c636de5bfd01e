"""Row-level transformations from raw files through bronze and silver to gold.

Each is a projection, so it works on both batch and streaming DataFrames and never shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, hour, to_date, upper

from garoa.functions import parsing, weather
from garoa.functions.clock import calendar_parts
from garoa.functions.states import STATE_CODES, map_lookup
from garoa.schemas import (
    DAILY_COLUMNS,
    DAILY_MEASURES,
    DOUBLE,
    HOURLY_COLUMNS,
    HOURLY_MEASURES,
    PLACE_COLUMNS,
    METADATA_COLUMNS,
    WEATHER_CODE,
)

_COLUMN_RENAMES = {"nome": "municipio", "nome_uf": "uf", "landed_at": "ingested_at"}


def bronze_daily(raw: DataFrame) -> DataFrame:
    """Cast raw daily columns to strings and add the ingestion timestamp."""
    return _to_bronze(raw, DAILY_COLUMNS)


def bronze_hourly(raw: DataFrame) -> DataFrame:
    """Cast raw hourly columns to strings and add the ingestion timestamp."""
    return _to_bronze(raw, HOURLY_COLUMNS)


def _to_bronze(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    renamed = raw.withColumnsRenamed(_COLUMN_RENAMES)
    double_columns = {
        field.name for field in renamed.schema if field.dataType == DOUBLE
    }
    string_columns = [
        (
            parsing.shortest_text(col(name))
            if name in double_columns
            else col(name).cast("string")
        ).alias(name)
        for name in columns
    ]
    # Files from other writers have no landing timestamp, so fall back to the time they are read.
    return renamed.select(
        *string_columns,
        coalesce("ingested_at", current_timestamp()).alias("ingested_at"),
    )


def type_daily(rows: DataFrame, states: Mapping[str, str] = STATE_CODES) -> DataFrame:
    """Cast raw or bronze daily rows to the silver schema. Unparseable values become null."""
    typed = rows.withColumnsRenamed(_COLUMN_RENAMES).select(
        parsing.evaluate_once(parsing.parse_date(col("data"))).alias("data"),
        parsing.parse_integer(col("codigo_ibge"), "bigint").alias("codigo_ibge"),
        *_normalized_place_columns(states),
        *map(_cast_finite_double, DAILY_MEASURES),
        parsing.parse_integer(col(WEATHER_CODE), "int").alias(WEATHER_CODE),
        "ingested_at",
    )
    return typed.withColumns(calendar_parts("data")).select(
        *DAILY_COLUMNS, *METADATA_COLUMNS
    )


def type_hourly(rows: DataFrame, states: Mapping[str, str] = STATE_CODES) -> DataFrame:
    """Cast raw or bronze hourly rows to the silver schema. Unparseable values become null."""
    typed = rows.withColumnsRenamed(_COLUMN_RENAMES).select(
        parsing.evaluate_once(parsing.parse_local_time(col("data_hora"))).alias(
            "data_hora"
        ),
        *_normalized_place_columns(states),
        *map(_cast_finite_double, HOURLY_MEASURES),
        "ingested_at",
    )
    return typed.withColumns(calendar_parts("data_hora")).select(
        *HOURLY_COLUMNS, *METADATA_COLUMNS
    )


def normalize_places(
    rows: DataFrame,
    passthrough_columns: Sequence[str],
    states: Mapping[str, str] = STATE_CODES,
) -> DataFrame:
    """Select ``passthrough_columns`` and the place columns, normalized as in silver, from raw rows or locations."""
    return rows.withColumnsRenamed(_COLUMN_RENAMES).select(
        *passthrough_columns, *_normalized_place_columns(states)
    )


def _normalized_place_columns(states: Mapping[str, str]) -> list[Column]:
    return [
        upper("municipio").alias("municipio"),
        map_lookup(col("uf"), states).alias("uf"),
        _cast_finite_double("latitude"),
        _cast_finite_double("longitude"),
    ]


def _cast_finite_double(name: str) -> Column:
    return parsing.finite_or_null(col(name).try_cast("double")).alias(name)


def fill_missing_with_zero(typed: DataFrame) -> DataFrame:
    """Set missing measures to 0. Keys, coordinates and the weather code stay null."""
    return typed.fillna(
        0.0,
        [name for name in (*DAILY_MEASURES, *HOURLY_MEASURES) if name in typed.columns],
    )


def silver_daily(
    bronze: DataFrame, states: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Return typed daily rows with missing measures set to 0. Duplicates and rows with null keys are kept."""
    return fill_missing_with_zero(type_daily(bronze, states))


def silver_hourly(
    bronze: DataFrame, states: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Return typed hourly rows with missing measures set to 0. Duplicates and rows with null keys are kept."""
    return fill_missing_with_zero(type_hourly(bronze, states))


def daily_history(
    silver: DataFrame, bands: weather.TemperatureBands = weather.DAILY_BANDS
) -> DataFrame:
    """Enrich silver daily rows with derived weather columns.

    Adds temperature range, mean feels-like temperature, a rain flag, rain and temperature classes, and solar energy.
    """
    mean_feels_like = (
        col("sensacao_termica_max_c") + col("sensacao_termica_min_c")
    ) / 2
    return silver.select(
        *DAILY_COLUMNS,
        weather.temperature_range().alias("amplitude_termica_c"),
        mean_feels_like.alias("sensacao_termica_media_c"),
        weather.rain_flag(col("chuva_mm")).alias("teve_chuva"),
        weather.rain_class(col("precipitacao_total_mm")).alias("classificacao_chuva"),
        weather.temperature_class(col("temp_max_c"), bands).alias(
            "classificacao_temperatura"
        ),
        weather.solar_yield().alias("radiacao_solar_kwh_m2"),
        *METADATA_COLUMNS,
    )


def hourly_analytics(
    silver: DataFrame, bands: weather.TemperatureBands = weather.HOURLY_BANDS
) -> DataFrame:
    """Enrich silver hourly rows with date, hour, period of the day, rain flag and temperature class."""
    return silver.select(
        "data_hora",
        to_date("data_hora").alias("data"),
        *PLACE_COLUMNS,
        *HOURLY_MEASURES,
        *METADATA_COLUMNS,
        hour("data_hora").alias("hora"),
        weather.day_period(hour("data_hora")).alias("periodo_dia"),
        weather.rain_flag(col("precipitacao_mm")).alias("teve_chuva"),
        weather.temperature_class(col("temperatura_c"), bands).alias(
            "classificacao_temperatura"
        ),
    )
