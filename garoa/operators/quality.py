"""Data quality checks on raw data and on the effects of the silver transformations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from garoa.functions.parsing import finite_or_null, evaluate_once, parse_date
from garoa.functions.states import STATE_CODES, map_lookup, probable_state
from garoa.functions.weather import PLAUSIBLE_CELSIUS
from garoa.grains import DAILY, HOURLY
from garoa.operators.skew import exact_median, lookup_join
from garoa.schemas import DAILY_KEY, DAILY_MEASURES, MONTH_COLUMNS, PLACE_COLUMNS
from garoa.workspace import materialize

KMH_PER_MS = 3.6

_NON_NEGATIVE_MEASURES = (
    "precipitacao_total_mm",
    "chuva_mm",
    "neve_mm",
    "vento_velocidade_max_kmh",
    "rajadas_vento_max_kmh",
    "radiacao_solar_mj_m2",
)


def daily_rules(states: Mapping[str, str] = STATE_CODES) -> dict[str, Column]:
    """Return violation conditions for raw daily rows by rule name. A null measure violates only ``missing_measure``."""
    measures = {name: finite_or_null(col(name)) for name in DAILY_MEASURES}
    temp_max = measures["temp_max_c"]
    temp_min = measures["temp_min_c"]
    return {
        "bad_date": parse_date(col("data")).isNull(),
        "no_code": isnull("codigo_ibge"),
        "unknown_state": map_lookup(col("nome_uf"), states).isNull(),
        "missing_measure": greatest(
            *[measure.isNull() for measure in measures.values()]
        ),
        "temperature_range": ~temp_max.between(*PLAUSIBLE_CELSIUS)
        | ~temp_min.between(*PLAUSIBLE_CELSIUS),
        "min_above_max": temp_min > temp_max,
        "negative_amount": least(*[measures[name] for name in _NON_NEGATIVE_MEASURES])
        < 0,
        "rain_above_total": measures["chuva_mm"] > measures["precipitacao_total_mm"],
        "direction_range": ~measures["vento_direcao_dominante_graus"].between(0, 360),
    }


def with_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``: the comma-separated names of violated rules, or an empty string for a valid row."""
    violations = [when(condition, name) for name, condition in rules.items()]
    return df.withColumn("broken_rules", evaluate_once(concat_ws(",", *violations)))


def zero_fill_impact(typed: DataFrame) -> DataFrame:
    """Report null counts and the mean with and without zero-filling, per state, month and measure."""

    def summarize_measure(name: str) -> Column:
        return struct(
            lit(name).alias("measure_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("missing_count"),
            count_if(col(name) == 0).alias("true_zero_count"),
            (zeroifnull(F.sum(name)) / count("*")).alias("mean_filled"),
            try_divide(F.sum(name), count(name)).alias("mean_observed"),
        )

    monthly_stats = typed.groupBy("uf", *MONTH_COLUMNS).agg(
        array(*map(summarize_measure, DAILY_MEASURES)).alias("figures")
    )
    return monthly_stats.select("uf", *MONTH_COLUMNS, inline("figures"))


def find_unmapped_state_names(
    raw_daily: DataFrame, raw_hourly: DataFrame, states: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Return the state names that map to null in silver, with a suggested state code."""
    daily, hourly = (
        df.select(
            lit(grain.name).alias("grain"),
            col(state_column).alias("state_text"),
            "data_referencia",
        )
        for df, grain, state_column in (
            (raw_daily, DAILY, "nome_uf"),
            (raw_hourly, HOURLY, "uf"),
        )
    )
    return (
        daily.unionByName(hourly)
        .filter(map_lookup(col("state_text"), states).isNull())
        .groupBy("grain", "state_text")
        .agg(
            count("*").alias("row_count"),
            F.min("data_referencia").alias("first_day"),
            F.max("data_referencia").alias("last_day"),
        )
        .withColumn("suggested_uf", probable_state(col("state_text"), states))
    )


def reconcile_grains(
    daily: DataFrame, hourly: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compare daily rows with hourly aggregates by place and date, labelling each agree, mismatch or incomplete."""
    hourly_aggregates = hourly.groupBy(
        *PLACE_COLUMNS, to_date("data_hora").alias("data")
    ).agg(
        count("*").alias("hour_count"),
        count_if(isnotnull("temperatura_c") & isnotnull("precipitacao_mm")).alias(
            "complete_hours"
        ),
        F.max("temperatura_c").alias("highest"),
        F.min("temperatura_c").alias("lowest"),
        F.sum("precipitacao_mm").alias("fallen"),
    )
    differences = {
        "temp_max_diff": F.round(col("temp_max_c") - col("highest"), 6),
        "temp_min_diff": F.round(col("temp_min_c") - col("lowest"), 6),
        "precipitation_diff": F.round(col("precipitacao_total_mm") - col("fallen"), 6),
    }
    status = (
        when(
            greatest(*map(isnull, differences)) | (col("complete_hours") < 24),
            "incomplete",
        )
        .when(greatest(*map(F.abs, differences)) > tolerance, "mismatch")
        .otherwise("agree")
    )
    joined = _join_place_days(daily, hourly_aggregates).withColumns(differences)
    return joined.select(
        *DAILY_KEY, "hour_count", *differences, status.alias("verdict")
    )


def infer_wind_units(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Infer each state's hourly wind speed unit (km/h or m/s) from the median ratio of daily to hourly peaks."""
    hourly_peaks = (
        hourly.groupBy(*PLACE_COLUMNS, to_date("data_hora").alias("data"))
        .agg(
            when(
                count("velocidade_vento_ms") == 24, F.max("velocidade_vento_ms")
            ).alias("hourly_peak")
        )
        .filter("hourly_peak > 0")
    )
    joined = _join_place_days(
        daily.filter("vento_velocidade_max_kmh > 0"), hourly_peaks
    )
    ratios = materialize(
        joined.selectExpr("uf", "vento_velocidade_max_kmh / hourly_peak AS ratio")
    )
    median = col("median")
    return exact_median(ratios, ["uf"], "ratio").select(
        "uf",
        col("count").alias("compared_days"),
        median.alias("median_ratio"),
        when(F.abs(median - 1) < F.abs(median - KMH_PER_MS), "kmh")
        .otherwise("ms")
        .alias("hourly_unit"),
    )


def _join_place_days(daily: DataFrame, place_days: DataFrame) -> DataFrame:
    """Join on place and date, first filtering the much longer daily history to the hourly date range."""
    place_days = materialize(place_days)
    epoch_day = unix_date("data")
    min_day, max_day = place_days.agg(F.min(epoch_day), F.max(epoch_day)).first()
    return lookup_join(
        daily.filter(epoch_day.between(lit(min_day), lit(max_day))),
        place_days,
        (*PLACE_COLUMNS, "data"),
    )
