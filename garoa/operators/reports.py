"""Monthly and per-state reports over deduplicated daily observations. Missing measures are skipped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    grouping,
    isnotnull,
    lag,
    lead,
    max_by,
    month,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from garoa.functions import weather
from garoa.functions.clock import calendar_parts
from garoa.functions.states import map_lookup
from garoa.operators.runs import repartition_by_series
from garoa.schemas import MONTH_COLUMNS, WEATHER_CODE

WIND_SECTORS = 16


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Summarize temperatures, hottest day, rain, solar energy and days per temperature class by location and month."""
    hottest_day_key = when(
        isnotnull("temp_max_c"), struct("temp_max_c", -unix_date("data"))
    )
    days_per_class = weather.class_counts(col("temp_max_c"), weather.DAILY_BANDS)
    # The string columns force a sort-based aggregate, and repartitioning first avoids its second sort. Map-side
    # aggregation would not help, because deduplication has already scattered each month's rows across partitions.
    return (
        repartition_by_series(daily, "codigo_ibge")
        .withColumns(calendar_parts("data"))
        .groupBy("codigo_ibge", *MONTH_COLUMNS)
        .agg(
            max_by("municipio", "data").alias("municipio"),
            max_by("uf", "data").alias("uf"),
            F.count("*").alias("day_count"),
            avg(weather.mean_temperature()).alias("temp_mean_c"),
            F.min("temp_min_c").alias("temp_min_c"),
            F.max("temp_max_c").alias("temp_max_c"),
            max_by("data", hottest_day_key).alias("hottest_day"),
            F.sum("chuva_mm").alias("rain_mm"),
            count_if(col("chuva_mm") > 0).alias("rainy_days"),
            F.sum(weather.solar_yield()).alias("solar_kwh_m2"),
            *[count.alias(f"days_{name}") for name, count in days_per_class.items()],
        )
    )


def area_rollup(daily: DataFrame, regions: Mapping[str, str]) -> DataFrame:
    """Roll up monthly metrics by state, region and country; ``regions`` maps state codes to regions.

    Rows are pre-aggregated by location and month, so the three grouping sets expand about 30x fewer rows.
    """
    precipitation = col("precipitacao_total_mm")
    location_months = (
        daily.withColumns(calendar_parts("data"))
        .groupBy(*MONTH_COLUMNS, "uf", "codigo_ibge")
        .agg(
            F.count("*").alias("days"),
            F.sum(weather.mean_temperature()).alias("temp_sum"),
            F.count(weather.mean_temperature()).alias("temp_days"),
            F.sum(precipitation).alias("precipitation_sum"),
            F.count(precipitation).alias("precipitation_days"),
            count_if(precipitation > weather.HEAVY_RAIN_MM).alias("heavy_days"),
        )
        .withColumn("regiao", map_lookup(col("uf"), regions))
    )
    grouping_sets = [
        [*MONTH_COLUMNS, "regiao", "uf"],
        [*MONTH_COLUMNS, "regiao"],
        [*MONTH_COLUMNS],
    ]
    area_level = (
        when(grouping("regiao") == 1, "country")
        .when(grouping("uf") == 1, "region")
        .otherwise("state")
    )
    metrics = {
        "location_count": count_distinct("codigo_ibge"),
        "row_count": F.sum("days"),
        "temp_mean_c": try_divide(F.sum("temp_sum"), F.sum("temp_days")),
        "precipitation_mean_mm": try_divide(
            F.sum("precipitation_sum"), F.sum("precipitation_days")
        ),
        "heavy_share": try_divide(F.sum("heavy_days"), F.sum("precipitation_days")),
    }
    areas = location_months.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        area_level.alias("area_level"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return areas.select(*MONTH_COLUMNS, "area_level", "regiao", "uf", *metrics)


def year_over_year(daily: DataFrame) -> DataFrame:
    """Compare each location's monthly temperature and rain with the prior year, using only days present in both."""
    valid_days = daily.select(
        "codigo_ibge", "data", weather.mean_temperature().alias("temp"), "chuva_mm"
    ).dropna()
    month_window = Window.partitionBy("codigo_ibge", "mes").orderBy("dia", "ano")
    paired_days = (
        valid_days.withColumns(calendar_parts("data"))
        .withColumn(
            "prior", lag(struct("ano", "dia", "temp", "chuva_mm")).over(month_window)
        )
        .filter("prior.dia = dia AND prior.ano = ano - 1")
    )
    return paired_days.groupBy("codigo_ibge", *MONTH_COLUMNS).agg(
        F.count("*").alias("paired_days"),
        avg("temp").alias("temp_mean_c"),
        avg("prior.temp").alias("temp_mean_prior_c"),
        (avg("temp") - avg("prior.temp")).alias("temp_change_c"),
        F.sum("chuva_mm").alias("rain_mm"),
        F.sum("prior.chuva_mm").alias("rain_prior_mm"),
    )


def pleasant_destinations(
    daily: DataFrame, locations: DataFrame, top_n: int = 10, min_days: int = 15
) -> DataFrame:
    """Return the ``top_n`` of ``locations`` per calendar month, ranked by share of mild days with little rain."""
    bands = weather.DAILY_BANDS
    is_mild = col("temp_max_c").between(bands.mild_from, bands.mild_through)
    is_pleasant = is_mild & (col("precipitacao_total_mm") <= weather.LIGHT_RAIN_MM)
    monthly_stats = (
        daily.dropna(subset=["temp_max_c", "precipitacao_total_mm"])
        .groupBy("codigo_ibge", month("data").alias("mes"))
        .agg(
            F.count("*").alias("day_count"),
            count_if(is_pleasant).alias("pleasant_days"),
        )
        .filter(col("day_count") >= min_days)
        .withColumn("pleasant_share", col("pleasant_days") / col("day_count"))
    )
    rank_window = Window.partitionBy("mes").orderBy(
        desc("pleasant_share"), desc("day_count"), "codigo_ibge"
    )
    return (
        monthly_stats.join(locations, "codigo_ibge")
        .withColumn("standing", row_number().over(rank_window))
        .filter(col("standing") <= top_n)
        .select(
            "mes",
            "standing",
            "codigo_ibge",
            "nome",
            "nome_uf",
            "day_count",
            "pleasant_days",
            "pleasant_share",
        )
    )


def wind_rose(daily: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per state and compass sector. Sector 0 is centred on north."""
    direction = col("vento_direcao_dominante_graus")
    half_sectors = floor(direction / (180 / WIND_SECTORS))
    sector = ((half_sectors + 1) / 2).cast("int") % WIND_SECTORS
    sector_stats = (
        daily.filter(direction.between(0, 360) & (col("vento_velocidade_max_kmh") >= 0))
        .groupBy("uf", sector.alias("sector"))
        .agg(
            F.count("*").alias("day_count"),
            avg("vento_velocidade_max_kmh").alias("speed_mean_kmh"),
            F.max("rajadas_vento_max_kmh").alias("gust_max_kmh"),
        )
    )
    day_share = _share_of_group("day_count", "uf").alias("day_share")
    return sector_stats.select(
        "uf", "sector", "day_count", day_share, "speed_mean_kmh", "gust_max_kmh"
    )


def weather_code_transitions(daily: DataFrame) -> DataFrame:
    """Compute weather code transition counts and probabilities between consecutive days, per state."""
    location_window = Window.partitionBy("codigo_ibge").orderBy("data")
    transitions = daily.select(
        "uf",
        col(WEATHER_CODE).alias("from_code"),
        lead(WEATHER_CODE).over(location_window).alias("to_code"),
        datediff(lead("data").over(location_window), "data").alias("days_apart"),
    )
    return (
        transitions.filter("days_apart = 1")
        .dropna(subset=["from_code", "to_code"])
        .groupBy("uf", "from_code", "to_code")
        .agg(F.count("*").alias("transition_count"))
        .withColumn(
            "probability", _share_of_group("transition_count", "uf", "from_code")
        )
    )


def _share_of_group(count_column: str, *group_keys: str) -> Column:
    return col(count_column) / F.sum(count_column).over(Window.partitionBy(*group_keys))
