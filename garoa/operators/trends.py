"""Moving averages, rainfall totals and anomalies over each location's time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc, unix_date

from garoa.functions.weather import mean_temperature
from garoa.operators.skew import (
    MAX_GROUP_ROWS,
    repartition_by_key,
    lookup_join,
    split_into_overlapping_blocks,
    process_by_group_size,
    with_global_position,
)
from garoa.schemas import (
    DAILY_KEY,
    PLACE_COLUMNS,
    LOCATION_MONTH_KEY,
    METADATA_COLUMNS,
    TREND_METRICS,
    TREND_MEASURES,
)

SHORT_FRAME, LONG_FRAME = 7, 30

_PASSTHROUGH_COLUMNS = (
    "data",
    "codigo_ibge",
    *PLACE_COLUMNS,
    *TREND_MEASURES,
    *METADATA_COLUMNS,
)
_TOTAL_ORDER = ("data", "ingested_at", *PLACE_COLUMNS, *TREND_MEASURES)


def daily_trends(
    history_df: DataFrame, max_series_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build the published trends table with one row per input row, including duplicates and null keys.

    Window frames count rows, not days. Non-skewed series need one shuffle. A series with more than
    ``max_series_rows`` rows is split into overlapping blocks of that size, with the same result.
    """
    return process_by_group_size(
        history_df.select(*_PASSTHROUGH_COLUMNS),
        ["codigo_ibge"],
        max_series_rows,
        _compute_trends_by_location,
        _compute_trends_in_blocks,
    )


def deduplicated_trends(daily_df: DataFrame) -> DataFrame:
    """Compute the columns of :func:`daily_trends` for input already deduplicated by location and date."""
    return _compute_series_trends(daily_df.select(*_PASSTHROUGH_COLUMNS), ("data",))


def _compute_trends_by_location(rows: DataFrame) -> DataFrame:
    return _compute_series_trends(repartition_by_key(rows, "codigo_ibge"))


def _compute_series_trends(
    rows: DataFrame, order_cols: Sequence[str] = _TOTAL_ORDER
) -> DataFrame:
    rolling_df = _with_rolling_metrics(rows, ("codigo_ibge",), order_cols)
    monthly_rain = F.sum("chuva_mm").over(Window.partitionBy(*LOCATION_MONTH_KEY))
    return _finalize_trends(rolling_df.withColumn("chuva_mes_total", monthly_rain))


def _compute_trends_in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    indexed_df = with_global_position(rows, ("codigo_ibge", *_TOTAL_ORDER))
    monthly_rain_df = indexed_df.groupBy(*LOCATION_MONTH_KEY).agg(
        F.sum("chuva_mm").alias("chuva_mes_total")
    )
    blocks_df = split_into_overlapping_blocks(
        lookup_join(indexed_df, monthly_rain_df, LOCATION_MONTH_KEY),
        block_rows,
        before=LONG_FRAME - 1,
    )
    return _finalize_trends(
        _with_rolling_metrics(
            blocks_df, ("block", "codigo_ibge"), ("position",)
        ).filter("block = home")
    )


def _with_rolling_metrics(
    rows: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    base_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    short_window, long_window = (
        base_window.rowsBetween(1 - size, 0) for size in (SHORT_FRAME, LONG_FRAME)
    )
    return rows.withColumn("temp_media", mean_temperature()).withColumns(
        {
            "media_movel_7d_temp": avg("temp_media").over(short_window),
            "media_movel_30d_temp": avg("temp_media").over(long_window),
            "chuva_7d": F.sum("chuva_mm").over(short_window),
            "chuva_30d": F.sum("chuva_mm").over(long_window),
            "radiacao_7d": avg("radiacao_solar_mj_m2").over(short_window),
        }
    )


def _finalize_trends(rolling_df: DataFrame) -> DataFrame:
    baseline = col("media_movel_30d_temp")
    deviation_cols = {
        "tendencia_temp": col("media_movel_7d_temp") - baseline,
        "anomalia_temp": col("temp_media") - baseline,
        # Divides by the full window size even when the frame contains fewer rows.
        "anomalia_chuva": col("chuva_mm") - col("chuva_30d") / LONG_FRAME,
    }
    return rolling_df.withColumns(deviation_cols).select(
        *_PASSTHROUGH_COLUMNS, *TREND_METRICS
    )


def calendar_trends(daily_df: DataFrame) -> DataFrame:
    """Compute trends for deduplicated rows over windows of 7 and 30 calendar days, ignoring nulls."""
    base_window = Window.partitionBy("codigo_ibge").orderBy("day_no")
    short_window, long_window = (
        base_window.rangeBetween(1 - days, 0) for days in (SHORT_FRAME, LONG_FRAME)
    )
    month_to_date_window = Window.partitionBy(
        "codigo_ibge", trunc("data", "month")
    ).orderBy("day_no")
    rolling_df = daily_df.withColumns(
        {"day_no": unix_date("data"), "temp_media": mean_temperature()}
    ).withColumns(
        {
            "temp_mean_7d": avg("temp_media").over(short_window),
            "temp_mean_30d": avg("temp_media").over(long_window),
            "temp_days_30d": count("temp_media").over(long_window),
            "rain_7d": F.sum("chuva_mm").over(short_window),
            "rain_30d": F.sum("chuva_mm").over(long_window),
            "rain_month_to_date": F.sum("chuva_mm").over(month_to_date_window),
        }
    )
    return rolling_df.select(
        *DAILY_KEY,
        "temp_media",
        "temp_mean_7d",
        "temp_mean_30d",
        "temp_days_30d",
        (col("temp_mean_7d") - col("temp_mean_30d")).alias("temp_trend"),
        (col("temp_media") - col("temp_mean_30d")).alias("temp_anomaly"),
        "rain_7d",
        "rain_30d",
        "rain_month_to_date",
    )
