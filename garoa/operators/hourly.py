"""Analyses of deduplicated hourly readings. Missing measures are null and are skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    to_date,
    when,
)

from garoa.functions import weather
from garoa.functions.clock import calendar_parts, from_epoch_hour, to_epoch_hour
from garoa.operators.runs import PLACE_SERIES, repartition_by_place, explode_steps
from garoa.schemas import MONTH_COLUMNS, PLACE_COLUMNS


def roll_up_days(hourly: DataFrame) -> DataFrame:
    """Aggregate readings by place and day, including the earliest hour with the maximum temperature."""
    # One aggregate per hour keeps the aggregation buffer fixed-width, which avoids a sort-based aggregation.
    temps_by_hour = expr(
        f"array({', '.join(f'max(if(hour = {hour}, temperatura_c, NULL))' for hour in range(24))})"
    )
    readings = repartition_by_place(hourly).withColumn("hour", F.hour("data_hora"))
    daily_stats = readings.groupBy(
        *PLACE_SERIES, to_date("data_hora").alias("data")
    ).agg(
        F.count("*").alias("hour_count"),
        F.min("temperatura_c").alias("temp_min_c"),
        F.max("temperatura_c").alias("temp_max_c"),
        avg("temperatura_c").alias("temp_mean_c"),
        (array_position(temps_by_hour, F.max("temperatura_c")) - 1)
        .cast("int")
        .alias("hottest_hour"),
        avg("umidade_relativa").alias("humidity_mean"),
        F.sum("precipitacao_mm").alias("precipitation_mm"),
        count_if(col("precipitacao_mm") > 0).alias("wet_hours"),
        F.max("velocidade_vento_ms").alias("wind_max"),
    )
    return daily_stats.drop("place_hash")


def day_period_profile(hourly: DataFrame) -> DataFrame:
    """Aggregate readings by place, month and period of day. Ties for the most frequent class go to the colder one."""
    class_counts = weather.class_counts(col("temperatura_c"), weather.HOURLY_BANDS)
    period_stats = (
        hourly.withColumns(calendar_parts("data_hora"))
        .groupBy(
            *PLACE_COLUMNS,
            *MONTH_COLUMNS,
            weather.day_period(F.hour("data_hora")).alias("periodo_dia"),
        )
        .agg(
            F.count("*").alias("hour_count"),
            avg("temperatura_c").alias("temp_mean_c"),
            avg("umidade_relativa").alias("humidity_mean"),
            avg((col("precipitacao_mm") > 0).cast("double")).alias("wet_share"),
            *[count.alias(name) for name, count in class_counts.items()],
        )
    )
    max_count = greatest(*class_counts, lit(1))
    modal_class = coalesce(
        *[when(col(name) == max_count, name) for name in class_counts]
    )
    return period_stats.withColumn("usual_class", modal_class).drop(*class_counts)


def find_stuck_temperature_runs(hourly: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with the same temperature, indicating a stuck source."""
    place_window = Window.partitionBy(*PLACE_SERIES).orderBy("data_hora")
    cumulative_window = place_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def is_same_run(offset: int) -> Column:
        hour, temperature = (
            lead(name, offset).over(place_window)
            for name in ("hour_no", "temperatura_c")
        )
        return hour.eqNullSafe(col("hour_no") + offset) & temperature.eqNullSafe(
            col("temperatura_c")
        )

    # Nearly all runs have a single reading, so derive each run from its last row instead of grouping by run.
    return (
        repartition_by_place(hourly.dropna(subset="temperatura_c"))
        .withColumn("hour_no", to_epoch_hour("data_hora"))
        .withColumns({"begins": ~is_same_run(-1), "ends": ~is_same_run(1)})
        .withColumn(
            "first_hour",
            F.max(when(col("begins"), col("data_hora"))).over(cumulative_window),
        )
        .withColumn(
            "hour_count",
            (col("hour_no") - to_epoch_hour("first_hour") + 1).cast("long"),
        )
        .filter(col("ends") & (col("hour_count") >= min_hours))
        # Adding zero normalizes -0.0 to 0.0.
        .withColumns(
            {"last_hour": col("data_hora"), "temperatura_c": col("temperatura_c") + 0.0}
        )
        .select(
            *PLACE_COLUMNS, "first_hour", "last_hour", "hour_count", "temperatura_c"
        )
    )


def interpolate_temperature(hourly: DataFrame, max_span_hours: int = 6) -> DataFrame:
    """Return one row per hour between each place's first and last temperature reading, filling short gaps.

    ``fill_kind`` is observed, interpolated (linearly, between readings that are at most
    ``max_span_hours`` apart) or missing.
    """
    place_window = Window.partitionBy(*PLACE_COLUMNS).orderBy("hour_no")
    readings = hourly.dropna(subset="temperatura_c").select(
        *PLACE_COLUMNS, to_epoch_hour("data_hora").alias("hour_no"), "temperatura_c"
    )
    segments = readings.withColumns(
        {
            "span": coalesce(
                lead("hour_no").over(place_window) - col("hour_no"), lit(1)
            ),
            "rise": lead("temperatura_c").over(place_window) - col("temperatura_c"),
        }
    )
    is_observed = col("offset") == 0
    can_interpolate = col("span") <= max_span_hours
    interpolated_temp = col("temperatura_c") + col("rise") * col("offset") / col("span")
    return explode_steps(segments, "offset", lit(0), col("span") - 1).select(
        *PLACE_COLUMNS,
        from_epoch_hour(col("hour_no") + col("offset")).alias("data_hora"),
        when(is_observed, col("temperatura_c"))
        .when(can_interpolate, interpolated_temp)
        .alias("temperatura_c"),
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("fill_kind"),
    )


def aggregate_state_windows(hourly: DataFrame, window_hours: int = 6) -> DataFrame:
    """Aggregate reading counts, temperatures and wet readings per state in tumbling windows of local time."""
    epoch_hour = to_epoch_hour("data_hora")
    return hourly.groupBy(
        "uf",
        from_epoch_hour(epoch_hour - pmod(epoch_hour, window_hours)).alias(
            "window_start"
        ),
    ).agg(
        F.count("*").alias("reading_count"),
        avg("temperatura_c").alias("temp_mean_c"),
        F.max("temperatura_c").alias("temp_max_c"),
        count_if(col("precipitacao_mm") > 0).alias("wet_readings"),
    )
