"""Climate normals per location and calendar month, over all years of deduplicated history.

Each group holds at most 31 values per year, so exact percentiles and iteration over arrays are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    lit,
    month,
    percentile,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from garoa.functions.parsing import let
from garoa.functions.weather import mean_temperature, solar_yield
from garoa.schemas import DAILY_KEY

MIN_STDDEV = 0.000001


def temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Compute each day's mean temperature anomaly and z-score relative to its location and calendar month."""
    month_window = Window.partitionBy("codigo_ibge", "mes")
    daily_means = daily.select(
        *DAILY_KEY, mean_temperature().alias("temp_media")
    ).dropna()
    normals = daily_means.withColumn("mes", month("data")).withColumns(
        {
            "normal_days": count("*").over(month_window),
            "normal_c": avg("temp_media").over(month_window),
            "spread_c": stddev_samp("temp_media").over(month_window),
        }
    )
    anomaly = col("temp_media") - col("normal_c")
    z_score = when(col("spread_c") >= MIN_STDDEV, anomaly / col("spread_c"))
    return normals.withColumns({"anomaly_c": anomaly, "z_score": z_score}).drop("mes")


def solar_percentiles(daily: DataFrame) -> DataFrame:
    """Compute the mean and exact 10th, 50th and 90th percentiles of daily solar energy in kWh per square metre."""
    percents = (10, 50, 90)
    percentiles = percentile(solar_yield(), [percent / 100 for percent in percents])
    return (
        daily.filter("radiacao_solar_mj_m2 >= 0")
        .groupBy("codigo_ibge", month("data").alias("mes"))
        .agg(
            count("*").alias("day_count"),
            avg(solar_yield()).alias("mean_kwh_m2"),
            *[
                percentiles[index].alias(f"p{percent}_kwh_m2")
                for index, percent in enumerate(percents)
            ],
        )
    )


def sigma_clipped_baseline(daily: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the mean and standard deviation of daily maximum temperature, sigma-clipped until convergence."""

    def clip_outliers(state: Column, _: Column) -> Column:
        threshold = state["spread"] * num_stddevs + MIN_STDDEV
        inliers = F.filter(
            state["kept"], lambda value: ~(F.abs(value - state["mean"]) > threshold)
        )

        def update_state(remaining_values: Column) -> Column:
            converged = size(remaining_values) == size(state["kept"])
            return when(converged, state.withField("settled", lit(True))).otherwise(
                _summarize_values(remaining_values, state["passes"] + 1)
            )

        return when(state["settled"], state).otherwise(let(inliers, update_state))

    monthly_values = (
        daily.dropna(subset="temp_max_c")
        .groupBy("codigo_ibge", month("data").alias("mes"))
        .agg(sort_array(collect_list("temp_max_c")).alias("values"))
    )
    # Every iteration but the last removes at least one value, so one iteration per value guarantees convergence.
    clipped = monthly_values.withColumn(
        "final",
        aggregate("values", _summarize_values(col("values"), lit(0)), clip_outliers),
    )
    return clipped.select(
        "codigo_ibge",
        "mes",
        size("final.kept").cast("long").alias("kept_count"),
        (size("values") - size("final.kept")).cast("long").alias("removed_count"),
        col("final.passes").alias("round_count"),
        col("final.mean").alias("mean_c"),
        col("final.spread").alias("spread_c"),
    )


def _summarize_values(values: Column, iterations: Column) -> Column:
    def build_state(mean: Column) -> Column:
        sum_of_squares = aggregate(
            values, lit(0.0), lambda acc, value: acc + (value - mean) * (value - mean)
        )
        return struct(
            values.alias("kept"),
            mean.alias("mean"),
            sqrt(sum_of_squares / size(values)).alias("spread"),
            iterations.alias("passes"),
            lit(False).alias("settled"),
        )

    return let(
        aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(values),
        build_state,
    )
