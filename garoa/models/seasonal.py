"""Harmonic regression of the annual temperature cycle for each location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    hypot,
    lit,
    sin,
    sqrt,
    try_divide,
)

from garoa.functions import weather


def fit_seasonal_curves(daily: DataFrame, min_days: int = 180) -> DataFrame:
    """Fit ``base_c + cos_c * cos(angle) + sin_c * sin(angle)`` to each location's daily mean temperatures.

    The least-squares solution needs only means and covariances, so one aggregation fits all locations at once.
    """
    angle = weather.season_angle(col("data"))
    points = daily.filter(weather.plausible_temperatures()).select(
        "codigo_ibge",
        cos(angle).alias("c"),
        sin(angle).alias("s"),
        weather.mean_temperature().alias("t"),
    )
    covariance_pairs = ("cc", "ss", "cs", "ct", "st", "tt")
    moments = points.groupBy("codigo_ibge").agg(
        count("*").alias("day_count"),
        *[avg(name).alias(name) for name in "cst"],
        *[covar_pop(*pair).alias(pair) for pair in covariance_pairs],
    )
    cc, ss, cs, ct, st, tt = map(col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_c = try_divide(ct * ss - st * cs, determinant)
    sin_c = try_divide(st * cc - ct * cs, determinant)
    return moments.filter(col("day_count") >= min_days).select(
        "codigo_ibge",
        "day_count",
        (col("t") - cos_c * col("c") - sin_c * col("s")).alias("base_c"),
        cos_c.alias("cos_c"),
        sin_c.alias("sin_c"),
        hypot(cos_c, sin_c).alias("amplitude_c"),
        sqrt(greatest(tt - cos_c * ct - sin_c * st, lit(0.0))).alias("rmse_c"),
    )
