"""Climate zones: clusters of locations with similar long-term weather."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from garoa.functions import weather
from garoa.workspace import materialize

FEATURES = (
    "temp_mean_c",
    "range_mean_c",
    "precipitation_mean_mm",
    "radiation_mean_mj_m2",
)
_MAX_STARTS = 5


def climate_profiles(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each location's mean temperature, daily range, precipitation and radiation over valid days."""
    nonnegative_cols = (col("precipitacao_total_mm"), col("radiacao_solar_mj_m2"))
    feature_cols = (
        weather.mean_temperature(),
        weather.temperature_range(),
        *nonnegative_cols,
    )
    return (
        daily.filter(
            weather.plausible_temperatures()
            & (nonnegative_cols[0] >= 0)
            & (nonnegative_cols[1] >= 0)
        )
        .groupBy("codigo_ibge")
        .agg(
            *[
                avg(feature).alias(name)
                for name, feature in zip(FEATURES, feature_cols)
            ],
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def assign_zones(profiles: DataFrame, num_zones: int = 6, seed: int = 0) -> DataFrame:
    """Assign each profile a ``zone`` using k-means on standardized features."""
    profiles = materialize(profiles)
    feature_stats = profiles.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev is not None and 1e-12 * abs(mean) < stddev < float("inf")
    ]
    if not scaled_features:
        return profiles.withColumn("zone", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # An initialization can produce an empty cluster; if so, retry with a different seed.
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=num_zones,
            seed=seed + attempt,
            maxIter=100,
            tol=0.01,
            predictionCol="zone",
        ).fit(features_df)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            return model.transform(features_df).drop("features")
    raise ArithmeticError(
        f"{_MAX_STARTS} starts each left a zone empty; try fewer zones or another seed"
    )
