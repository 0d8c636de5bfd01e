"""Weather code classification from daily measures."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    cos,
    get,
    isnotnull,
    lit,
)

from garoa.functions import weather
from garoa.functions.parsing import finite_or_null
from garoa.schemas import DAILY_KEY, WEATHER_CODE
from garoa.workspace import materialize

INPUT_COLUMNS = (
    "temp_max_c",
    "temp_min_c",
    "precipitacao_total_mm",
    "neve_mm",
    "radiacao_solar_mj_m2",
    WEATHER_CODE,
)

_MISSING_SENTINEL = -1000.0


def impute_weather_codes(
    daily: DataFrame, test_from: date, depth: int = 7
) -> DataFrame:
    """Train a decision tree and return ``predicted_code`` for the rows outside the training set.

    Labelled days before ``test_from`` are used for training; later labelled days are held out for evaluation.
    Rows with null precipitation are dropped because the code mostly describes precipitation.
    """
    feature_cols = [
        col("precipitacao_total_mm"),
        col("neve_mm"),
        col("radiacao_solar_mj_m2"),
        col("temp_min_c"),
    ]
    feature_cols += [
        weather.temperature_range(),
        cos(weather.season_angle(col("data"))),
    ]
    features = array_to_vector(
        array(
            *[
                coalesce(finite_or_null(feature), lit(_MISSING_SENTINEL))
                for feature in feature_cols
            ]
        )
    )
    examples = materialize(daily.dropna(subset="precipitacao_total_mm")).select(
        *DAILY_KEY, WEATHER_CODE, features.alias("features")
    )
    is_training = (col("data") < test_from) & isnotnull(WEATHER_CODE)
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)

    distinct_codes = sorted(
        row[WEATHER_CODE] for row in train_df.select(WEATHER_CODE).distinct().collect()
    )
    codes = lit(distinct_codes).cast("array<int>")
    if len(distinct_codes) < 2:
        predictions = inference_df.withColumn("prediction", lit(0))
    else:
        # The classifier rejects more than 100 classes unless the label metadata specifies the count.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(distinct_codes)}
        }
        label = (
            (array_position(codes, col(WEATHER_CODE)) - 1)
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        labelled_df = train_df.select("features", label)
        classifier = DecisionTreeClassifier(
            maxDepth=depth, maxBins=128, minInstancesPerNode=5, seed=0
        )
        predictions = classifier.fit(labelled_df).transform(inference_df)
    return predictions.select(
        *DAILY_KEY,
        WEATHER_CODE,
        get(codes, col("prediction").cast("int")).alias("predicted_code"),
    )
