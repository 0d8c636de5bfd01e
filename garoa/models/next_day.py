"""Next-day maximum temperature and rain forecasts from each location's recent weather.

Models are trained on dates before ``test_from`` and evaluated on the rest. Weather features use
trailing windows that end the day before the target date to avoid leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    greatest,
    lit,
    log1p,
    sin,
    sqrt,
    unix_date,
    zeroifnull,
)

from garoa.functions import weather
from garoa.functions.parsing import finite_or_null
from garoa.schemas import DAILY_KEY
from garoa.workspace import materialize

_RIDGE_PENALTY = 1e-4


def predict_maximum(daily: DataFrame, test_from: date) -> DataFrame:
    """Return the predicted, actual and previous-day maximum temperature for each test day.

    A linear regression models reversion to the trailing means. Without training data, the prediction
    falls back to the previous day's value.
    """
    temp_max = col("temp_max_c")
    temp_min = col("temp_min_c")
    previous = _trailing_mean(temp_max, 1)
    features = [
        *[_trailing_mean(temp_max, days) - previous for days in (3, 7, 30)],
        _trailing_mean(temp_min, 7) - _trailing_mean(temp_min, 1),
        *_seasonal_features(),
    ]
    valid_df = daily.filter(weather.plausible_temperatures())
    train_df, test_df = _build_train_test_sets(
        valid_df,
        temp_max.alias("actual_c"),
        previous.alias("previous"),
        features,
        test_from,
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        labelled_df = train_df.withColumn("label", col("actual_c") - col("previous"))
        predictions = (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(labelled_df)
            .transform(test_df)
        )
    predicted_max = col("previous") + zeroifnull(finite_or_null(col("prediction")))
    return predictions.select(
        *DAILY_KEY,
        "actual_c",
        col("previous").alias("previous_c"),
        predicted_max.alias("predicted_c"),
    )


def evaluate_max_temperature(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the previous-day baseline."""
    return predictions.agg(
        count("*").alias("examples"),
        sqrt(_mean_squared_error("predicted_c", "actual_c")).alias("model_rmse_c"),
        sqrt(_mean_squared_error("previous_c", "actual_c")).alias(
            "previous_day_rmse_c"
        ),
    )


def predict_rain(daily: DataFrame, test_from: date) -> DataFrame:
    """Predict each test day's rain ``probability`` with logistic regression and include the training ``base_rate``."""
    rain_flag = weather.rain_flag(col("chuva_mm"))
    log_rainfall = log1p(greatest("chuva_mm", lit(0.0)))
    features = [
        *[_trailing_mean(rain_flag, days) for days in (1, 3, 30, None)],
        *[_trailing_mean(log_rainfall, days) for days in (1, 3, 30)],
        *_seasonal_features(),
    ]
    valid_df = daily.dropna(subset="chuva_mm")
    train_df, test_df = _build_train_test_sets(
        valid_df,
        rain_flag.alias("teve_chuva"),
        _trailing_mean(rain_flag, 1).alias("previous"),
        features,
        test_from,
    )
    base_rate = train_df.agg(avg("teve_chuva")).first()[0]
    test_df = test_df.withColumn(
        "base_rate", lit(0.5 if base_rate is None else base_rate)
    )
    if base_rate in (None, 0.0, 1.0):
        predictions = test_df.withColumn("probability", col("base_rate"))
    else:
        model = LogisticRegression(
            labelCol="teve_chuva", regParam=_RIDGE_PENALTY, maxIter=25, tol=1e-4
        ).fit(train_df)
        predictions = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return predictions.select(*DAILY_KEY, "teve_chuva", "base_rate", "probability")


def rain_scores(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score of the model and of the base-rate baseline. Lower is better."""
    return predictions.agg(
        count("*").alias("examples"),
        _mean_squared_error("probability", "teve_chuva").alias("model_brier"),
        _mean_squared_error("base_rate", "teve_chuva").alias("base_rate_brier"),
    )


def _build_train_test_sets(
    daily: DataFrame,
    target: Column,
    previous: Column,
    features: Sequence[Column],
    test_from: date,
) -> tuple[DataFrame, DataFrame]:
    """Build feature vectors and split at ``test_from``, dropping rows with no previous-day value."""
    examples = daily.withColumn("day_no", unix_date("data")).select(
        *DAILY_KEY, target, previous, array(*features).alias("features")
    )
    examples = materialize(examples.dropna(subset="previous")).withColumn(
        "features", array_to_vector("features")
    )
    return examples.filter(col("data") < test_from), examples.filter(
        col("data") >= test_from
    )


def _trailing_mean(value: Column, days: int | None) -> Column:
    """Average ``value`` per location over the preceding ``days`` days (all if None), excluding the current day."""
    start = Window.unboundedPreceding if days is None else -days
    return avg(value).over(
        Window.partitionBy("codigo_ibge").orderBy("day_no").rangeBetween(start, -1)
    )


def _seasonal_features() -> list[Column]:
    angle = weather.season_angle(col("data"))
    return [cos(angle), sin(angle)]


def _mean_squared_error(prediction_col: str, label_col: str) -> Column:
    return avg(F.pow(col(prediction_col) - col(label_col), 2))
