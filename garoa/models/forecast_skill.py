"""Error metrics and bias correction for the fallback forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    datediff,
    inline,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    sqrt,
    to_date,
    transform,
)

from garoa.collection.outcomes import REQUEST_KEY
from garoa.collection.policy import ARCHIVE, FORECAST
from garoa.functions import parsing, payloads
from garoa.grains import HOURLY
from garoa.operators.skew import lookup_join
from garoa.workspace import materialize


def pair_forecasts_with_observations(calls_df: DataFrame) -> DataFrame:
    """Join each ``forecast`` temperature in a call log to the ``observed`` temperature on location and ``time``."""
    observed_df = (
        _extract_temperatures(calls_df, ARCHIVE)
        .groupBy("codigo_ibge", "time")
        .agg(avg("celsius").alias("observed"))
    )
    return (
        _extract_temperatures(calls_df, FORECAST)
        .join(observed_df.hint("merge"), ["codigo_ibge", "time"])
        .select(
            "time",
            datediff(to_date("time"), "data_referencia").alias("lead_days"),
            col("celsius").alias("forecast"),
            "observed",
        )
    )


def _extract_temperatures(calls_df: DataFrame, endpoint: str) -> DataFrame:
    """Extract the temperatures in each request's first well-formed response from ``endpoint``."""
    arrays = col("arrays")
    times = transform(
        payloads.get_array(arrays, "time"),
        lambda time: parsing.cast_if_matches(
            time.cast("string"), parsing.ISO_MINUTE_PATTERN, "timestamp_ntz"
        ),
    )
    temperatures = transform(
        payloads.get_array(arrays, "temperature_2m"), payloads.number
    )
    series = arrays_zip(times, temperatures).cast(
        "array<struct<time:timestamp_ntz,celsius:double>>"
    )
    payload = payloads.parse_json_object(calls_df.sparkSession, col("body"))
    return (
        calls_df.filter(
            (col("grain") == HOURLY.name)
            & (col("endpoint") == endpoint)
            & (col("status") == 200)
        )
        .withColumn(
            "arrays",
            parsing.evaluate_once(payloads.extract_arrays(payload, lit(HOURLY.member))),
        )
        .filter(
            payloads.get_array(arrays, "time").isNotNull()
            & ~payloads.has_mismatched_lengths(arrays)
        )
        .select(*REQUEST_KEY, "attempt", series.alias("series"))
        .groupBy(*REQUEST_KEY)
        .agg(min_by("series", "attempt").alias("series"))
        .select(*REQUEST_KEY, inline("series"))
        .dropna()
    )


def error_by_lead(pairs_df: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error by lead time in days."""
    error = col("forecast") - col("observed")
    return pairs_df.groupBy("lead_days").agg(
        count("*").alias("pair_count"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        _rmse(col("forecast")).alias("rmse"),
    )


def evaluate_bias_correction(pairs_df: DataFrame, split_date: date) -> DataFrame:
    """Fit a linear bias correction per lead time on data before ``split_date``, and evaluate it on the rest."""
    pairs_df = materialize(pairs_df)
    is_training = to_date("time") < split_date
    coefficients_df = (
        pairs_df.filter(is_training)
        .groupBy("lead_days")
        .agg(
            count("*").alias("train_pairs"),
            regr_intercept("observed", "forecast").alias("intercept"),
            regr_slope("observed", "forecast").alias("slope"),
            (F.min("forecast") < F.max("forecast")).alias("varies"),
        )
        .filter("varies")
    )
    metrics_df = (
        lookup_join(pairs_df.filter(~is_training), coefficients_df, ["lead_days"])
        .groupBy("lead_days")
        .agg(
            count("*").alias("test_pairs"),
            _rmse(col("forecast")).alias("rmse_raw"),
            _rmse(col("intercept") + col("slope") * col("forecast")).alias(
                "rmse_corrected"
            ),
        )
    )
    return (
        coefficients_df.join(metrics_df, "lead_days", "left")
        .fillna(0, ["test_pairs"])
        .select(
            "lead_days",
            "train_pairs",
            "test_pairs",
            "intercept",
            "slope",
            "rmse_raw",
            "rmse_corrected",
        )
    )


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("observed"), 2)))
