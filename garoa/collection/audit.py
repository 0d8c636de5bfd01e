"""Payload profiling and health metrics for the weather service, computed from the call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    inline,
    is_variant_null,
    map_entries,
    pmod,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from garoa.functions import payloads
from garoa.functions.parsing import evaluate_once
from garoa.functions.states import map_lookup
from garoa.grains import DAILY, HOURLY

CALL_KEY = ("codigo_ibge", "grain", "data_referencia", "endpoint", "attempt")
TOO_MANY_REQUESTS = 429


def profile_payload_fields(calls: DataFrame) -> DataFrame:
    """Profile payload arrays: call, value and null counts and date range per grain, endpoint, field and unit."""
    member = map_lookup(
        col("grain"), {grain.name: grain.member for grain in (DAILY, HOURLY)}
    )

    def summarize_field(entry: Column) -> Column:
        name, values = entry["key"], entry["value"]
        return struct(
            name.alias("field_name"),
            payloads.text(try_element_at("units", name)).alias("unit"),
            array_size(values).alias("length"),
            array_size(F.filter(values, is_variant_null)).alias("nulls"),
        )

    # Summarize before deduplicating to avoid shuffling the response bodies.
    return (
        calls.filter("status = 200")
        .withColumn(
            "document", payloads.parse_json_object(calls.sparkSession, col("body"))
        )
        .withColumn(
            "units", evaluate_once(payloads.extract_units(col("document"), member))
        )
        .select(
            *CALL_KEY,
            transform(
                map_entries(payloads.extract_arrays(col("document"), member)),
                summarize_field,
            ).alias("fields"),
        )
        .dropDuplicates(list(CALL_KEY))
        .select("grain", "endpoint", "data_referencia", inline("fields"))
        .dropna(subset="length")
        .groupBy("grain", "endpoint", "field_name", "unit")
        .agg(
            count("*").alias("call_count"),
            F.sum("length").alias("value_count"),
            F.sum("nulls").alias("null_count"),
            F.min("data_referencia").alias("first_day"),
            F.max("data_referencia").alias("last_day"),
        )
    )


def summarize_service_health(calls: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Aggregate calls, retries, timeouts, throttling, errors and latency per time window, grain and endpoint."""
    status = col("status")
    micros = unix_micros("requested_at")
    window_start = timestamp_micros(micros - pmod(micros, window_minutes * 60_000_000))
    elapsed_ms = when(status.isNotNull(), col("elapsed_ms"))
    return (
        calls.select(*CALL_KEY, "requested_at", "status", "elapsed_ms")
        .distinct()
        .groupBy(window_start.alias("window_start"), "grain", "endpoint")
        .agg(
            count("*").alias("call_count"),
            count_if(col("attempt") > 1).alias("retry_count"),
            count_if(status.isNull()).alias("unanswered_count"),
            count_if(status == TOO_MANY_REQUESTS).alias("throttled_count"),
            count_if(~status.isin(200, TOO_MANY_REQUESTS)).alias("error_count"),
            avg(elapsed_ms).alias("elapsed_mean_ms"),
            F.max(elapsed_ms).alias("elapsed_max_ms"),
        )
    )
