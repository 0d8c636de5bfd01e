"""Approximate monitoring metrics that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    to_date,
    to_json,
    xxhash64,
)

from garoa.schemas import HOURLY_KEY, PLACE_COLUMNS


def temperature_percentiles(hourly: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per state and hour of the day.

    The relative rank error is at most 1 / ``accuracy``.
    """
    percents = (5, 50, 95)
    estimates = percentile_approx(
        "temperatura_c", [percent / 100 for percent in percents], accuracy
    )
    return (
        hourly.dropna(subset="temperatura_c")
        .groupBy("uf", hour("data_hora").alias("hora"))
        .agg(
            count("*").alias("reading_count"),
            *[
                estimates[index].alias(f"p{percent:02}_c")
                for index, percent in enumerate(percents)
            ],
        )
    )


def distinct_coverage(typed: DataFrame, precision: int = 15) -> DataFrame:
    """Count rows and estimate distinct places and readings per day, per month and overall.

    HyperLogLog sketches are built per day and merged for longer periods. At the default ``precision``
    the standard error is 0.6 percent.
    """
    daily_sketches = (
        typed.dropna(subset="data_hora")
        .groupBy(to_date("data_hora").alias("data"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_hash_key(*PLACE_COLUMNS), precision).alias("places"),
            hll_sketch_agg(_hash_key(*HOURLY_KEY), precision).alias("readings"),
        )
    )
    date_label = col("data").cast("string")
    return (
        daily_sketches.withColumn(
            "period_label",
            explode(array(date_label, date_label.substr(1, 7), lit("all"))),
        )
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("places")).alias("places_estimate"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("readings_estimate"),
        )
    )


def find_frequent_places(
    places: DataFrame, min_share: float = 0.015, max_items_tracked: int = 2000
) -> DataFrame:
    """Return the places whose estimated share of rows per ``data_referencia`` is at least ``min_share``.

    Counts come from a frequent-items sketch, with an error below 3 / ``max_items_tracked`` of the day's row count.
    """
    num_candidates = min(max_items_tracked, round(2 / min_share))
    # Adding zero normalizes -0.0 to 0.0, since the two serialize to different JSON.
    place = struct(
        "municipio",
        "uf",
        *[(col(name) + 0.0).alias(name) for name in ("latitude", "longitude")],
    )
    top_places = call_function(
        "approx_top_k", to_json(place), lit(num_candidates), lit(max_items_tracked)
    )
    daily_top_places = places.groupBy("data_referencia").agg(
        top_places.alias("leaders"), count("*").alias("day_rows")
    )
    return (
        daily_top_places.select("data_referencia", "day_rows", inline("leaders"))
        .filter(col("count") >= col("day_rows") * min_share)
        .withColumn("place", from_json("item", places.select(*PLACE_COLUMNS).schema))
        .select(
            "data_referencia",
            "place.*",
            col("count").alias("rows_estimate"),
            "day_rows",
        )
    )


def _hash_key(*columns: str) -> Column:
    """Return a 64-bit hash of the key columns. Null indicators are included because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
