"""Outlier detection and imputation of daily values using each location's nearest neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnull,
    lit,
    map_from_entries,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from garoa.functions.parsing import evaluate_once
from garoa.operators.runs import fill_calendar
from garoa.operators.skew import salted_join
from garoa.schemas import DAILY_KEY
from garoa.workspace import materialize

FILLED_MEASURES = ("temp_max_c", "temp_min_c", "precipitacao_total_mm")


def flag_temperature_outliers(
    daily: DataFrame,
    neighbours: DataFrame,
    min_neighbours: int = 3,
    threshold_c: float = 8.0,
) -> DataFrame:
    """Flag daily maximum temperatures that differ from the neighbours' median by more than ``threshold_c``."""
    packed_months = materialize(
        _pack_by_month(daily.dropna(subset="temp_max_c"), col("temp_max_c"))
    )
    neighbour_temps = transform(
        "around", lambda neighbour: try_element_at(neighbour["days"], col("data"))
    )
    comparable_days = (
        _with_neighbours(packed_months, neighbours, packed_months)
        .select("codigo_ibge", "around", explode("days").alias("data", "temp_max_c"))
        .select(
            *DAILY_KEY,
            "temp_max_c",
            evaluate_once(sort_array(array_compact(neighbour_temps))).alias("theirs"),
        )
        .withColumn("neighbour_count", size("theirs"))
        .filter(col("neighbour_count") >= min_neighbours)
    )
    median_low, median_high = (
        get("theirs", shiftright(col("neighbour_count") - offset, 1))
        for offset in (1, 0)
    )
    return (
        comparable_days.withColumn("neighbour_median_c", (median_low + median_high) / 2)
        .withColumn(
            "departure_c", F.round(col("temp_max_c") - col("neighbour_median_c"), 6)
        )
        .withColumn("suspect", F.abs("departure_c") > threshold_c)
        .drop("theirs")
    )


def fill_missing_days(
    daily: DataFrame, neighbours: DataFrame, measures: Sequence[str] = FILLED_MEASURES
) -> DataFrame:
    """Estimate each absent or null value within a location's history by inverse squared distance weighting."""
    observations = materialize(daily.select(*DAILY_KEY, *measures))
    missing_indices = array_compact(
        array(*[when(isnull(name), index) for index, name in enumerate(measures)])
    )
    incomplete_days = fill_calendar(observations, ["codigo_ibge"], "data").filter(
        array_contains(array(*map(isnull, measures)), True)
    )

    def compute_contribution(neighbour: Column) -> Column:
        value = try_element_at(neighbour["days"], col("data"))[col("measure")]
        weight = 1 / F.pow(greatest(neighbour["distance_km"], lit(1.0)), 2)
        return when(
            value.isNotNull(),
            struct(weight.alias("weight"), (weight * value).alias("weighted")),
        )

    def sum_donor_field(field: str) -> Column:
        return aggregate("donors", lit(0.0), lambda acc, donor: acc + donor[field])

    return (
        _with_neighbours(
            _pack_by_month(incomplete_days, missing_indices),
            neighbours,
            _pack_by_month(observations, array(*measures)),
        )
        .select("codigo_ibge", "around", explode("days").alias("data", "lacking"))
        .withColumn("measure", explode("lacking"))
        .withColumn("donors", array_compact(transform("around", compute_contribution)))
        .select(
            *DAILY_KEY,
            lit(list(measures))[col("measure")].alias("measure_name"),
            size("donors").alias("donor_count"),
            try_divide(sum_donor_field("weighted"), sum_donor_field("weight")).alias(
                "estimate"
            ),
        )
    )


def _pack_by_month(daily: DataFrame, value: Column) -> DataFrame:
    """Build one date-to-value map per location and month, so joins shuffle about 30x fewer rows."""
    values_by_date = map_from_entries(collect_list(struct("data", value)))
    return daily.groupBy("codigo_ibge", trunc("data", "month").alias("month")).agg(
        values_by_date.alias("days")
    )


def _with_neighbours(
    target_months: DataFrame, neighbours: DataFrame, source_months: DataFrame
) -> DataFrame:
    """Add ``around``, an array of each neighbour's distance and packed month from ``source_months``.

    The join is salted to handle skew: a few locations can be the neighbours of very many others, for example
    when those share a default coordinate.
    """
    join_keys = ["codigo_ibge", "month"]
    neighbour_pairs = materialize(
        target_months.select(*join_keys).join(neighbours, "codigo_ibge")
    )
    neighbour_months = source_months.withColumnRenamed("codigo_ibge", "neighbour_code")
    joined = salted_join(
        neighbour_pairs, neighbour_months, ["neighbour_code", "month"], "left"
    )
    return target_months.join(
        joined.groupBy(*join_keys).agg(
            collect_list(struct("distance_km", "days")).alias("around")
        ),
        join_keys,
    )
