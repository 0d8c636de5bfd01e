"""Deduplication that keeps the latest version of each observation.

The output has at most one row per location and date, or per place and hour. Downstream window partitions
by location are therefore bounded by the date range, no matter how often the rows were ingested.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, minute, row_number, second, to_date, trunc

from garoa.functions.clock import calendar_parts
from garoa.operators.skew import reduce_per_key
from garoa.schemas import (
    DAILY_KEY,
    DAILY_VALUES,
    HOURLY_KEY,
    HOURLY_MEASURES,
    PLACE_COLUMNS,
    SILVER_DAILY,
    SILVER_HOURLY,
)

# Versions are ordered by these columns so that tie-breaking never depends on arrival order.
DAILY_PRECEDENCE = (
    "ingested_at",
    *DAILY_VALUES,
    "latitude",
    "longitude",
    "municipio",
    "uf",
)
HOURLY_PRECEDENCE = ("ingested_at", *HOURLY_MEASURES)


def has_daily_key() -> Column:
    """Check whether a typed daily row has a location code and a date."""
    return col("codigo_ibge").isNotNull() & col("data").isNotNull()


def is_whole_hour() -> Column:
    """Check whether a typed hourly row's timestamp is on the hour."""
    return (minute("data_hora") == 0) & (second("data_hora") == 0)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by ``precedence`` descending with nulls last.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    key_window = Window.partitionBy(*key).orderBy(*map(desc, precedence))
    return (
        rows.withColumn("_rank", row_number().over(key_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_daily(typed_df: DataFrame) -> DataFrame:
    """Return the latest record per location and date, with all silver columns."""
    latest_df = get_latest_daily_values(typed_df, DAILY_PRECEDENCE)
    return latest_df.withColumns(calendar_parts("data")).select(*SILVER_DAILY.names)


def deduplicate_hourly(typed_df: DataFrame) -> DataFrame:
    """Return the latest record per place and whole hour, with all silver columns."""
    latest_df = get_latest_hourly_values(typed_df, HOURLY_PRECEDENCE)
    return latest_df.withColumns(calendar_parts("data_hora")).select(
        *SILVER_HOURLY.names
    )


def get_latest_daily_values(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``columns`` of :func:`deduplicate_daily`, reading only the required columns."""
    location_and_month = ("codigo_ibge", trunc("data", "month"))
    return _get_latest_values(
        typed_df.filter(has_daily_key()),
        DAILY_KEY,
        DAILY_PRECEDENCE,
        columns,
        location_and_month,
    )


def get_latest_hourly_values(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``columns`` of :func:`deduplicate_hourly`, reading only the required columns."""
    # Co-locate each place's readings so the repeated name and coordinates compress well in the shuffle.
    place_and_day = (*PLACE_COLUMNS, to_date("data_hora"))
    readings = typed_df.filter(is_whole_hour())
    return _get_latest_values(
        readings, HOURLY_KEY, HOURLY_PRECEDENCE, columns, place_and_day, dense=True
    )


def _get_latest_values(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    columns: Sequence[str],
    partition_cols: Sequence[str | Column],
    dense: bool = False,
) -> DataFrame:
    # Prune tie-breakers after the last requested column: they cannot affect the output, but Catalyst cannot infer that.
    order_cols = precedence[: 1 + max(map(precedence.index, columns), default=0)]
    select_latest = partial(greatest_per_key, precedence=order_cols)
    return reduce_per_key(
        rows.select(*key, *order_cols), key, select_latest, partition_cols, dense
    ).select(*key, *columns)
