"""Gaps-and-islands operations on time series with at most one row per time step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from garoa.operators.skew import get_shuffle_partitions, get_input_size_bytes
from garoa.schemas import PLACE_COLUMNS

PLACE_SERIES = ("place_hash", *PLACE_COLUMNS)
_CHUNK_STEPS = 10_000
# Approximate Parquet size of one million readings.
_STORED_BYTES_PER_TASK = 4 * 1024**2


def repartition_by_place(df: DataFrame) -> DataFrame:
    """Repartition once for all downstream windows and aggregations over ``PLACE_SERIES``.

    Spark does not reuse a partitioning on floating-point keys, so the partition key is a hash of the place columns.
    """
    return repartition_by_series(
        df.withColumn("place_hash", xxhash64(*PLACE_COLUMNS)), "place_hash"
    )


def repartition_by_series(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` into partitions of bounded size, without an expensive row count.

    Time series compress so well that adaptive query execution (AQE) would coalesce many millions of rows into one
    partition. The partition count is therefore set from the input file size when it exceeds the default parallelism.
    """
    num_partitions = get_input_size_bytes(df) // _STORED_BYTES_PER_TASK
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(num_partitions, key)
    return df.repartition(key)


def with_run_id(
    df: DataFrame, series_keys: Sequence[str], step: Column, max_gap: int = 1
) -> DataFrame:
    """Add a per-series ``run`` ID that increments when consecutive rows are more than ``max_gap`` steps apart."""
    series_window = Window.partitionBy(*series_keys).orderBy("_step")
    is_same_run = col("_step") - lag("_step").over(series_window) <= max_gap
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("_step", step)
        .withColumn(
            "run", F.sum(when(is_same_run, 0).otherwise(1)).over(cumulative_window)
        )
        .drop("_step")
    )


def explode_steps(
    df: DataFrame, output_column: str, first_step: Column, last_step: Column
) -> DataFrame:
    """Emit one row per integer from ``first_step`` to ``last_step`` inclusive, or none if the range is reversed.

    A mistyped year can create a gap of centuries. To avoid skew, only the first chunk of a range is exploded in its
    original partition; any remaining chunks are repartitioned round-robin first.
    """

    def explode_chunks(chunks: DataFrame) -> DataFrame:
        start = col("_start")
        steps = when(
            start <= last_step,
            sequence(start, least(start + (_CHUNK_STEPS - 1), last_step)),
        )
        return chunks.withColumn(output_column, explode(steps)).drop("_start")

    second_chunk_start = first_step + _CHUNK_STEPS
    remaining_starts = when(
        second_chunk_start <= last_step,
        sequence(second_chunk_start, last_step, lit(_CHUNK_STEPS)),
    )
    # Set the partition count explicitly: chunk rows are so small that AQE would coalesce them into one partition.
    remaining_chunks = df.withColumn("_start", explode(remaining_starts)).repartition(
        get_shuffle_partitions(df)
    )
    return explode_chunks(df.withColumn("_start", first_step)).unionByName(
        explode_chunks(remaining_chunks)
    )


def fill_calendar(
    df: DataFrame, series_keys: Sequence[str], date_column: str
) -> DataFrame:
    """Add a row with null values for every missing date between the first and last date of each series."""
    next_date = lead(date_column).over(
        Window.partitionBy(*series_keys).orderBy(date_column)
    )
    spans = df.withColumn(
        "_skipped", coalesce(datediff(next_date, date_column) - 1, lit(0))
    )
    dense = explode_steps(spans, "_offset", lit(0), col("_skipped"))
    value_columns = [
        name for name in df.columns if name != date_column and name not in series_keys
    ]
    return dense.select(
        *series_keys,
        date_add(date_column, "_offset").alias(date_column),
        *[when(col("_offset") == 0, col(name)).alias(name) for name in value_columns],
    )
