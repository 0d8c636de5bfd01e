"""Streaming tables that monitor the data collection process."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, unix_micros, when

from garoa.collection.audit import CALL_KEY, summarize_service_health
from garoa.functions.clock import calendar_parts, to_local_time
from garoa.schemas import (
    DATE,
    DOUBLE,
    INSTANT,
    INT,
    LONG,
    PLACE_COLUMNS,
    PLACES,
    STRING,
    struct_of,
)
from garoa.sources.tables import Partition
from garoa.streaming.daily import BY_MONTH_AND_DAY
from garoa.streaming.hourly import DAY_PARTITION_SCHEMA
from garoa.streaming.maintained import State, StatefulTable

_LANDED_AT_COLUMNS = ("daily_landed_at", "hourly_landed_at")


def union_grains(daily_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Union the typed daily and hourly streams into the input stream for :class:`GrainArrivals`."""
    daily_arrivals_df = daily_df.select(
        *PLACE_COLUMNS, "data", col("ingested_at").alias("daily_landed_at")
    )
    hourly_arrivals_df = hourly_df.select(
        *PLACE_COLUMNS,
        to_date("data_hora").alias("data"),
        col("ingested_at").alias("hourly_landed_at"),
    )
    return daily_arrivals_df.unionByName(hourly_arrivals_df, allowMissingColumns=True)


class GrainArrivals(StatefulTable):
    """Each grain's first arrival time per place and date, with a pairing status that flags a late or missing grain.

    An outer stream-stream join would need a watermark and could not update a row after emitting it.
    """

    schema = struct_of(
        PLACES,
        data=DATE,
        daily_landed_at=INSTANT,
        hourly_landed_at=INSTANT,
        pairing=STRING,
    )
    partitioning = BY_MONTH_AND_DAY
    together_hours = 24

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.dropna(subset="data")
            .select(*PLACE_COLUMNS, "data", *_LANDED_AT_COLUMNS)
            .withColumns(calendar_parts("data"))
        )

    def order(self) -> Sequence[str]:
        return ("data", "municipio", "uf")

    def fold(self, entries_df: DataFrame) -> DataFrame:
        earliest_df = entries_df.groupBy(*PLACE_COLUMNS, "data").agg(
            *[F.min(name).alias(name) for name in _LANDED_AT_COLUMNS]
        )
        return earliest_df.withColumns(calendar_parts("data"))

    def refresh(
        self, state: State, affected_partitions: set[Partition], batch_id: int
    ) -> None:
        daily_micros, hourly_micros = map(unix_micros, _LANDED_AT_COLUMNS)
        pairing = (
            when(hourly_micros.isNull(), "daily_only")
            .when(daily_micros.isNull(), "hourly_only")
            .when(
                F.abs(daily_micros - hourly_micros)
                <= self.together_hours * 3_600_000_000,
                "together",
            )
            .otherwise("apart")
        )
        self.table.replace_partitions(
            self.fold(state.read(affected_partitions)).withColumn("pairing", pairing)
        )


class ServiceHealth(StatefulTable):
    """Weather API health metrics in ten-minute windows, maintained from a stream of logged calls."""

    schema = struct_of(
        window_start=INSTANT,
        grain=STRING,
        endpoint=STRING,
        call_count=LONG,
        retry_count=LONG,
        unanswered_count=LONG,
        throttled_count=LONG,
        error_count=LONG,
        elapsed_mean_ms=DOUBLE,
        elapsed_max_ms=INT,
    )
    partitioning = DAY_PARTITION_SCHEMA

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return _with_utc_day(
            batch_df.select(*CALL_KEY, "requested_at", "status", "elapsed_ms"),
            "requested_at",
        )

    def order(self) -> Sequence[str]:
        return ("data", "requested_at", "codigo_ibge")

    def fold(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.distinct()

    def refresh(
        self, state: State, affected_partitions: set[Partition], batch_id: int
    ) -> None:
        self.table.replace_partitions(
            _with_utc_day(
                summarize_service_health(state.read(affected_partitions)),
                "window_start",
            )
        )


def _with_utc_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("data", to_date(to_local_time(timestamp_column, "UTC")))
