"""Each job replays the dataset's log into a new table over three checkpointed streaming runs and returns the table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from garoa.collection.audit import CALL_KEY
from garoa.grains import DAILY, HOURLY, Grain
from garoa.operators.refine import type_daily, type_hourly
from garoa.sources.dataset import Dataset
from garoa.streaming.daily import CurrentExtremes, CurrentObservations, CurrentTrends
from garoa.streaming.hourly import (
    DistinctReadings,
    RainAlerts,
    RainEvents,
    StateWindows,
)
from garoa.streaming.maintained import MaintainedTable
from garoa.streaming.monitors import GrainArrivals, ServiceHealth, union_grains
from garoa.streaming.replay import replay
from garoa.workspace import unique_folder_path


def stream_daily_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert daily observations so that revisions replace older versions."""
    return _replay_raw_stream(CurrentObservations, DAILY, Dataset(spark, data_dir), out)


def stream_daily_extremes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the locations with each day's extremes, retracting results superseded by late or revised rows."""
    return _replay_raw_stream(CurrentExtremes, DAILY, Dataset(spark, data_dir), out)


def stream_trends_late_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain deduplicated trends, recomputing subsequent rows and the affected month for a late or revised day."""
    return _replay_raw_stream(CurrentTrends, DAILY, Dataset(spark, data_dir), out)


def stream_hourly_dedup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate hourly readings, dropping exact duplicates and keeping revisions."""
    return _replay_raw_stream(DistinctReadings, HOURLY, Dataset(spark, data_dir), out)


def stream_state_hour_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate six-hour windows per state, quarantining readings that arrive more than three days late."""
    return _replay_raw_stream(StateWindows, HOURLY, Dataset(spark, data_dir), out)


def stream_rain_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit alerts for more than 20 mm in a sliding 24-hour window, retracting them if revisions lower the total."""
    return _replay_raw_stream(RainAlerts, HOURLY, Dataset(spark, data_dir), out)


def stream_rain_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each place's wet hours into rain events with their time span, total and peak precipitation."""
    return _replay_raw_stream(RainEvents, HOURLY, Dataset(spark, data_dir), out)


def stream_grain_arrival_join(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match the daily and hourly streams on place and date to identify late or missing arrivals."""
    dataset = Dataset(spark, data_dir)
    return replay(
        GrainArrivals(spark, out or unique_folder_path(spark, "stream")),
        [dataset.raw(DAILY), dataset.raw(HOURLY)],
        lambda daily, hourly: union_grains(
            type_daily(daily, dataset.state_codes),
            type_hourly(hourly, dataset.state_codes),
        ),
    )


def stream_api_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate weather API timeouts, throttling, errors and latency in ten-minute windows."""
    calls_df = (
        Dataset(spark, data_dir)
        .calls()
        .select(*CALL_KEY, "requested_at", "status", "elapsed_ms")
    )
    return replay(
        ServiceHealth(spark, out or unique_folder_path(spark, "stream")),
        [calls_df],
        lambda df: df,
        "requested_at",
    )


def _replay_raw_stream(
    table_cls: type[MaintainedTable], grain: Grain, dataset: Dataset, out: str | None
) -> DataFrame:
    to_typed = partial(
        type_daily if grain is DAILY else type_hourly, states=dataset.state_codes
    )
    return replay(
        table_cls(dataset.spark, out or unique_folder_path(dataset.spark, "stream")),
        [dataset.raw(grain)],
        to_typed,
    )
