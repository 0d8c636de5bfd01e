"""Rain peaks, alerts and events in deduplicated hourly readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from garoa.functions.clock import from_epoch_hour, to_epoch_hour
from garoa.functions.weather import HEAVY_RAIN_MM
from garoa.operators.runs import PLACE_SERIES, repartition_by_place, with_run_id
from garoa.schemas import PLACE_COLUMNS

ALERT_WINDOW_HOURS, ALERT_SLIDE_HOURS = 24, 6
EVENT_GAP_HOURS = 3


def peak_intensity(
    hourly: DataFrame, durations: Sequence[int] = (1, 3, 6, 24)
) -> DataFrame:
    """Return the peak rolling rainfall total and its earliest end time per place and duration (in clock hours)."""
    place_window = Window.partitionBy(*PLACE_SERIES).orderBy("hour_no")
    readings = hourly.dropna(subset="precipitacao_mm").select(
        *PLACE_COLUMNS, to_epoch_hour("data_hora").alias("hour_no"), "precipitacao_mm"
    )
    rolling_totals = repartition_by_place(readings).withColumns(
        {
            f"total_{hours}": F.sum("precipitacao_mm").over(
                place_window.rangeBetween(1 - hours, 0)
            )
            for hours in durations
        }
    )
    preceding_window = place_window.rowsBetween(Window.unboundedPreceding, -1)

    def is_new_max(hours: int) -> Column:
        total = col(f"total_{hours}")
        return coalesce(total > F.max(total).over(preceding_window), lit(True))

    def aggregate_peak(hours: int) -> Column:
        peak = F.max(
            struct(
                _round_total(col(f"total_{hours}")).alias("total"),
                (-col("hour_no")).alias("earliness"),
            )
        )
        return struct(
            lit(hours).alias("duration_h"),
            peak["total"].alias("peak_mm"),
            from_epoch_hour(-peak["earliness"]).alias("last_hour"),
        )

    # A peak's first occurrence always sets a new running maximum, so only those few rows need to be sorted again.
    candidates = rolling_totals.withColumn(
        "record", reduce(or_, map(is_new_max, durations))
    ).filter("record")
    peaks = candidates.groupBy(*PLACE_SERIES).agg(
        array(*map(aggregate_peak, durations)).alias("peaks")
    )
    return peaks.select(*PLACE_COLUMNS, inline("peaks"))


def find_rain_alerts(
    hourly: DataFrame, threshold_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Return the 24-hour windows, sliding every six hours, in which a place's rainfall exceeds ``threshold_mm``.

    Readings are shuffled once, while each place's rows are still contiguous and compress well. They are then
    pre-aggregated into six-hour panes, and only the panes are exploded into their four overlapping windows.
    """
    epoch_hour = to_epoch_hour("data_hora")
    pane_start = (epoch_hour - pmod(epoch_hour, ALERT_SLIDE_HOURS)).alias("pane")
    panes = (
        repartition_by_place(hourly)
        .groupBy(*PLACE_SERIES, pane_start)
        .agg(
            F.sum("precipitacao_mm").alias("total_mm"),
            count("precipitacao_mm").alias("hour_count"),
            F.max("precipitacao_mm").alias("peak_hour_mm"),
        )
    )
    window_starts = [
        from_epoch_hour(col("pane") - offset)
        for offset in range(0, ALERT_WINDOW_HOURS, ALERT_SLIDE_HOURS)
    ]
    return (
        panes.withColumn("window_start", explode(array(*window_starts)))
        .groupBy(*PLACE_SERIES, "window_start")
        .agg(
            _round_total(F.sum("total_mm")).alias("total_mm"),
            F.sum("hour_count").alias("hour_count"),
            F.max("peak_hour_mm").alias("peak_hour_mm"),
        )
        .filter(col("total_mm") > threshold_mm)
        .drop("place_hash")
    )


def find_rain_events(hourly: DataFrame) -> DataFrame:
    """Sessionize each place's wet hours into rain events, with successive wet hours at most three hours apart."""
    wet_hours = repartition_by_place(hourly.filter("precipitacao_mm > 0"))
    return (
        with_run_id(
            wet_hours, PLACE_SERIES, to_epoch_hour("data_hora"), EVENT_GAP_HOURS
        )
        .groupBy(*PLACE_SERIES, "run")
        .agg(
            F.min("data_hora").alias("first_hour"),
            F.max("data_hora").alias("last_hour"),
            count("*").alias("wet_hours"),
            F.sum("precipitacao_mm").alias("total_mm"),
            F.max("precipitacao_mm").alias("peak_hour_mm"),
        )
        .drop("place_hash", "run")
    )


def _round_total(total: Column) -> Column:
    """Round a total so floating-point summation error does not affect comparisons.

    Zeros are skipped because rounding is slow and most totals are zero.
    """
    return when(total == 0, 0.0).otherwise(F.round(total, 6))
