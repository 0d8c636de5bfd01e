"""Tests for daily trends over row-based window frames and for version history."""

from datetime import date, timedelta

import pytest
from garoa.operators import refine
from garoa.operators.trends import daily_trends
from garoa.operators.versions import version_history
from tests.rows import hours_after_landing, make_raw_daily, values


def compute_trends(spark, series):
    rows = [
        {
            "data": str(day),
            "temp_max_c": temp_c,
            "temp_min_c": temp_c,
            "chuva_mm": rain_mm,
        }
        for day, temp_c, rain_mm in series
    ]
    return daily_trends(refine.silver_daily(make_raw_daily(spark, *rows))).sort("data")


def test_rolling_windows_span_date_gaps_and_monthly_totals_include_later_rows(spark):
    trends_df = compute_trends(
        spark, [("2025-10-30", 20, 0), ("2025-10-31", 22, 6), ("2025-11-20", 27, 24)]
    )
    metrics = values(
        trends_df,
        "media_movel_7d_temp",
        "chuva_7d",
        "chuva_mes_total",
        "anomalia_temp",
        "anomalia_chuva",
    )
    assert metrics == [(20, 0, 6, 0, 0), (21, 6, 6, 1, 5.8), (23, 30, 24, 4, 23)]


def test_rolling_windows_exclude_rows_outside_frame(spark):
    trends_df = compute_trends(
        spark, [(date(2025, 1, 1) + timedelta(days=n), n, n) for n in range(1, 32)]
    )
    metrics = values(
        trends_df,
        "media_movel_7d_temp",
        "media_movel_30d_temp",
        "tendencia_temp",
        "chuva_7d",
        "chuva_30d",
    )
    assert metrics[7] == (5, 4.5, 0.5, 35, 36)
    assert metrics[-2:] == [(27, 15.5, 11.5, 189, 465), (28, 16.5, 11.5, 196, 495)]


def test_reverting_to_earlier_values_creates_new_version(spark):
    raw_df = make_raw_daily(
        spark,
        *[
            {"temp_max_c": temp_c, "landed_at": hours_after_landing(n)}
            for n, temp_c in enumerate([None, None, 2.0, None])
        ]
    )
    history_df = version_history(refine.type_daily(raw_df)).sort("version_no")
    assert values(history_df, "version_no", "temp_max_c") == [
        (1, None),
        (2, 2.0),
        (3, None),
    ]
    assert values(history_df, "valid_to") == [
        *values(history_df, "valid_from")[1:],
        None,
    ]
