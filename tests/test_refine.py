"""Test type casting rules, classification thresholds and the conventions of the published tables."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from garoa import schemas
from garoa.functions import parsing, weather
from garoa.functions.states import STATE_CODES, probable_state
from garoa.operators import latest, refine
from garoa.operators.extremes import daily_extremes
from garoa.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.rows import (
    make_df,
    hours_after_landing,
    make_raw_daily,
    make_raw_hourly,
    values,
)


def evaluate(spark, dtype, expression, inputs):
    return values(
        make_df(spark, f"x {dtype}", [(x,) for x in inputs]).select(
            expression(col("x")).alias("y")
        ),
        "y",
    )


@pytest.mark.parametrize(
    "kind, expression, cases",
    [
        ("double", weather.rain_flag, {0: 0, 0.25: 1, None: 0}),
        (
            "double",
            weather.rain_class,
            {
                0: "baixa",
                5: "baixa",
                5.25: "moderada",
                20: "moderada",
                20.25: "alta",
                None: "alta",
            },
        ),
        (
            "double",
            lambda x: weather.temperature_class(x, weather.DAILY_BANDS),
            {
                17.75: "frio",
                18: "agradavel",
                30: "agradavel",
                30.25: "quente",
                35: "quente",
                35.25: "muito_quente",
            },
        ),
        (
            "double",
            lambda x: weather.temperature_class(x, weather.HOURLY_BANDS),
            {
                14.75: "frio",
                15: "agradavel",
                25: "agradavel",
                25.25: "quente",
                32: "quente",
                None: "muito_quente",
            },
        ),
        (
            "int",
            weather.day_period,
            {
                4: "madrugada",
                5: "manha",
                11: "manha",
                12: "tarde",
                17: "tarde",
                18: "noite",
                23: "noite",
                None: "madrugada",
            },
        ),
        (
            "string",
            parsing.parse_date,
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "2025-02-29": None,
                "2025": None,
                "0000-01-01": None,
                "2025-01-01\n": None,
            },
        ),
        (
            "string",
            lambda x: parsing.parse_integer(x, "int"),
            {"3": 3, "3.0": 3, "3.5": None, "NaN": None, "3e10": None},
        ),
        (
            "string",
            lambda x: parsing.parse_integer(x, "bigint"),
            {str(2**62 + 1): 2**62 + 1, "1100015.0": 1100015},
        ),
        (
            "string",
            probable_state,
            {
                " sao paulo": "SP",
                "PARÁ": "PA",
                "Paraná": "PR",
                "rj": "RJ",
                "Parana City": None,
            },
        ),
    ],
)
def test_expression(spark, kind, expression, cases):
    assert evaluate(spark, kind, expression, cases) == list(cases.values())


def test_doubles_are_formatted_as_shortest_round_trip_strings(spark):
    cases = {
        25.0: "25.0",
        -3.25: "-3.25",
        0.001: "0.001",
        0.0001: "1.0E-4",
        1.5e7: "1.5E7",
        0.1 + 0.2: "0.30000000000000004",
        2e23: "2.0E23",
        2.0**-44: "5.684341886080802E-14",
        -2.82879384806159e17: "-2.82879384806159E17",
        nan: "NaN",
        -inf: "-Infinity",
        None: None,
    }
    assert evaluate(spark, "double", parsing.shortest_text, cases) == list(
        cases.values()
    )


def test_built_in_state_codes_match_state_table(spark, sample_dir):
    assert STATE_CODES == Dataset(spark, sample_dir).state_codes


def test_ingested_at_is_set_when_landed_at_is_null(spark):
    assert values(
        refine.bronze_daily(make_raw_daily(spark, {"landed_at": None})), "ingested_at"
    ) != [None]


def test_missing_max_temperature_is_classified_cold_and_missing_weather_code_stays_null(
    spark,
):
    history_df = refine.daily_history(
        refine.silver_daily(
            refine.bronze_daily(make_raw_daily(spark, {"temp_max_c": nan}))
        )
    )
    assert values(
        history_df, "temp_max_c", "classificacao_temperatura", "codigo_tempo_wmo"
    ) == [(0.0, "frio", None)]


def test_timestamp_in_dst_gap_is_preserved(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    hourly_df = refine.hourly_analytics(
        refine.silver_hourly(make_raw_hourly(spark, {"data_hora": "2018-11-04T00:00"}))
    )
    assert values(hourly_df, "data_hora", "hora") == [(datetime(2018, 11, 4), 0)]


def test_all_locations_tie_for_max_rainfall_on_a_dry_day(spark):
    rows = [
        {
            **dict.fromkeys(schemas.EXTREME_MEASURES, float(n)),
            "precipitacao_total_mm": 0.0,
            "codigo_ibge": n,
        }
        for n in (1, 2, 3)
    ]
    extremes_df = daily_extremes(
        refine.silver_daily(make_raw_daily(spark, *rows, {"data": None}))
    )
    assert extremes_df.count() == 8
    assert sorted(
        values(extremes_df.filter("tipo_extremo = 'chuva_maior'"), "codigo_ibge")
    ) == [1, 2, 3]


def test_deduplication_keeps_latest_record_without_merging_columns(spark):
    raw_df = make_raw_daily(
        spark,
        {"temp_max_c": 40.0, "chuva_mm": 9.0},
        {"temp_max_c": None, "chuva_mm": 8.0, "landed_at": hours_after_landing(1)},
        {"temp_max_c": -5.0, "chuva_mm": None, "landed_at": hours_after_landing(1)},
    )
    assert values(
        latest.deduplicate_daily(refine.type_daily(raw_df)), "temp_max_c", "chuva_mm"
    ) == [(-5.0, None)]


@pytest.mark.parametrize("column", ["temp_max_c", "chuva_mm", "latitude"])
def test_column_pruning_does_not_change_deduplicated_values(awkward_data, column):
    expected_df = latest.deduplicate_daily(awkward_data.typed_daily()).select(
        *schemas.DAILY_KEY, column
    )
    assert_same_rows(awkward_data.daily(column).toArrow(), expected_df.toArrow())
