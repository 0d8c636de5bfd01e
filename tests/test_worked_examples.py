"""Test analyses against hand-computed results on small inputs. Locations, weather and API responses are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from garoa import schemas
from garoa.operators import refine
from garoa.operators.trends import daily_trends
from garoa.plans.registry import discover_jobs
from tests.awkward import STATES
from tests.rows import LANDED_AT, make_raw_daily, values

ABSENT = object()
LANDING_DEFAULTS = {
    "data_referencia": date(2025, 1, 1),
    "landed_at": LANDED_AT,
    "origem": "incremental",
}
TABLES = {
    "daily": ("raw_diario", schemas.RAW_DAILY),
    "hourly": ("raw_horario", schemas.RAW_HOURLY),
    "towns": ("municipios", schemas.LOCATIONS),
    "calls": ("api_calls", schemas.API_CALLS),
    "runs": ("collector_runs", schemas.RUNS),
    "states": ("estados", schemas.STATES),
}


def day(day_number):
    return date(2025, 1, 1) + timedelta(days=day_number - 1)


def hour(offset):
    return datetime(2025, 1, 1) + timedelta(hours=offset)


def series(columns):
    """Expand column lists into (index, row) pairs, repeating non-list values and skipping rows marked ``ABSENT``."""
    list_columns = {
        name: value for name, value in columns.items() if isinstance(value, list)
    }
    indexed_rows = enumerate(zip(*list_columns.values())) if list_columns else [(0, ())]
    return [
        (index, {**LANDING_DEFAULTS, **columns, **dict(zip(list_columns, row))})
        for index, row in indexed_rows
        if ABSENT not in row
    ]


def days(code=1, first=1, **columns):
    defaults = {"codigo_ibge": code, "nome": "Vila", "nome_uf": "Pará"}
    return [
        {**defaults, "data": str(day(first + offset)), **row}
        for offset, row in series(columns)
    ]


def make_hourly_rows(first=0, **columns):
    defaults = {"municipio": "Vila", "uf": "Pará"}
    return [
        {**defaults, "data_hora": f"{hour(first + offset):%Y-%m-%dT%H:%M}", **row}
        for offset, row in series(columns)
    ]


def make_equator_locations(*longitudes):
    return [
        (code, "Vila", "Pará", 0.0, longitude)
        for code, longitude in enumerate(longitudes, 1)
    ]


def make_api_call_row(endpoint, requested_date, temperatures, attempt=1):
    body = json.dumps(
        {
            "hourly": {
                "time": list(temperatures),
                "temperature_2m": list(temperatures.values()),
            }
        }
    )
    return 1, "horario", requested_date, endpoint, attempt, LANDED_AT, 5, 200, body


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns sorted, rounded rows. Input tables other than ``states`` default to empty."""

    def run_job(job_name, columns, where="true", **tables):
        for table_key, (table_name, schema) in TABLES.items():
            rows = {"states": STATES, **tables}.get(table_key, [])
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                tmp_path / f"{table_name}.parquet",
            )
        results = (
            discover_jobs()[job_name](spark, str(tmp_path))
            .where(where)
            .select(*columns.split())
            .collect()
        )
        rounded = [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in results
        ]
        return sorted(
            rounded, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


def test_daily_history_metrics_and_rolling_radiation_mean(spark):
    apparent_temps = {"sensacao_termica_max_c": 34, "sensacao_termica_min_c": 19}
    rows = days(
        temp_max_c=31,
        temp_min_c=18.5,
        **apparent_temps,
        radiacao_solar_mj_m2=[80, 10, 10, 10, 10, 10, 10, 17],
    )
    history_df = refine.daily_history(
        refine.silver_daily(make_raw_daily(spark, *rows))
    ).sort("data")
    first_row = values(
        history_df,
        "amplitude_termica_c",
        "sensacao_termica_media_c",
        "radiacao_solar_kwh_m2",
    )[0]
    assert first_row == pytest.approx((12.5, 26.5, 22.224))
    rolling_means = values(daily_trends(history_df).sort("data"), "radiacao_7d")
    assert rolling_means[:2] + rolling_means[-2:] == [80, 45, 20, 11]
