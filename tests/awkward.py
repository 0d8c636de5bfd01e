"""A small edge-case dataset with frequent invalid values, duplicates and ties.

All data is synthetic, including the towns, the weather, and the deliberately corrupted text and JSON.
"""

from __future__ import annotations

import json
import random
import unicodedata
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from garoa import schemas

STATES = [
    ("São Paulo", "SP", "Sudeste"),
    ("Minas Gerais", "MG", "Sudeste"),
    ("Pará", "PA", "Norte"),
]
LOCATIONS = [
    (1, "São Brás", "São Paulo", -23.5, -46.5),
    (2, "São Brás", "São Paulo", -23.5, -46.5),
    (3, "são brás", "Pará", -3.1, -49.0),
    (4, " Straße ", "São Paulo", -23.0, -46.25),
    (5, None, "sao paulo ", -22.75, -47.0),
    (6, "Vila Nula", None, None, None),
    (7, "Vila Nan", "PA", nan, -46.0),
    (8, "Leste", "Minas Gerais", 0.0, 179.75),
    (9, "Oeste", "Minas Gerais", 0.25, -179.75),
    (2**62 + 1, "Longe", unicodedata.normalize("NFD", "Pará"), -24.0, -45.5),
]
UNLISTED_LOCATION = (-5, "Leste", "Minas Gerais", 95.0, 10.0)
UNCOLLECTED_LOCATION = (11, "Nunca", "Pará", -23.25, -46.75)

# Values at and around every classification threshold, so that ties and boundary cases are common.
TEMPERATURES_C = [
    -61.0,
    -1.5,
    0.0,
    14.75,
    15.0,
    17.75,
    18.0,
    25.0,
    25.25,
    30.0,
    30.25,
    32.0,
    35.0,
    35.25,
    36.5,
    38.0,
]
AMOUNTS = [-0.25, 0.0, 0.0, 0.0, 0.0, 0.1, 0.2, 5.0, 5.25, 20.0, 20.25, 64.0]
DIRECTIONS = [-1.0, 0.0, 11.0, 11.25, 180.0, 348.5, 348.75, 360.0, 999.0]
MISSING_VALUES = [None, nan, inf, -inf]
LANDING_TIMES = [
    datetime(2025, 10, 31, 3, tzinfo=timezone.utc) + timedelta(days=days)
    for days in (0, 1, 2, 3, 4, 9)
]

LIST_LINES = [
    "\ufeffcodigo_ibge;nome;nome_uf;latitude;longitude\r",
    "1;São Brás;São Paulo;-23.50;-46.5",
    '2;"Nome; com ""aspas""";;-23.5 ; -46.5\r',
    "",
    "   ",
    "\t",
    " 20 ;Primeiro;Pará;90;-180",
    '"20";Último "citado";"";"1.5";2',
    "\ufeff21;Com marca; Pará ;0;0",
    "6;Vila Nula;;1;1",
    '22;"Aberto;Pará;1;1',
    '23;"Fecha"cedo;Pará;1;1',
    "24;Pouco;Pará;1",
    "25;Muito;Pará;1;1;",
    "26.0;Código;Pará;1;1",
    "1234567890123456789;Código;Pará;x;1",
    ";;;;",
    "27;Vírgula;Pará;1,5;1",
    "28;Longe;Pará;90.01;1",
    "29;Expoente;Pará;1e1;NaN",
    '30;"' + 'Longo "" ' * 300 + '";Pará;1;1',
    "codigo_ibge;nome;nome_uf;latitude;longitude",
]


def write_dataset(output_dir: Path, seed: int = 1) -> None:
    """Write all eight tables to ``output_dir``."""
    rng = random.Random(seed)
    run_markers = [
        ("ambos", "2025-10-20"),
        ("ambos", "2025-10-2"),
        ("horario", "2025-10-25"),
        ("ambos", "2025-11-01"),
        ("diario", " 2025-11-09\r\n"),
        ("ambos", None),
    ]
    runs = [
        (run_id, mode, LANDING_TIMES[0], None, marker)
        for run_id, (mode, marker) in enumerate(run_markers)
    ]
    daily_rows = _generate_daily_rows(rng)
    tables = {
        "estados": (schemas.STATES, STATES),
        "municipios": (schemas.LOCATIONS, [*LOCATIONS, UNCOLLECTED_LOCATION]),
        "municipios_csv": (schemas.LIST_LINES, list(enumerate(LIST_LINES, 1))),
        "collector_runs": (schemas.RUNS, runs),
        "api_calls": (schemas.API_CALLS, _generate_api_calls(rng)),
        "raw_diario": (schemas.RAW_DAILY, daily_rows),
        "raw_horario": (schemas.RAW_HOURLY, _generate_hourly_rows(rng)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(_table(schema, rows), output_dir / f"{name}.parquet")
    pq.write_table(
        _apply_schema_drift(_table(schemas.RAW_DAILY, daily_rows[:60]), rng),
        output_dir / "raw_diario_drift.parquet",
    )


def write_empty_dataset(output_dir: Path) -> None:
    """Write all eight tables with their schemas but no rows."""
    write_dataset(output_dir)
    for path in output_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), path)


def _table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def _random_measure(rng: random.Random, values: list[float]) -> float | None:
    return rng.choice(MISSING_VALUES if rng.random() < 0.06 else values)


def _random_landing_metadata(rng: random.Random) -> tuple:
    partition_date = date(2025, 10, 29) + timedelta(days=rng.choice([0, 1, 2, 4]))
    origin = (
        "replay"
        if partition_date.day == 29
        else rng.choice(["incremental", "backfill", "replay"])
    )
    return (
        partition_date,
        rng.choice(
            LANDING_TIMES
            if origin == "replay"
            else LANDING_TIMES[: 2 + partition_date.day % 4]
        ),
        origin,
    )


def _generate_daily_rows(rng: random.Random) -> list[tuple]:
    date_ranges = {date(2024, 2, 27): 4, date(2024, 10, 25): 12, date(2025, 10, 1): 41}
    days = [
        start + timedelta(days=offset)
        for start, length in date_ranges.items()
        for offset in range(length)
    ]
    value_pools = [TEMPERATURES_C] * 4 + [AMOUNTS] * 5 + [DIRECTIONS, AMOUNTS]
    rows = []
    for location in [*LOCATIONS, UNLISTED_LOCATION]:
        for day in days[rng.randrange(3) : len(days) - rng.randrange(3)]:
            values = [
                *(_random_measure(rng, pool) for pool in value_pools),
                rng.choice([None, 0, 3, 3, 61]),
            ]
            if day.year == 2025 and 20 <= day.day <= 23:
                values[0] = 300.0 if day.day == 21 else 40.0 + day.day
            for _ in range(
                rng.choice([0, 1, 1, 1, 1, 1, 2, 3]) * (6 if location[0] == 1 else 1)
            ):
                if rng.random() < 0.5:
                    measure_index = rng.randrange(len(value_pools))
                    values[measure_index] = _random_measure(
                        rng, value_pools[measure_index]
                    )
                date_str = rng.choice(
                    [f"{day}"] * 40
                    + [
                        f" {day} ",
                        f"{day}\n",
                        f"{day}T00:00",
                        "2025-02-30",
                        "2025-1-5",
                        "",
                        None,
                    ]
                )
                location_code = None if rng.random() < 0.04 else location[0]
                location_fields = (
                    rng.choice(LOCATIONS)[1:] if rng.random() < 0.05 else location[1:]
                )
                rows.append(
                    (
                        date_str,
                        *([None] * 12 if rng.random() < 0.04 else values),
                        location_code,
                        *location_fields,
                        *_random_landing_metadata(rng),
                    )
                )
    rows += rng.choices(rows, k=40) + [rows[20]] * 70
    rng.shuffle(rows)
    return rows


def _generate_hourly_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for location_index, (_, name, *location_fields) in enumerate(
        [*LOCATIONS, UNLISTED_LOCATION]
    ):
        is_clean = location_index % 3 == 2
        for offset in range(24 * 5):
            timestamp = datetime(2025, 10, 29) + timedelta(hours=offset)
            if not is_clean and (
                rng.random() < 0.15 or 0 <= offset - 45 < location_index * 4
            ):
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                value_pools = [
                    [21.5] if 18 <= offset < 30 else TEMPERATURES_C,
                    AMOUNTS,
                    AMOUNTS[:-2],
                    AMOUNTS,
                ]
                values = [
                    rng.choice(pool) if is_clean else _random_measure(rng, pool)
                    for pool in value_pools
                ]
                formats = ["%Y-%m-%dT%H:%M"] * 40 + [" %Y-%m-%d %H:%M:%S "]
                formats += (
                    []
                    if is_clean
                    else [
                        "%Y-%m-%dT%H:30",
                        "%Y-%m-%dT%H:00:01",
                        "%Y-%m-%dT24:00",
                        "%Y-%m-%dT%H:%MZ",
                        "",
                    ]
                )
                name_variant = name.lower() if name and rng.random() < 0.1 else name
                rows.append(
                    (
                        timestamp.strftime(rng.choice(formats)) or None,
                        name_variant,
                        *location_fields,
                        *values,
                        *_random_landing_metadata(rng),
                    )
                )
    rows += rng.choices(rows, k=100) + [rows[5]] * 200
    rng.shuffle(rows)
    return rows


def _generate_api_calls(rng: random.Random) -> list[tuple]:
    rows = []
    for location_code, *_ in [*LOCATIONS, UNLISTED_LOCATION]:
        for day in (date(2025, 11, day_of_month) for day_of_month in range(8, 15)):
            for grain, endpoint in (
                ("diario", "archive"),
                ("horario", "archive"),
                ("horario", "forecast"),
            ):
                for attempt in range(1, 7):
                    if rng.random() < 0.85:
                        called_at = LANDING_TIMES[-1] + timedelta(
                            minutes=5 * rng.randrange(-40, 10)
                        )
                        status = rng.choice([200] * 4 + [None, 400, 429, 503])
                        body = _generate_response_body(rng, grain, endpoint, day)
                        error = "no answer" if status is None else None
                        rows.append(
                            (
                                location_code,
                                grain,
                                day,
                                endpoint,
                                attempt,
                                called_at,
                                rng.choice([None, 20, 900]),
                                status,
                                body,
                                error,
                            )
                        )
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def _generate_response_body(
    rng: random.Random, grain: str, endpoint: str, day: date
) -> str | None:
    payload_key, field_names = (
        ("daily", schemas.DAILY_ARRAYS)
        if grain == "diario"
        else ("hourly", schemas.HOURLY_ARRAYS)
    )
    offsets = rng.choice(
        [[0], [0], [0, 1], []] if endpoint == "archive" else [[-1, 0, 1], [1, 2]]
    )
    hours = (
        [""]
        if grain == "diario"
        else ["T00:00", "T12:00", rng.choice(["T23:00", " 23:00", "T25:00"])]
    )
    times = [
        f"{day + timedelta(days=offset)}{hour}" for offset in offsets for hour in hours
    ]
    values = [3, 3.0, 2.5, -0.1, 1e3, 12.25, 1e20, None, "7", True, [1], {"a": 1}]
    arrays = {
        "time": times,
        **{
            name: rng.choices(values, k=len(times))
            for name in field_names
            if rng.random() < 0.9
        },
    }
    overrides = rng.choice(
        [{}] * 4
        + [
            {"novo": [1] * len(times)},
            {"novo": [None] * 40},
            {"note": "no array"},
            {"time": None},
        ]
    )
    payload = rng.choice([{**arrays, **overrides}] * 10 + [{}, None, [], "{}"])
    units = rng.choice(
        [{name: rng.choice(["°C", "mm", 5, None]) for name in arrays}, {}, None]
    )
    body = json.dumps(
        {payload_key: payload, f"{payload_key}_units": units},
        indent=rng.choice([None, 1]),
        sort_keys=rng.random() < 0.5,
    )
    return rng.choice(
        [body] * 20
        + [body[:-9], body + " extra", f"[{body}]", "{}", "null", "<html>", "", None]
    )


def _apply_schema_drift(table: pa.Table, rng: random.Random) -> pa.Table:
    string_values = [
        " 25.5 ",
        "-3",
        "+1.5e1",
        ".5",
        "7.",
        "1,5",
        "nan",
        "None",
        "Infinity",
        "1d",
        "0x10",
        "",
        None,
    ]
    drifted_columns = {
        "temp_max_c": pa.array(rng.choices(string_values, k=len(table))),
        "radiacao_solar_mj_m2": pa.array(rng.choices(string_values, k=len(table))),
        "vento_direcao_dominante_graus": pa.array(
            rng.choices([0, 270, None], k=len(table))
        ),
        "codigo_tempo_wmo": pa.array(
            rng.choices([3.0, 3.5, 2.0**31, -(2.0**31), nan, inf, None], k=len(table))
        ),
        "uv_index_max": pa.array(rng.choices([1.5, nan, None], k=len(table))),
        "sunshine_duration": pa.array(rng.choices([3600.0, None], k=len(table))),
    }
    retained_columns = {
        name: table[name] for name in reversed(table.column_names) if name != "neve_mm"
    }
    return pa.table({**retained_columns, **drifted_columns})
