"""The daily and hourly grains at which weather data is collected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from garoa import schemas


@dataclass(frozen=True, eq=False)
class Grain:
    """The weather service field names and raw zone layout for one time grain."""

    name: str
    member: str
    time_column: str
    arrays: Mapping[str, str]
    location_columns: Mapping[str, str]
    location_key: Sequence[str]
    raw_schema: StructType


DAILY = Grain(
    name="diario",
    member="daily",
    time_column="data",
    arrays=schemas.DAILY_ARRAYS,
    location_columns={},
    location_key=("codigo_ibge",),
    raw_schema=schemas.RAW_DAILY,
)
HOURLY = Grain(
    name="horario",
    member="hourly",
    time_column="data_hora",
    arrays=schemas.HOURLY_ARRAYS,
    location_columns={"nome": "municipio", "nome_uf": "uf"},
    location_key=schemas.PLACE_COLUMNS,
    raw_schema=schemas.RAW_HOURLY,
)

BOTH = "ambos"
MODES = {DAILY.name: (DAILY,), HOURLY.name: (HOURLY,), BOTH: (DAILY, HOURLY)}


def get_grains(mode: str) -> tuple[Grain, ...]:
    """Return the grains for a collection mode."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    return MODES[mode]
