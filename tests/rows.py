"""Helpers for building small test DataFrames. Municipalities and weather data are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garoa import schemas

LANDED_AT = datetime(2025, 11, 1, 9, tzinfo=timezone.utc)
_LANDING_DEFAULTS = {
    "data_referencia": date(2025, 10, 31),
    "landed_at": LANDED_AT,
    "origem": "incremental",
}


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_daily(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "data": "2025-10-31",
        "codigo_ibge": 1,
        "nome": "Vila",
        "nome_uf": "Pará",
        **_LANDING_DEFAULTS,
    }
    return make_df(spark, schemas.RAW_DAILY, [{**defaults, **row} for row in rows])


def make_raw_hourly(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "data_hora": "2025-10-31T00:00",
        "municipio": "Vila",
        "uf": "Pará",
        **_LANDING_DEFAULTS,
    }
    return make_df(spark, schemas.RAW_HOURLY, [{**defaults, **row} for row in rows])


def hours_after_landing(hours: float) -> datetime:
    return LANDED_AT + timedelta(hours=hours)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for a single column and as tuples otherwise."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
