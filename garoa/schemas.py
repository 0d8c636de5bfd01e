"""Column names and explicit schemas for the tables shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
INSTANT = TimestampType()
LOCAL_TIME = TimestampNTZType()
BOOLEAN = BooleanType()

# Weather API array names mapped to column names, in column order.
DAILY_ARRAYS = {
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "apparent_temperature_max": "sensacao_termica_max_c",
    "apparent_temperature_min": "sensacao_termica_min_c",
    "precipitation_sum": "precipitacao_total_mm",
    "rain_sum": "chuva_mm",
    "snowfall_sum": "neve_mm",
    "windspeed_10m_max": "vento_velocidade_max_kmh",
    "windgusts_10m_max": "rajadas_vento_max_kmh",
    "winddirection_10m_dominant": "vento_direcao_dominante_graus",
    "shortwave_radiation_sum": "radiacao_solar_mj_m2",
    "weathercode": "codigo_tempo_wmo",
}
HOURLY_ARRAYS = {
    "temperature_2m": "temperatura_c",
    "relative_humidity_2m": "umidade_relativa",
    "precipitation": "precipitacao_mm",
    "wind_speed_10m": "velocidade_vento_ms",
}

WEATHER_CODE = "codigo_tempo_wmo"
DAILY_VALUES = tuple(DAILY_ARRAYS.values())
DAILY_MEASURES = tuple(name for name in DAILY_VALUES if name != WEATHER_CODE)
HOURLY_MEASURES = tuple(HOURLY_ARRAYS.values())

# Hourly rows have no location code and names are not unique, so a place needs this four-column composite key.
PLACE_COLUMNS = ("municipio", "uf", "latitude", "longitude")
DAILY_KEY = ("codigo_ibge", "data")
HOURLY_KEY = (*PLACE_COLUMNS, "data_hora")
MONTH_COLUMNS = ("ano", "mes")
LOCATION_MONTH_KEY = ("codigo_ibge", *MONTH_COLUMNS)

# Values of the origem column. The first two mark a full-day load; a replay appends rows to a day.
INCREMENTAL = "incremental"
BACKFILL = "backfill"
REPLAY = "replay"


def struct_of(*structs: StructType, **fields: DataType) -> StructType:
    """Concatenate schemas and additional named fields into one schema."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([field for struct in structs for field in struct] + extra_fields)


def _double_struct(names: tuple[str, ...]) -> StructType:
    return struct_of(**dict.fromkeys(names, DOUBLE))


_DAILY_VALUES = struct_of(_double_struct(DAILY_MEASURES), codigo_tempo_wmo=INT)
_HOURLY_VALUES = _double_struct(HOURLY_MEASURES)
PLACES = struct_of(municipio=STRING, uf=STRING, latitude=DOUBLE, longitude=DOUBLE)

STATES = struct_of(nome_uf=STRING, uf=STRING, regiao=STRING)
LOCATIONS = struct_of(
    codigo_ibge=LONG, nome=STRING, nome_uf=STRING, latitude=DOUBLE, longitude=DOUBLE
)
LIST_LINES = struct_of(line_no=LONG, line=STRING)
RUNS = struct_of(
    run_id=LONG, modo=STRING, started_at=INSTANT, finished_at=INSTANT, last_run=STRING
)
API_CALLS = struct_of(
    codigo_ibge=LONG,
    grain=STRING,
    data_referencia=DATE,
    endpoint=STRING,
    attempt=INT,
    requested_at=INSTANT,
    elapsed_ms=INT,
    status=INT,
    body=STRING,
    error=STRING,
)

LANDING_METADATA = struct_of(data_referencia=DATE, landed_at=INSTANT, origem=STRING)
RAW_DAILY = struct_of(
    struct_of(data=STRING), _DAILY_VALUES, LOCATIONS, LANDING_METADATA
)
RAW_HOURLY = struct_of(
    struct_of(data_hora=STRING), PLACES, _HOURLY_VALUES, LANDING_METADATA
)

_DAILY_ID_FIELDS = struct_of(struct_of(data=DATE, codigo_ibge=LONG), PLACES)
_HOURLY_ID_FIELDS = struct_of(struct_of(data_hora=LOCAL_TIME), PLACES)
_METADATA_FIELDS = struct_of(ano=INT, mes=INT, dia=INT, ingested_at=INSTANT)

DAILY_COLUMNS = (*_DAILY_ID_FIELDS.names, *DAILY_VALUES)
HOURLY_COLUMNS = (*_HOURLY_ID_FIELDS.names, *HOURLY_MEASURES)
METADATA_COLUMNS = tuple(_METADATA_FIELDS.names)

BRONZE_DAILY = struct_of(**dict.fromkeys(DAILY_COLUMNS, STRING), ingested_at=INSTANT)
BRONZE_HOURLY = struct_of(**dict.fromkeys(HOURLY_COLUMNS, STRING), ingested_at=INSTANT)
SILVER_DAILY = struct_of(_DAILY_ID_FIELDS, _DAILY_VALUES, _METADATA_FIELDS)
SILVER_HOURLY = struct_of(_HOURLY_ID_FIELDS, _HOURLY_VALUES, _METADATA_FIELDS)

# The published columns of the four gold tables, in order.
EXTREME_MEASURES = (
    "temp_max_c",
    "temp_min_c",
    "precipitacao_total_mm",
    "vento_velocidade_max_kmh",
    "rajadas_vento_max_kmh",
    "radiacao_solar_mj_m2",
)
TREND_MEASURES = (
    "temp_max_c",
    "temp_min_c",
    "precipitacao_total_mm",
    "chuva_mm",
    "radiacao_solar_mj_m2",
)
TREND_METRICS = (
    "temp_media",
    "media_movel_7d_temp",
    "media_movel_30d_temp",
    "tendencia_temp",
    "chuva_7d",
    "chuva_30d",
    "chuva_mes_total",
    "radiacao_7d",
    "anomalia_temp",
    "anomalia_chuva",
)
GOLD_HISTORY = struct_of(
    _DAILY_ID_FIELDS,
    _DAILY_VALUES,
    struct_of(
        amplitude_termica_c=DOUBLE,
        sensacao_termica_media_c=DOUBLE,
        teve_chuva=INT,
        classificacao_chuva=STRING,
        classificacao_temperatura=STRING,
        radiacao_solar_kwh_m2=DOUBLE,
    ),
    _METADATA_FIELDS,
)
GOLD_EXTREMES = struct_of(
    _DAILY_ID_FIELDS,
    _double_struct(EXTREME_MEASURES),
    _METADATA_FIELDS,
    tipo_extremo=STRING,
    valor=DOUBLE,
)
GOLD_TRENDS = struct_of(
    _DAILY_ID_FIELDS,
    _double_struct(TREND_MEASURES),
    _METADATA_FIELDS,
    _double_struct(TREND_METRICS),
)
GOLD_HOURLY = struct_of(
    struct_of(data_hora=LOCAL_TIME, data=DATE),
    PLACES,
    _HOURLY_VALUES,
    _METADATA_FIELDS,
    hora=INT,
    periodo_dia=STRING,
    teve_chuva=INT,
    classificacao_temperatura=STRING,
)
