"""Derived weather metrics, classification thresholds and definitions of extremes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pi, unix_date, when

# The published conversion factor; deliberately not 1 / 3.6.
KWH_PER_MJ = 0.2778
PLAUSIBLE_CELSIUS = (-60, 60)

# Inclusive upper bounds of the rain classes "baixa" and "moderada", in mm per day.
LIGHT_RAIN_MM, HEAVY_RAIN_MM = 5, 20

# Labels from cold to very hot.
TEMPERATURE_CLASSES = ("frio", "agradavel", "quente", "muito_quente")

# Periods of the day with their first and last hour; the remaining hours are "madrugada".
DAY_PERIODS = {"manha": (5, 11), "tarde": (12, 17), "noite": (18, 23)}


class TemperatureBands(NamedTuple):
    """Thresholds between the four temperature classes, in °C."""

    mild_from: float
    mild_through: float
    hot_through: float


DAILY_BANDS = TemperatureBands(18, 30, 35)
HOURLY_BANDS = TemperatureBands(15, 25, 32)


class Extreme(NamedTuple):
    """A type of weather extreme: the maximum or minimum of a measure."""

    label: str
    measure: str
    greatest: bool = True

    def best(self) -> Column:
        """Return the max or min aggregate expression for the measure."""
        return F.max(self.measure) if self.greatest else F.min(self.measure)

    def beats(self, other: Column) -> Column:
        """Check whether the row's value is strictly more extreme than ``other``."""
        return col(self.measure) > other if self.greatest else col(self.measure) < other


# The published values of tipo_extremo and the measures they rank.
EXTREMES = (
    Extreme("temp_max_maior", "temp_max_c"),
    Extreme("temp_min_menor", "temp_min_c", greatest=False),
    Extreme("chuva_maior", "precipitacao_total_mm"),
    Extreme("vento_maior", "vento_velocidade_max_kmh"),
    Extreme("rajada_maior", "rajadas_vento_max_kmh"),
    Extreme("radiacao_maior", "radiacao_solar_mj_m2"),
)


def mean_temperature() -> Column:
    """Return the midpoint of the daily maximum and minimum temperatures."""
    return (col("temp_max_c") + col("temp_min_c")) / 2


def temperature_range() -> Column:
    """Return the difference between the daily maximum and minimum temperatures."""
    return col("temp_max_c") - col("temp_min_c")


def plausible_temperatures() -> Column:
    """Check that the daily maximum and minimum temperatures are both plausible for inhabited regions."""
    return col("temp_max_c").between(*PLAUSIBLE_CELSIUS) & col("temp_min_c").between(
        *PLAUSIBLE_CELSIUS
    )


def solar_yield() -> Column:
    """Convert daily solar radiation to kWh/m²."""
    return col("radiacao_solar_mj_m2") * KWH_PER_MJ


def rain_flag(millimetres: Column) -> Column:
    """Return 1 if precipitation is greater than zero, otherwise 0."""
    return when(millimetres > 0, 1).otherwise(0)


def rain_class(millimetres: Column) -> Column:
    """Classify daily precipitation. Nulls fall through to the highest class."""
    return (
        when(millimetres <= LIGHT_RAIN_MM, "baixa")
        .when(millimetres <= HEAVY_RAIN_MM, "moderada")
        .otherwise("alta")
    )


def temperature_class(celsius: Column, bands: TemperatureBands) -> Column:
    """Classify a temperature using ``bands``. Nulls fall through to the hottest class."""
    cold, mild, hot, very_hot = TEMPERATURE_CLASSES
    return (
        when(celsius < bands.mild_from, cold)
        .when(celsius <= bands.mild_through, mild)
        .when(celsius <= bands.hot_through, hot)
        .otherwise(very_hot)
    )


def class_counts(celsius: Column, bands: TemperatureBands) -> dict[str, Column]:
    """Return aggregate expressions that count non-null temperatures per class, coldest first."""
    label = when(celsius.isNotNull(), temperature_class(celsius, bands))
    return {name: count_if(label == name) for name in TEMPERATURE_CLASSES}


def day_period(hour: Column) -> Column:
    """Map ``hour`` to its period of the day."""
    cases = [
        when(hour.between(first, last), name)
        for name, (first, last) in DAY_PERIODS.items()
    ]
    return coalesce(*cases, lit("madrugada"))


def season_angle(day: Column) -> Column:
    """Return a date's phase in the annual cycle, in radians."""
    return unix_date(day) * 2 * pi() / 365.25
