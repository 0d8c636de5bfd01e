"""Strict parsing and formatting expressions. Malformed input returns null instead of raising."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    format_string,
    lit,
    nanvl,
    regexp_replace,
    rint,
    transform,
    trim,
    when,
)

_DATE_REGEX = r"(?!0000)\d\d\d\d-\d\d-\d\d"
DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
TIMESTAMP_PATTERN = rf"\A{_DATE_REGEX}[T ]\d\d:\d\d(?::\d\d)?\z"
ISO_MINUTE_PATTERN = rf"\A{_DATE_REGEX}T\d\d:\d\d\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Catalyst inlines a projected expression into every filter that references it, but it cannot push a
    filter through the generator that produces the column.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Lambdas get no common-subexpression elimination."""
    return transform(array(value), func)[0]


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x - x is 0 for a finite x and NaN otherwise. Unlike a conditional, this lets Spark parse x only once.
    return nanvl(number - (number - number), lit(None))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` only if it matches ``pattern``; Spark's own casts are more lenient."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, ignoring surrounding spaces."""
    return cast_if_matches(trim(text), DATE_PATTERN, "date")


def parse_local_time(text: Column) -> Column:
    """Parse YYYY-MM-DD followed by ``T`` or a space and HH:MM[:SS], without time zone conversion."""
    return cast_if_matches(trim(text), TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_decimal(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent, ignoring surrounding spaces."""
    return cast_if_matches(trim(text), DECIMAL_PATTERN, "double")


def to_exact_integer(number: Column, data_type: str = "int") -> Column:
    """Cast ``number`` to the integer type ``data_type`` if lossless: 3.0 becomes 3 and 3.5 becomes null."""
    return when(number == rint(number), finite_or_null(number).try_cast(data_type))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer, allowing a zero fractional part. Plain digits are cast directly to preserve precision."""
    return coalesce(
        text.try_cast(data_type), to_exact_integer(text.try_cast("double"), data_type)
    )


def shortest_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips: ``25.0``, ``1.0E-4``, ``NaN``."""
    has_exponent = (number != 0) & ((F.abs(number) < 1e-3) | (F.abs(number) >= 1e7))
    return when(has_exponent, let(number, _trim_excess_digits)).otherwise(
        number.cast("string")
    )


def _trim_excess_digits(number: Column) -> Column:
    """Remove the excess digits Java prints for some doubles before version 19, e.g. 2.0E23 as 1.9999999999999998E23."""
    candidates = [format_string(f"%.{decimals}e", number) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *[when(text.try_cast("double") == number, text) for text in candidates]
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
    return coalesce(normalized, number.cast("string"))
