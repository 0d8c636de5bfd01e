"""Parsing of weather service payloads: JSON objects whose ``daily`` or ``hourly`` member holds parallel arrays.

Bodies are parsed as VARIANT, which preserves unknown members and distinguishes numbers from numeric strings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    map_contains_key,
    map_values,
    schema_of_variant,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from garoa.functions.parsing import let

_JSON_OBJECT_TYPE = "map<string,variant>"
_END_SENTINEL = uuid.uuid4().hex


def parse_json_object(spark: SparkSession, body: Column) -> Column:
    """Parse ``body`` into a map, or null unless it is exactly one JSON object. Duplicate keys keep the last value.

    Spark accepts duplicate keys only with a setting that is read at execution time, so this leaves
    ``spark.sql.variant.allowDuplicateKeys`` enabled in the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value, so append a sentinel to verify it consumed the whole body.
    values = try_parse_json(
        concat(lit("["), body, lit(f',{{"{_END_SENTINEL}":0}}]'))
    ).try_cast(f"array<{_JSON_OBJECT_TYPE}>")
    return let(
        values,
        lambda parsed: when(
            map_contains_key(get(parsed, 1), _END_SENTINEL), get(parsed, 0)
        ),
    )


def extract_arrays(document: Column, member: Column) -> Column:
    """Extract ``member`` as a map of arrays, or null if it is not an object. Non-array values map to null."""
    return try_element_at(document, member).try_cast("map<string,array<variant>>")


def extract_units(document: Column, member: Column) -> Column:
    """Extract the map from array name to unit for ``member``."""
    return try_element_at(document, concat(member, lit("_units"))).try_cast(
        _JSON_OBJECT_TYPE
    )


def get_array(arrays: Column, name: str) -> Column:
    """Return the named payload array, or null if it is missing."""
    return try_element_at(arrays, lit(name))


def has_mismatched_lengths(arrays: Column) -> Column:
    """Check whether a payload's arrays differ in length and therefore cannot be zipped."""
    lengths = transform(map_values(arrays), array_size)
    return coalesce(array_min(lengths) != array_max(lengths), lit(False))


def number(value: Column) -> Column:
    """Cast a JSON number to double. Returns null for any other value, including numeric strings and booleans."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def text(value: Column) -> Column:
    """Extract a JSON string. Returns null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
