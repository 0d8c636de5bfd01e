"""Parse the location list, upsert revisions and match observations to locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
)

from garoa.functions.parsing import cast_if_matches, parse_date
from garoa.functions.states import STATE_CODES
from garoa.operators.latest import greatest_per_key
from garoa.operators.refine import normalize_places
from garoa.operators.skew import null_safe_join, lookup_join
from garoa.schemas import LOCATIONS, PLACE_COLUMNS

HEADER = ";".join(LOCATIONS.names)
ATTRIBUTES = tuple(LOCATIONS.names[1:])

# Spark's CSV reader repairs stray quotes silently, and such lines must be reported instead.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^;]*+)'
_LINE_PATTERN = r"\A" + ";".join([_FIELD_PATTERN] * len(LOCATIONS)) + r"\z"
_CODE_PATTERN = r"\A\d{1,18}\z"
_DEGREES_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def parse_location_list(lines: DataFrame) -> DataFrame:
    """Parse numbered, semicolon-separated lines into typed columns, skipping headers and blank lines.

    Each output row keeps its ``line_no`` and ``line`` and has either the five location columns or a
    ``reject_reason``: field_count, bad_code or bad_coordinates.
    """
    text = regexp_replace("line", r"\A\ufeff|\r\z", "")
    data_lines = lines.withColumn("text", text).filter(
        (trim("text") != "") & (col("text") != HEADER)
    )
    fields_df = data_lines.withColumns(
        {
            name: _extract_field(position)
            for position, name in enumerate(LOCATIONS.names, 1)
        }
    )
    typed_df = fields_df.withColumns(
        {
            "codigo_ibge": cast_if_matches(
                trim("codigo_ibge"), _CODE_PATTERN, "bigint"
            ),
            "nome": nullif("nome", lit("")),
            "nome_uf": nullif("nome_uf", lit("")),
            "latitude": cast_if_matches(trim("latitude"), _DEGREES_PATTERN, "double"),
            "longitude": cast_if_matches(trim("longitude"), _DEGREES_PATTERN, "double"),
        }
    )
    reject_reason = (
        when(~col("text").rlike(_LINE_PATTERN), "field_count")
        .when(isnull("codigo_ibge"), "bad_code")
        .when((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180), None)
        .otherwise("bad_coordinates")
    )
    validated_cols = [
        when(isnull("reject_reason"), col(name)).alias(name) for name in LOCATIONS.names
    ]
    return typed_df.withColumn("reject_reason", reject_reason).select(
        "line_no", *validated_cols, "reject_reason", "line"
    )


def _extract_field(position: int) -> Column:
    field = regexp_extract("text", _LINE_PATTERN, position)
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def upsert_locations(locations: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Upsert the last valid line for each code into ``locations``. Rows are never deleted.

    ``merge_action`` is inserted, updated, unchanged or kept (no valid incoming line for the code).
    """
    valid_df = parsed_df.filter(isnull("reject_reason")).select(
        "line_no", *LOCATIONS.names
    )
    latest_df = greatest_per_key(valid_df, ["codigo_ibge"], ["line_no"])
    target_df = locations.select("codigo_ibge", struct(*ATTRIBUTES).alias("old"))
    source_df = latest_df.select("codigo_ibge", struct(*ATTRIBUTES).alias("new"))
    merge_action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged_cols = [coalesce("new", "old")[name].alias(name) for name in ATTRIBUTES]
    return target_df.join(source_df, "codigo_ibge", "full").select(
        "codigo_ibge", *merged_cols, merge_action.alias("merge_action")
    )


def match_places(
    places: DataFrame, locations: DataFrame, states: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Match each distinct typed place to a location, adding ``codigo_ibge`` and ``matched_by``.

    Match on all place columns first, then fall back to name and state. Ambiguous matches leave the code null.
    """
    normalized_locations = normalize_places(locations, ["codigo_ibge"], states)
    name_key = ("municipio", "uf")
    matched_df = null_safe_join(
        places.select(*PLACE_COLUMNS).distinct(),
        _build_match_candidates(normalized_locations, PLACE_COLUMNS, "place"),
        PLACE_COLUMNS,
        "left",
    )
    matched_df = lookup_join(
        matched_df,
        _build_match_candidates(
            normalized_locations.dropna(subset=name_key), name_key, "name"
        ),
        name_key,
        "left",
    )
    match = coalesce("place", "name")
    return matched_df.select(
        *PLACE_COLUMNS,
        match["code"].alias("codigo_ibge"),
        coalesce(match["method"], lit("unknown")).alias("matched_by"),
    )


def attach_codes(hourly: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the columns of :func:`match_places` to deduplicated readings."""
    return lookup_join(hourly, matches, PLACE_COLUMNS, "left", skewed=False)


def count_missing_keys_by_request(
    raw_daily: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count raw rows without a code or a parseable date, grouped by the request needed to refetch them."""
    aggregations = (
        F.sum("row_count").alias("row_count"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    has_code = col("codigo_ibge").isNotNull()
    missing_key_counts = (
        raw_daily.filter(~has_code | parse_date(col("data")).isNull())
        .groupBy("data_referencia", *LOCATIONS.names)
        .agg(count("*").alias("row_count"), F.max("landed_at").alias("last_landed_at"))
    )
    matched_df = lookup_join(
        missing_key_counts,
        _build_match_candidates(locations, ATTRIBUTES, "list"),
        ATTRIBUTES,
        "left",
    )
    match_method = when(has_code, "own_code").otherwise(
        coalesce("list.method", lit("unknown"))
    )
    code = coalesce("codigo_ibge", "list.code")
    return matched_df.groupBy(
        "data_referencia", code.alias("codigo_ibge"), match_method.alias("found_by")
    ).agg(*aggregations)


def _build_match_candidates(
    locations: DataFrame, join_keys: Sequence[str], method: str
) -> DataFrame:
    """Build a lookup with one row per join key, so a left join preserves the row count."""
    is_unique = count("*") == 1
    match_result = struct(
        when(is_unique, F.min("codigo_ibge")).alias("code"),
        when(is_unique, method).otherwise("ambiguous").alias("method"),
    )
    return locations.groupBy(*join_keys).agg(match_result.alias(method))
