"""Exact k-nearest-neighbour search on the sphere, without a cross join.

1. Group locations by coordinates, so each distinct point is searched only once.
2. Bound each point's search radius using the points adjacent to it on a Z-order curve.
3. Probe only the grid cells that overlap that radius, at a grid level whose cell size matches the radius.

Dense regions therefore use fine cells and remote points use coarse ones, and no neighbour is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from garoa.functions import geo
from garoa.operators.skew import (
    MAX_GROUP_ROWS,
    lookup_join,
    split_into_overlapping_blocks,
    with_global_position,
)
from garoa.workspace import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_CELL_KEY = ("level", *_AXES)
_GLOBAL_SEARCH_RADIUS = 4.0
_DECIMALS = 6
_TIE_MARGIN_KM = 2 * 10.0**-_DECIMALS


def nearest_locations(locations: DataFrame, k: int = 5) -> DataFrame:
    """Return each location's ``k`` nearest neighbours by great-circle distance.

    Distances are compared to the millimetre, and ties are broken by IBGE code.
    """
    valid_locations = locations.filter(geo.has_valid_coordinates()).select(
        "codigo_ibge", *_COORDINATE_COLUMNS
    )
    # Fetch one extra candidate, because each location matches itself.
    num_candidates = k + 1
    points = materialize(
        _with_search_radius(
            _group_by_coordinates(valid_locations, num_candidates), num_candidates
        )
    )
    candidates = _find_nearest_candidates(points, num_candidates)
    neighbours = F.filter(
        "shortlist", lambda candidate: candidate["neighbour_code"] != col("codigo_ibge")
    )
    return (
        lookup_join(valid_locations, candidates, _COORDINATE_COLUMNS)
        .select(
            "codigo_ibge", posexplode(F.slice(neighbours, 1, k)).alias("index", "other")
        )
        .select(
            "codigo_ibge",
            (col("index") + 1).alias("neighbour_no"),
            "other.neighbour_code",
            "other.distance_km",
        )
    )


def _group_by_coordinates(locations: DataFrame, num_candidates: int) -> DataFrame:
    """Collect the lowest ``num_candidates`` codes per distinct point; higher codes always lose the tie-break."""
    rank = row_number().over(
        Window.partitionBy(*_COORDINATE_COLUMNS).orderBy("codigo_ibge")
    )
    lowest_codes = locations.withColumn("rank", rank).filter(
        col("rank") <= num_candidates
    )
    return lowest_codes.groupBy(*_COORDINATE_COLUMNS).agg(
        collect_list("codigo_ibge").alias("codes")
    )


def _with_search_radius(points: DataFrame, num_candidates: int) -> DataFrame:
    """Add a ``radius`` (in Earth radii) covering at least ``num_candidates`` points, and its grid ``level``."""
    z_indexed = points.withColumn("curve", geo.z_order(*map(col, _COORDINATE_COLUMNS)))
    overlap = 2 * num_candidates
    blocks = split_into_overlapping_blocks(
        with_global_position(z_indexed, ("curve", *_COORDINATE_COLUMNS)),
        MAX_GROUP_ROWS,
        overlap,
        overlap,
    )
    nearby_window = (
        Window.partitionBy("block").orderBy("position").rowsBetween(-overlap, overlap)
    )
    distances = transform(
        "nearby", lambda point: _distance_to(point["latitude"], point["longitude"])
    )
    bound_km = get(sort_array(distances), num_candidates - 1) + _TIE_MARGIN_KM
    return (
        blocks.withColumn(
            "nearby", collect_list(struct(*_COORDINATE_COLUMNS)).over(nearby_window)
        )
        .filter("block = home")
        .select(
            *_COORDINATE_COLUMNS,
            "codes",
            coalesce(bound_km / geo.EARTH_RADIUS_KM, lit(_GLOBAL_SEARCH_RADIUS)).alias(
                "radius"
            ),
        )
        .withColumn("level", ceil(log2("radius")))
    )


def _find_nearest_candidates(points: DataFrame, num_candidates: int) -> DataFrame:
    """Return each point's ``num_candidates`` nearest location codes, including its own, sorted by distance."""
    position = dict(zip(_AXES, geo.unit_vector(*map(col, _COORDINATE_COLUMNS))))
    cell_size = F.pow(2.0, "level")

    probes = points
    for axis, value in position.items():
        first_cell, last_cell = (
            floor((value + sign * col("radius")) / cell_size) for sign in (-1, 1)
        )
        probes = probes.withColumn(axis, explode(sequence(first_cell, last_cell)))

    # Radii range from two millimetres to the whole globe, so at most 35 levels are collected.
    levels = [row.level for row in points.select("level").distinct().collect()]
    grid_index = points.withColumn(
        "level", explode(lit(levels).cast("array<bigint>"))
    ).select(
        "level",
        *[floor(value / cell_size).alias(axis) for axis, value in position.items()],
        struct(*_COORDINATE_COLUMNS, "codes").alias("other"),
    )
    candidates = (
        lookup_join(
            grid_index,
            probes.select(*_CELL_KEY, *_COORDINATE_COLUMNS, "radius"),
            _CELL_KEY,
        )
        .withColumn(
            "distance_km", _distance_to(col("other.latitude"), col("other.longitude"))
        )
        .filter(col("distance_km") <= col("radius") * geo.EARTH_RADIUS_KM)
        .select(
            *_COORDINATE_COLUMNS,
            "distance_km",
            explode("other.codes").alias("neighbour_code"),
        )
    )
    rank_window = Window.partitionBy(*_COORDINATE_COLUMNS).orderBy(
        F.round("distance_km", _DECIMALS), "neighbour_code"
    )
    return (
        candidates.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= num_candidates)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            sort_array(
                collect_list(struct("rank", "neighbour_code", "distance_km"))
            ).alias("shortlist")
        )
    )


def _distance_to(latitude: Column, longitude: Column) -> Column:
    return geo.distance_km(col("latitude"), col("longitude"), latitude, longitude)
