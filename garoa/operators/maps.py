"""Spatial analyses of deduplicated daily observations: grid aggregation, heat regions and rain system tracking."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from garoa.functions import weather
from garoa.functions.geo import has_valid_coordinates
from garoa.operators.components import connected_components
from garoa.operators.skew import lookup_join
from garoa.workspace import materialize

_NEIGHBOUR_OFFSETS = (-1, 0, 1)

# Cell-day IDs encode date, then latitude, then longitude. Padding prevents wraparound at the grid boundaries.
_GRID_SIZE = 1000


def gridded_map(daily: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Compute mean temperature and precipitation per date and grid cell, plus temperature smoothed over 3x3 cells."""
    lat_index, lon_index = (
        floor(col(name) / cell_degrees) for name in ("latitude", "longitude")
    )
    aggregations = {
        "location_count": count("*"),
        "temp_mean_c": avg(weather.mean_temperature()),
        "precipitation_mean_mm": avg("precipitacao_total_mm"),
    }
    cells = (
        daily.filter(has_valid_coordinates())
        .groupBy("data", lat_index.alias("north"), lon_index.alias("east"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    offsets = [
        struct(lit(dy).alias("up"), lit(dx).alias("right"))
        for dy, dx in product(_NEIGHBOUR_OFFSETS, _NEIGHBOUR_OFFSETS)
    ]
    is_centre_cell = (col("up") == 0) & (col("right") == 0)
    return (
        cells.select("*", inline(array(*offsets)))
        .groupBy(
            "data",
            ((col("north") + col("up")) * cell_degrees).alias("cell_lat"),
            ((col("east") + col("right")) * cell_degrees).alias("cell_lon"),
        )
        .agg(
            *[
                F.max(when(is_centre_cell, col(name))).alias(name)
                for name in aggregations
            ],
            avg("temp_mean_c").alias("temp_smooth_c"),
        )
        .filter(isnotnull("location_count"))
    )


def heat_regions(
    daily: DataFrame,
    neighbours: DataFrame,
    threshold_c: float = weather.DAILY_BANDS.hot_through,
) -> DataFrame:
    """Group each date's locations above ``threshold_c`` into connected components of the ``neighbours`` graph."""
    hot_nodes = materialize(
        daily.filter(col("temp_max_c") > threshold_c).select(
            unix_date("data").cast("long").alias("graph"),
            col("codigo_ibge").alias("node"),
            "data",
            "temp_max_c",
        )
    )
    neighbour_edges = neighbours.select(
        col("codigo_ibge").alias("a"), col("neighbour_code").alias("b")
    )
    candidate_edges = hot_nodes.select("graph", col("node").alias("a")).join(
        neighbour_edges, "a"
    )
    edges = lookup_join(
        candidate_edges,
        hot_nodes.select("graph", col("node").alias("b")),
        ["graph", "b"],
        "left_semi",
    )
    labelled_nodes = materialize(_with_component(hot_nodes, materialize(edges)))
    regions = labelled_nodes.groupBy("graph", "component").agg(
        F.min("node").alias("region_id"),
        count("*").alias("region_size"),
        F.max("temp_max_c").alias("region_peak_c"),
    )
    return lookup_join(labelled_nodes, regions, ["graph", "component"]).select(
        "data",
        col("node").alias("codigo_ibge"),
        "region_id",
        "region_size",
        "region_peak_c",
    )


def rain_systems(
    daily: DataFrame, threshold_mm: float = weather.HEAVY_RAIN_MM
) -> DataFrame:
    """Group one-degree cells with heavy precipitation into systems by adjacency in space and across consecutive days."""
    cell_day_id = _encode_cell_day(
        unix_date("data").cast("long"),
        *(floor(name) + _GRID_SIZE // 2 for name in ("latitude", "longitude")),
    )
    heavy_rain_df = materialize(
        daily.filter(
            (col("precipitacao_total_mm") > threshold_mm) & has_valid_coordinates()
        ).select(
            cell_day_id.alias("node"), "data", "codigo_ibge", "precipitacao_total_mm"
        )
    )
    cells = materialize(
        heavy_rain_df.select(lit(0).cast("long").alias("graph"), "node").distinct()
    )
    forward_offsets = [
        offset
        for offset in (
            _encode_cell_day(*delta) for delta in product(_NEIGHBOUR_OFFSETS, repeat=3)
        )
        if offset > 0
    ]
    candidate_edges = cells.select(
        "graph",
        col("node").alias("a"),
        explode(array(*[col("node") + offset for offset in forward_offsets])).alias(
            "b"
        ),
    )
    edges = candidate_edges.join(cells.select(col("node").alias("b")), "b", "left_semi")
    labels = _with_component(cells, materialize(edges)).drop("graph")
    systems = (
        lookup_join(heavy_rain_df, labels, ["node"])
        .groupBy("component")
        .agg(
            F.min("data").alias("first_day"),
            pmod(F.min("node"), _GRID_SIZE**2).cast("int").alias("first_cell"),
            F.max("data").alias("last_day"),
            count_distinct("node").alias("cell_days"),
            count_distinct("codigo_ibge").alias("location_count"),
            F.max("precipitacao_total_mm").alias("peak_mm"),
        )
    )
    return systems.select(
        "first_day",
        ((col("first_cell") / _GRID_SIZE).cast("int") - _GRID_SIZE // 2).alias(
            "first_cell_lat"
        ),
        (col("first_cell") % _GRID_SIZE - _GRID_SIZE // 2).alias("first_cell_lon"),
        "last_day",
        "cell_days",
        "location_count",
        "peak_mm",
    )


def _encode_cell_day(
    day: Column | int, lat_index: Column | int, lon_index: Column | int
) -> Column | int:
    return (day * _GRID_SIZE + lat_index) * _GRID_SIZE + lon_index


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column. Each isolated node forms its own component."""
    labelled_nodes = nodes.join(connected_components(edges), ["graph", "node"], "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))
