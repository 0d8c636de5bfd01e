"""Test nearest neighbours and connected components against brute-force implementations."""

import random
from collections import defaultdict
from math import asin, cos, nan, radians, sin, sqrt

import pytest
from pyspark.sql.functions import spark_partition_id

from garoa.operators import components
from garoa.operators.components import connected_components
from garoa.operators.nearest import nearest_locations
from tests.rows import make_df, values


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(radians, a), map(radians, b)
    return (
        2
        * 6371
        * asin(
            min(
                1,
                sqrt(
                    sin((lat_b - lat_a) / 2) ** 2
                    + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
                ),
            )
        )
    )


def generate_random_points(count, centre, spread):
    rng = random.Random(count)
    return [
        (
            centre[0] + rng.uniform(-spread, spread),
            centre[1] + 2 * rng.uniform(-spread, spread),
        )
        for _ in range(count)
    ]


LAYOUTS = {
    "fewer than six": [(0, 0), (0, 180), (-45, 10)],
    "one spot": [(1.5, 2.5)] * 40,
    "regular grid with ties": [
        (lat, lon) for lat in range(-4, 5) for lon in range(-4, 5)
    ],
    "poles and date line": [(90, lon) for lon in range(-180, 181, 30)]
    + [(lat, lon) for lat in range(5) for lon in (-180, -179.9, 179.9, 180)],
    "clusters of every size": generate_random_points(150, (-23, -46), 1e-4)
    + generate_random_points(151, (-23, -46), 1)
    + generate_random_points(30, (0, 0), 90)
    + [(-23, -46)] * 160,
    "closer than a millimetre": generate_random_points(40, (10, 10), 1e-8),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_locations_match_brute_force(spark, as_on_a_cluster, layout):
    points = dict(
        enumerate(random.Random(0).sample(LAYOUTS[layout], len(LAYOUTS[layout])))
    )
    rows = [(code, *point) for code, point in points.items()] + [
        (-1, None, 0),
        (-2, nan, 0),
        (-3, 91, 0),
    ]
    neighbours_df = nearest_locations(
        make_df(spark, "codigo_ibge bigint, latitude double, longitude double", rows)
    )
    expected = []
    for code, point in points.items():
        candidates = sorted(
            (round(haversine_km(point, points[other]), 6), other)
            for other in points
            if other != code
        )
        expected += [
            (code, rank, other) for rank, (_, other) in enumerate(candidates[:5], 1)
        ]
    assert (
        sorted(values(neighbours_df, "codigo_ibge", "neighbour_no", "neighbour_code"))
        == expected
    )


def test_small_edge_set_is_distributed_across_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    def record_partition_sizes(edges_df, level, max_edges):
        partition_sizes.append(
            values(edges_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_local_pieces(edges_df, level, max_edges)

    partition_sizes = []
    original_local_pieces = components._local_pieces
    monkeypatch.setattr(components, "_local_pieces", record_partition_sizes)
    path = random.Random(1).sample(range(200), 200)
    edges = [(graph, a, b) for graph in range(5) for a, b in zip(path, path[1:])]
    labels_df = connected_components(
        make_df(spark, "graph bigint, a bigint, b bigint", edges)
    )
    assert values(labels_df.groupBy("graph", "component").count(), "count") == [200] * 5
    assert sum(partition_sizes[0]) == len(edges) and len(partition_sizes[-1]) > 1
    assert max(map(max, partition_sizes)) < len(edges) / 3


def test_components_match_brute_force_when_graphs_span_partitions(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(-300, 300), 600)
    edges = [(0, node, node + 1) for node in range(600)]
    edges += [(1, a, b) for a, b in zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(2, node, 2**62) for node in range(300)]
    edges += [(3, rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [
        (4, 7, 7)
    ]

    expected_by_node = {}
    for graph, a, b in edges:
        merged = frozenset().union(
            *(expected_by_node.get((graph, node), {(graph, node)}) for node in (a, b))
        )
        expected_by_node.update(dict.fromkeys(merged, merged))

    actual_components = defaultdict(set)
    labels = connected_components(
        make_df(spark, "graph bigint, a bigint, b bigint", edges), max_edges=100
    ).collect()
    for graph, node, component in labels:
        actual_components[graph, component].add((graph, node))
    assert len(labels) == len(expected_by_node)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_by_node.values()
    )
