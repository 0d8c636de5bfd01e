"""Connected components of a graph of any size and diameter, by repeated contraction."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from garoa.workspace import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label the nodes of ``edges(graph, a, b)``, all bigint, as ``(graph, node, component)``.

    Each value of ``graph`` is a separate graph; ``component`` is an arbitrary node of the component.
    Every task merges up to ``max_edges`` edges at a time into local components. Local components that share a node
    are linked in a smaller graph, which is solved the same way. Each is represented by its lowest-hash
    node, with a new hash at each level, so the graph shrinks geometrically regardless of node numbering
    (randomised contraction: Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The first contraction always runs on range-partitioned edges. Once at most ``max_edges`` contracted edges
    remain, each remaining graph is solved in a single task.
    """
    labels_by_level = []
    while True:
        edges = materialize(edges.select("graph", "a", "b"))
        if labels_by_level and edges.count() <= max_edges:
            labels = materialize(
                _local_pieces(
                    edges.repartition("graph"), len(labels_by_level), max_edges
                )
            )
            labels = labels.withColumnRenamed("piece", "component")
            break
        partitioned_edges = edges.repartitionByRange(
            "graph", "a", "b"
        ).sortWithinPartitions("graph", "a")
        local_components = materialize(
            _local_pieces(partitioned_edges, len(labels_by_level), max_edges)
        )
        representative = min_by("piece", xxhash64("piece", lit(len(labels_by_level))))
        labels_by_level.append(
            materialize(
                local_components.groupBy("graph", "node").agg(
                    representative.alias("component")
                )
            )
        )
        edges = _contract_edges(local_components, labels_by_level[-1])

    for level_labels in reversed(labels_by_level):
        parent_labels = labels.toDF("graph", "component", "merged")
        joined_df = level_labels.join(parent_labels, ["graph", "component"], "left")
        labels = materialize(
            joined_df.select(
                "graph", "node", coalesce("merged", "component").alias("component")
            )
        )
    return labels


def _contract_edges(
    local_components: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Build edges from nodes to their local components, replacing both endpoints with their representatives."""
    edges = (
        local_components.join(representatives, ["graph", "node"])
        .select("graph", col("component").alias("a"), "piece")
        .distinct()
    )
    contracted_edges = edges.join(
        representatives.toDF("graph", "piece", "b"), ["graph", "piece"]
    )
    return contracted_edges.filter("a != b").select("graph", "a", "b").distinct()


def _local_pieces(edges: DataFrame, level: int, max_edges: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, max_edges):
            yield _merge_edges(chunk)

    ranked_edges = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(endpoint, lit(level)) for endpoint in "ab"}
    )
    return ranked_edges.mapInArrow(
        merge_partition, "graph bigint, node bigint, piece bigint"
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node of its component using vectorized union-find."""

    def concat_columns(first: str, second: str) -> np.ndarray:
        return np.concatenate([edges[first].to_numpy(), edges[second].to_numpy()])

    graph = concat_columns("graph", "graph")
    node = concat_columns("a", "b")
    rank = concat_columns("a_rank", "b_rank")
    order = np.lexsort((node, rank, graph))
    graph, node = graph[order], node[order]
    is_new_node = np.r_[True, (graph[1:] != graph[:-1]) | (node[1:] != node[:-1])]
    index = np.empty_like(order)
    index[order] = np.cumsum(is_new_node) - 1
    graph = graph[is_new_node]
    node = node[is_new_node]

    root = np.arange(len(node))
    a, b = np.split(index, 2)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch([graph, node, node[root]], names=["graph", "node", "piece"])


# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
