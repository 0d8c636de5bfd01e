"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

A large group is split into blocks, and each pair of blocks forms a tile that can be processed independently. Member
pairs exist only as indices within a task, which emits only per-member results. Pairs of ``settled`` members need no
comparison and get no tiles, so a group of mostly settled members takes linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garoa.llm.documents import stored
from garoa.operators.skew import get_shuffle_partitions

_OUTPUT_ROWS = 10_000

Tile = dict[str, np.ndarray]
Comparison = Callable[[Tile, np.ndarray, np.ndarray], Sequence[np.ndarray]]


def assign_blocks(members_df: DataFrame, weight: Column) -> DataFrame:
    """Hash-partition the materialised ``members_df(group, node, settled, ...)`` into blocks within each group.

    ``weight`` is the fraction of a block that each member occupies. Adds the member's ``block``, its group's number
    of ``blocks``, and ``partners``: the number of blocks, starting from block 0, that it must be compared with.
    Groups that contain only settled members are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least(weight, lit(1.0))).otherwise(0.0)))

    settled = col("settled")
    node_hash = xxhash64("node")
    sizes_df = members_df.groupBy("group").agg(
        count_blocks(~settled).alias("open"), count_blocks(settled).alias("closed")
    )
    num_blocks = col("open") + col("closed")
    assigned_df = members_df.join(
        stored(sizes_df.where("open > 0"), "blocks"), "group"
    ).select(
        *members_df.columns,
        when(settled, col("open") + pmod(node_hash, "closed"))
        .otherwise(pmod(node_hash, "open"))
        .alias("block"),
        num_blocks.alias("blocks"),
        when(settled, col("open")).otherwise(num_blocks).alias("partners"),
    )
    # Repartition by member so that no single task has to explode all the rows of a large group.
    return assigned_df.repartition("node")


def compare_in_tiles(
    members_df: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    """Apply ``compare`` exactly once to each pair within a group, skipping pairs where both members are settled.

    ``members_df`` is the output of ``assign_blocks``. ``compare`` receives a tile's columns and the left and right
    row indices of its pairs, and returns the columns of ``schema``.
    """
    exploded_df = members_df.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tile_id = least("block", "partner") * col("blocks") + greatest("block", "partner")
    # Set the partition count explicitly: tiles are small but CPU-heavy, and AQE would coalesce them into few tasks.
    tiles_df = exploded_df.withColumn("tile", tile_id).repartition(
        get_shuffle_partitions(members_df), "group", "tile"
    )
    output_schema = StructType.fromDDL(schema)
    sorted_df = tiles_df.sortWithinPartitions("group", "tile", "block", "node")
    return sorted_df.mapInArrow(
        partial(_compare_tiles, compare, to_arrow_schema(output_schema)), output_schema
    )


def leaders(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges ``a, b`` as row indices."""
    order = nodes.argsort()
    rank = order.argsort()
    root = np.arange(len(nodes))
    a, b = rank[a], rank[b]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return nodes[order[root[rank]]]


def _compare_tiles(
    compare: Comparison, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=schema
        )

    results, buffered_rows = [], 0
    for tile in _iter_tiles(batches):
        results.append(compare(tile, *_generate_pairs(tile)))
        buffered_rows += len(results[-1][0]) + 1
        if buffered_rows >= _OUTPUT_ROWS:
            yield build_batch()
            results, buffered_rows = [], 0
    if results:
        yield build_batch()


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    pending_tile: Tile = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending_tile:
            columns = {
                name: np.concatenate([pending_tile[name], values])
                for name, values in columns.items()
            }
        group_ids = columns["group"]
        tile_ids = columns["tile"]
        starts = [
            0,
            *(
                np.flatnonzero(
                    (group_ids[1:] != group_ids[:-1]) | (tile_ids[1:] != tile_ids[:-1])
                )
                + 1
            ).tolist(),
        ]
        for start, end in pairwise(starts):
            yield {name: values[start:end] for name, values in columns.items()}
        pending_tile = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending_tile:
        yield pending_tile


def _generate_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that pair each row with the later rows of its partner block."""
    indices = np.arange(len(tile["node"]))
    return np.nonzero(
        (tile["partner"][:, None] == tile["block"]) & (indices[:, None] < indices)
    )
