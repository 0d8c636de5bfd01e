"""Deterministic shuffling into equally sized shards, using only native Spark expressions.

Rows are numbered, and a keyed Feistel network permutes the row numbers (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002). The shard and slot are computed from the permuted row number.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from garoa.operators.skew import get_shuffle_partitions, with_global_position
from garoa.workspace import materialize

FEISTEL_ROUNDS = 8
SKEWED_BUCKET_ROWS = 100_000

_BUCKETS_PER_PARTITION = 128
_MAX_BUCKET_BITS = 20
_SKEW_FACTOR = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    flooded_rows: int = SKEWED_BUCKET_ROWS,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) to ``df``, replacing any columns with those names.

    Slots are contiguous from 0, and shard sizes differ by at most one. The result depends on the rows and ``seed``,
    not on row order or partitioning. Rows with nulls are treated like any other, and duplicate rows each get their
    own position. ``flooded_rows`` is the skew threshold and only affects how the work is distributed.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    numbered_df, row_count = _assign_row_numbers(df.drop("shard", "slot"), flooded_rows)
    permuted_df = numbered_df.select(
        "row", permute_index(col("number"), row_count, seed).alias("place")
    )
    shard = (col("place") % num_shards).cast("int")
    slot = _int_divide(col("place"), num_shards)
    return permuted_df.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Shard ``df`` and write it to the new directory ``path``. Within a shard, filename order is slot order."""
    sharded_df = assign_shards(df, num_shards, seed).repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through the permutation of ``0 .. size - 1`` determined by ``seed``.

    The network permutes the smallest near-square grid with at least ``size`` cells. Out-of-range results are handled
    by cycle walking, which takes at most as many steps as there are unused cells: fewer than √size.
    """
    height = isqrt(max(size - 1, 0)) + 1
    width = max(1, -(-size // height))
    max_steps = max(1, height * width - size)

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left = _int_divide(cell, width)
        right = cell % width
        return (
            right * height
            + (left + pmod(xxhash64(lit(seed), round_number, right), lit(height)))
            % height
        )

    def encrypt(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), cell, feistel_round)

    def step(cell: Column, _: Column) -> Column:
        return when(cell < size, cell).otherwise(encrypt(cell))

    def cycle_walk(cell: Column) -> Column:
        return when(cell < size, cell).otherwise(
            aggregate(sequence(lit(1), lit(max_steps)), cell, step)
        )

    return aggregate(
        sequence(lit(1), lit(FEISTEL_ROUNDS)),
        index.cast("long"),
        feistel_round,
        cycle_walk,
    )


def _int_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _assign_row_numbers(df: DataFrame, flooded_rows: int) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``number`` in ID hash order, and the total row count.

    Rows are bucketed by hash range. One pass over just the IDs computes each bucket's starting offset, and one shuffle
    numbers the rows within each bucket. Buckets skewed by a duplicate ID use a distributed sort instead.
    """
    bits = min(
        (get_shuffle_partitions(df) * _BUCKETS_PER_PARTITION).bit_length(),
        _MAX_BUCKET_BITS,
    )
    rows_df = df.select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64(col("doc_id").cast("long")).alias("hash"),
    )
    rows_df = rows_df.withColumns(
        {
            "bucket": shiftright("hash", 64 - bits),
            "content": xxhash64(col("row").cast("string")),
        }
    )
    sort_cols = ["hash", "doc_id", "content"]

    # These unpartitioned windows process at most 2 ** _MAX_BUCKET_BITS rows, regardless of input size.
    cumulative = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    size = col("count")
    avg_size = F.sum(size).over(Window.partitionBy()) / 2**bits
    sizes_df = rows_df.groupBy("bucket").count()
    sizes_df = sizes_df.withColumn(
        "flooded", size > greatest(avg_size * _SKEW_FACTOR, lit(flooded_rows))
    )
    # Rows in skewed buckets share one numbering, so their offsets count only the preceding non-skewed rows.
    offset = when(
        col("flooded"), F.sum(when(col("flooded"), 0).otherwise(size)).over(cumulative)
    )
    buckets_df = materialize(
        sizes_df.withColumn(
            "start", offset.otherwise(F.sum(size).over(cumulative) - size)
        )
    )
    row_count, has_skew = buckets_df.agg(F.sum(size), bool_or("flooded")).first()

    rows_df = rows_df.join(broadcast(buckets_df), "bucket")
    position = (
        row_number().over(Window.partitionBy("bucket").orderBy(*sort_cols)).cast("long")
        - 1
    )
    numbered_df = rows_df.filter("NOT flooded").withColumn("position", position)
    if has_skew:
        numbered_df = numbered_df.unionByName(
            with_global_position(rows_df.filter("flooded"), sort_cols)
        )
    return (
        numbered_df.select("row", (col("start") + col("position")).alias("number")),
        row_count or 0,
    )
