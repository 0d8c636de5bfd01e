"""Skew-tolerant joins, aggregations and global ordering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from garoa.session import split_bytes
from garoa.sources import files
from garoa.workspace import materialize

BROADCAST_SETTING = "spark.garoa.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_SHARE = 0.001

# More than a century of daily rows: only duplicate ingestions or null keys make a group this large.
MAX_GROUP_ROWS = 50_000
MAX_LISTED_GROUPS = 1000
ROWS_PER_TASK = 500_000
_NUM_BUCKETS = 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table with few rows per key, using null-safe equality.

    The lookup is materialized and, if its estimated size is at most ``spark.garoa.broadcastBytes``,
    broadcast to avoid shuffling the facts. Otherwise a sort-merge join is used, with hot keys salted
    unless ``skewed`` is false. ``how`` must be inner, left, left_semi or left_anti.
    """
    lookup_df = materialize(lookup_df)
    broadcast_threshold = int(
        fact_df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return null_safe_join(fact_df, broadcast(lookup_df), keys, how)
    if skewed:
        return salted_join(materialize(fact_df), lookup_df, keys, how)
    return null_safe_join(fact_df, lookup_df.hint("merge"), keys, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(16),
    )
    return df.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(16),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        payload_bytes = _estimate_value_bytes(
            map_keys(value), keys_type
        ) + _estimate_value_bytes(map_values(value), values_type)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(8),
        )
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 8


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating lookup rows for those keys only.

    Intended for a lookup known to be large: it is not materialized or sized. ``fact_df`` is scanned twice.
    """
    key_hash = xxhash64(*keys)
    # freqItems returns at most 1 / HOT_KEY_SHARE keys and has no false negatives.
    hot_keys = (
        fact_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = when(
        key_hash.isin(hot_keys), get_shuffle_partitions(fact_df)
    ).otherwise(1)
    # Salting by input partition spreads identical rows and, unlike rand(), is deterministic on task retries.
    salted_df = fact_df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, targeting at most ``ROWS_PER_TASK`` rows per partition. Triggers a count.

    Sorting by key first improves shuffle compression. Adaptive query execution (AQE) uses the compressed size
    and would coalesce millions of rows into one task, so it only picks the partition count for small inputs.
    """
    num_partitions = 1 + df.count() // ROWS_PER_TASK
    sorted_df = df.sortWithinPartitions(key)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return sorted_df.repartition(num_partitions, key)
    return sorted_df.repartition(key)


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    return sum(files.length(df.sparkSession, uri) for uri in df.inputFiles())


def reduce_per_key(
    df: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    partition_cols: Sequence[str | Column],
    dense: bool = False,
) -> DataFrame:
    """Apply ``reduce_fn(df, key)`` with bounded task sizes, regardless of the shuffle partition setting.

    The session's shuffle partitions are used as long as each receives at most one input split. Larger inputs are
    counted and repartitioned by ``partition_cols``, which must be functionally dependent on the key. Skewed hash
    buckets are pre-aggregated before repartitioning, so ``reduce_fn`` must be idempotent.

    Without repartitioning, rows are sorted in the scan tasks. A full split of ``dense`` input holds millions of
    rows, so such input is repartitioned as soon as it exceeds half a split per core.
    """
    spark = df.sparkSession
    max_splits = get_shuffle_partitions(df)
    if dense:
        max_splits = min(max_splits, spark.sparkContext.defaultParallelism / 2)
    if get_input_size_bytes(df) <= max_splits * split_bytes(spark):
        return reduce_fn(df, key)
    # Spark does not reuse a partitioning on floating-point keys, so partition by their hash instead.
    hashed_df = df.withColumn("_hash", F.hash(*partition_cols))
    bucket_col = pmod("_hash", lit(_NUM_BUCKETS))
    bucket_sizes = dict(hashed_df.groupBy(bucket_col).count().collect())
    total_rows = sum(bucket_sizes.values())
    if skewed_buckets := [
        bucket
        for bucket, size in bucket_sizes.items()
        if size - total_rows / _NUM_BUCKETS > ROWS_PER_TASK
    ]:
        is_skewed = bucket_col.isin(skewed_buckets)
        hashed_df = hashed_df.filter(~is_skewed).unionByName(
            reduce_fn(hashed_df.filter(is_skewed), key)
        )
    num_partitions = max(get_shuffle_partitions(df), 1 + total_rows // ROWS_PER_TASK)
    return reduce_fn(
        hashed_df.repartition(num_partitions, "_hash"), [*key, "_hash"]
    ).drop("_hash")


def process_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    default_fn: Callable[[DataFrame], DataFrame],
    skewed_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Apply the cheaper ``default_fn`` to groups of up to ``max_rows`` rows and ``skewed_fn`` to larger ones.

    Both must give the same result for any group. Above ``MAX_LISTED_GROUPS`` skewed groups, ``skewed_fn``
    processes the entire input.
    """
    key_hash = xxhash64(*keys)
    skewed_counts_df = df.groupBy(key_hash).count().filter(col("count") > max_rows)
    skewed_hashes = [row[0] for row in skewed_counts_df.take(MAX_LISTED_GROUPS + 1)]
    if not skewed_hashes:
        return default_fn(df)
    if len(skewed_hashes) > MAX_LISTED_GROUPS:
        return skewed_fn(df, max_rows)
    is_skewed = key_hash.isin(skewed_hashes)
    return default_fn(df.filter(~is_skewed)).unionByName(
        skewed_fn(df.filter(is_skewed), max_rows)
    )


def with_global_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, a zero-based global row index ordered by ``order_cols``, without a single-partition window.

    Rows are range-partitioned, sorted and materialized, then offset by the row count of preceding partitions.
    The input partition ID breaks ties, so even large runs of identical rows are split across partitions.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_cols, "_origin"
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*order_cols).select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("position"),
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("position"), count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_positions)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return indexed_df.withColumn(
        "position", expr(f"position + array({offsets_sql})[_range]")
    ).drop("_range")


def split_into_overlapping_blocks(
    indexed_df: DataFrame, size: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Split rows into blocks by ``position``, replicating boundary rows into neighbouring blocks.

    A window partitioned by ``block`` may use ``before`` preceding and ``after`` following rows. Its result
    is valid for rows with ``block = home``, which include every input row exactly once.
    """
    first_block, home_block, last_block = (
        expr(f"(position + {offset}) div {size}") for offset in (-after, 0, before)
    )
    blocks_df = indexed_df.withColumn("home", home_block).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    # Set the partition count: duplicate rows compress so well that AQE would coalesce the blocks into one task.
    return blocks_df.repartition(get_shuffle_partitions(blocks_df), "block")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count`` and exact ``median`` of ``value_col`` per group, without forcing a group into one task."""
    indexed_df = with_global_position(
        df.select(*keys, value_col).dropna(subset=value_col), [*keys, value_col]
    )
    group_stats_df = indexed_df.groupBy(*keys).agg(
        F.min("position").alias("first"), count("*").alias("count")
    )
    median_positions = array(
        expr("first + (count - 1) div 2"), expr("first + count div 2")
    )
    positions_df = group_stats_df.select(
        "count", explode(array_distinct(median_positions)).alias("position")
    )
    median_rows_df = lookup_join(indexed_df, positions_df, ["position"])
    return median_rows_df.groupBy(*keys, "count").agg(avg(value_col).alias("median"))
