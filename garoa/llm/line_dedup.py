"""Line-level deduplication: remove lines shared by many documents from all but one of them.

Only 128-bit line hashes are sorted. They are range-partitioned by hash, document and position to avoid skew, so even
a line that appears in every document is spread over many tasks. The result is a compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc_nulls_last,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    size,
    spark_partition_id,
    struct,
    when,
)

from garoa.llm.documents import pack_with_key, map_texts, row_key, stored
from garoa.llm.words import offsets_to_segment_ids
from garoa.workspace import materialize

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3


def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_docs: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``key(doc_id, version), n_dropped, bitmap`` for each document with at least one line to drop.

    Texts are split on line feeds, and lines are compared ignoring ASCII case and surrounding ASCII whitespace. A line
    of at least ``min_chars`` code points that appears under ``min_docs`` or more ids is kept only in the largest id,
    which retains every occurrence. Rows that share an id count as one document, and a null id sorts below all others.

    ``bitmap`` is a DEFLATE-compressed bit string whose n-th bit is set if line n is kept; lines past its end are kept.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    hashes = map_texts(
        lambda: partial(_hash_lines, min_chars),
        "array<struct<high: bigint, low: bigint, line: int>>",
    )
    hashed_df = docs.select(row_key().alias("key"), hashes.alias("hashes"))
    # Materialize, because range partitioning makes an extra pass to sample the boundaries.
    lines_df = (
        materialize(hashed_df)
        .select("key.*", inline("hashes"))
        .withColumn("settled", lit(False))
    )
    sort_cols = [
        col("high"),
        col("low"),
        desc_nulls_last("doc_id"),
        col("version"),
        col("line"),
    ]
    # Use the input partition id as the last key, so that even a large run of identical rows is split up.
    partitioned_df = lines_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_cols, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).drop("origin")
    flagged_df = materialize(
        sorted_df.mapInArrow(partial(_find_duplicate_lines, min_docs), sorted_df.schema)
    )

    dropped_df = flagged_df.filter("settled").unionByName(
        _resolve_partition_boundaries(flagged_df.filter("NOT settled"), min_docs)
    )
    dropped_by_doc_df = dropped_df.groupBy(
        struct("doc_id", "version").alias("key")
    ).agg(collect_set("line").alias("lines"))
    bitmap = arrow_udf(_pack_bitmaps, "binary")("lines")
    return dropped_by_doc_df.select(
        "key", size("lines").cast("long").alias("n_dropped"), bitmap.alias("bitmap")
    )


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = MIN_LINE_CHARS,
    min_docs: int = MIN_DOCUMENTS,
    with_counts: bool = False,
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` filtered to the lines that ``keep_bitmaps`` keeps.

    A null text stays null and counts as one line; a text whose lines are all dropped becomes empty. ``with_counts``
    adds ``n_lines`` (before deduplication) and ``n_dropped``, replacing any existing columns with those names.
    """
    bitmaps_df = stored(keep_bitmaps(docs, min_chars, min_docs), "keep-bitmaps")
    text = col("row.text")
    has_dropped_lines = col("bitmap").isNotNull()
    filtered_text = arrow_udf(_apply_bitmaps, "string")(
        when(has_dropped_lines, make_valid_utf8(text)), "bitmap"
    )
    count_cols = {}
    if with_counts:
        newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
        count_cols = {
            "n_lines": coalesce(newline_count, lit(0)) + 1,
            "n_dropped": coalesce("n_dropped", lit(0)),
        }
    deduplicated_df = (
        pack_with_key(docs.drop(*count_cols))
        .join(bitmaps_df, "key", "left")
        .select(
            col("row").withField("text", coalesce(filtered_text, text)).alias("row"),
            *[count.cast("long").alias(name) for name, count in count_cols.items()],
        )
    )
    return deduplicated_df.select("row.*", *count_cols)


def _hash_lines(min_chars: int, texts: pa.StringArray) -> pa.ListArray:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    trimmed_lines = pc.ascii_trim_whitespace(lines.values)
    offsets = lines.offsets.to_numpy()
    eligible_indices = np.flatnonzero(
        pc.utf8_length(trimmed_lines).to_numpy() >= min_chars
    )
    digests = map(
        xxhash.xxh3_128_digest,
        trimmed_lines.take(eligible_indices)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    entries = pa.StructArray.from_arrays(
        [
            high,
            low,
            eligible_indices
            - offsets[offsets_to_segment_ids(offsets)[eligible_indices]],
        ],
        ["high", "low", "line"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(eligible_indices, offsets).astype(np.int32), entries
    )


def _find_duplicate_lines(
    min_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream over one sorted partition and yield the lines to drop, flagged as ``settled``.

    The partition's first and last hashes may span other partitions. Their first ``min_docs`` documents are yielded
    with ``settled`` false; any further documents drop the line regardless of what the other partitions contain.
    """
    first_hash, carryover = None, []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        high = rows["high"].to_numpy()
        low = rows["low"].to_numpy()
        ids = rows["doc_id"]
        first_hash = first_hash or (high[0], low[0])
        is_new_hash = _flag_run_starts(high) | _flag_run_starts(low)
        is_new_id = _flag_run_starts(ids.fill_null(0).to_numpy()) | _flag_run_starts(
            ids.is_null().to_numpy(zero_copy_only=False)
        )
        run_index = np.cumsum(is_new_hash) - 1
        doc_index = np.cumsum(is_new_hash | is_new_id)
        rank = doc_index - doc_index[is_new_hash][run_index]
        doc_counts = np.diff(doc_index[is_new_hash], append=doc_index[-1] + 1)[
            run_index
        ]

        is_last_run = run_index == run_index[-1]
        is_unresolved = (
            is_last_run | (high == first_hash[0]) & (low == first_hash[1])
        ) & (rank < min_docs)
        drop_mask = ~is_unresolved & (rank > 0) & (doc_counts >= min_docs)
        carryover = [rows.filter(is_unresolved & is_last_run)]
        flagged_rows = rows.set_column(
            rows.schema.get_field_index("settled"),
            rows.field("settled"),
            pa.array(drop_mask),
        )
        yield flagged_rows.filter(drop_mask | is_unresolved & ~is_last_run)
    yield from carryover


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _resolve_partition_boundaries(lines_df: DataFrame, min_docs: int) -> DataFrame:
    """Return the boundary lines to drop. Each partition contributes at most ``2 * min_docs`` documents."""
    hash_window = Window.partitionBy("high", "low")
    ranked_df = lines_df.distinct().withColumn(
        "rank", dense_rank().over(hash_window.orderBy(desc_nulls_last("doc_id")))
    )
    counted_df = ranked_df.withColumn("holders", F.max("rank").over(hash_window))
    return counted_df.filter((col("rank") > 1) & (col("holders") >= min_docs)).select(
        lines_df.columns
    )


def _pack_bitmaps(dropped_lines: pa.Array) -> pa.Array:
    bitmaps = []
    for line_indices in dropped_lines.to_pylist():
        drop_mask = np.zeros(max(line_indices) + 1, bool)
        drop_mask[line_indices] = True
        bitmaps.append(zlib.compress(~np.packbits(drop_mask), wbits=-zlib.MAX_WBITS))
    return pa.array(bitmaps, pa.binary())


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_lines(text: str, bitmap: bytes) -> str:
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8)
        )
        return "\n".join(
            compress(text.split("\n"), chain(keep_mask.tolist(), repeat(1)))
        )

    pairs = zip(texts, bitmaps.to_pylist())
    return pa.array(
        (bitmap and filter_lines(text.as_py(), bitmap) for text, bitmap in pairs),
        pa.string(),
        size=len(texts),
    )
