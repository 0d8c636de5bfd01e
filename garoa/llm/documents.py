"""Shared Spark helpers for the operators: applying text kernels, building join keys and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from garoa.sources import files
from garoa.workspace import unique_folder_path

SLICE_BYTES = 1 << 20

Kernel = Callable[[pa.StringArray], pa.Array | list]


def map_texts(
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies a kernel to each ``text`` value through an Arrow UDF.

    Each task creates one kernel and passes it slices of up to ``slice_bytes`` to bound its working memory. Texts are
    never split, so a larger text gets its own slice. Nulls become empty strings and invalid UTF-8 becomes U+FFFD.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for texts in _iter_slices(batch, slice_bytes):
                result = kernel(texts.cast(pa.string()))
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )

    # Marked nondeterministic only so that a filter on the result does not run the kernel a second time.
    kernel_udf = arrow_udf(apply_kernel, spark_type).asNondeterministic()
    return kernel_udf(make_valid_utf8(coalesce("text", lit(""))))


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Return the join ``key`` and a ``row`` struct of all columns, avoiding name collisions with temporary columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in ``folder`` (default: the shared folder) and read it back.

    The table is computed once, supports column pruning and has a known size, so Spark broadcasts it only if it is
    small. Otherwise adaptive query execution splits skewed join partitions, which it would not do when joining
    directly to an aggregate.
    """
    path = unique_folder_path(df.sparkSession, label, folder)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def find_materialized(spark: SparkSession, label: str, folder: str) -> DataFrame | None:
    """Return a table written by ``stored`` under ``label`` in ``folder``, or None. Incomplete writes are ignored."""
    markers = files.glob_paths(
        spark, f"{files.escape_glob(f'{folder}/{label}')}-*/_SUCCESS"
    )
    return (
        spark.read.parquet(files.escape_glob(min(markers).rpartition("/")[0]))
        if markers
        else None
    )


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end
