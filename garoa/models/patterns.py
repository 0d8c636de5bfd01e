"""The leading spatial patterns of temperature anomalies (empirical orthogonal functions).

The matrix A has one row per date and one column per location. There are many locations, so the columns stay
distributed; only a thin basis with one row per date is broadcast. Each iteration multiplies that basis
by A A^T until it spans the dominant subspace (subspace iteration: Halko, Martinsson and Tropp,
"Finding structure with randomness", 2011).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    unix_date,
)

from garoa.schemas import DOUBLE, INT, LONG, struct_of
from garoa.sources.tables import empty_dataframe
from garoa.workspace import materialize

PATTERNS_SCHEMA = struct_of(
    pattern_no=INT, codigo_ibge=LONG, loading=DOUBLE, explained_share=DOUBLE
)

_OVERSAMPLING_DIMENSIONS = 29
_MAX_PASSES = 50
_BLOCK_CELLS = 4_000_000
_EPSILON = 1e-9


def anomaly_patterns(
    anomalies: DataFrame, num_patterns: int = 3, tolerance: float = 1e-3
) -> DataFrame:
    """Return per-location loadings for the top ``num_patterns`` orthonormal patterns of ``anomaly_c``.

    Missing entries are treated as 0. Iteration stops once the relative gain in the explained sum of squares
    is at most ``tolerance``.
    """
    columns = materialize(
        anomalies.groupBy("codigo_ibge")
        .agg(
            collect_list(struct(unix_date("data").alias("day"), "anomaly_c")).alias(
                "cells"
            )
        )
        .select(
            "codigo_ibge",
            col("cells.day").alias("days"),
            col("cells.anomaly_c").alias("values"),
        )
    )
    entries = columns.select(inline(arrays_zip("days", "values")))
    daily_stats = sorted(
        entries.groupBy("days")
        .agg(F.sum(F.pow("values", 2)), F.max(F.abs("values")))
        .collect()
    )
    anchor_columns = columns.orderBy("codigo_ibge").limit(num_patterns).toArrow()
    if (
        len(anchor_columns) < num_patterns
        or max(max_abs for _, _, max_abs in daily_stats) <= _EPSILON
    ):
        return empty_dataframe(anomalies.sparkSession, PATTERNS_SCHEMA)

    days = np.array([day for day, _, _ in daily_stats])
    total_sum_sq = sum(sum_sq for _, sum_sq, _ in daily_stats)
    weights, explained = _compute_principal_components(
        columns, days, num_patterns, tolerance
    )
    loadings = _compute_loadings(
        columns, days, weights, _complete_basis(anchor_columns, days, weights)
    )
    explained_shares = lit(
        [
            float(share)
            for share in np.pad(
                explained / total_sum_sq, (0, num_patterns - len(explained))
            )
        ]
    )
    return loadings.select(
        "codigo_ibge", posexplode("loadings").alias("index", "loading")
    ).select(
        (col("index") + 1).alias("pattern_no"),
        "codigo_ibge",
        "loading",
        explained_shares[col("index")].alias("explained_share"),
    )


def _compute_principal_components(
    columns: DataFrame, days: np.ndarray, num_patterns: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights W such that the columns of A^T W are the patterns, and each one's explained sum of squares."""
    sketch = np.random.default_rng(0).standard_normal(
        (len(days), min(len(days), num_patterns + _OVERSAMPLING_DIMENSIONS))
    )
    total_explained = 0.0
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_by_gram(columns, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        gain = eigenvalues[-num_patterns:].sum() - total_explained
        total_explained += gain
        if gain <= tolerance * total_explained:
            break
    else:
        raise ArithmeticError(
            f"the patterns did not settle in {_MAX_PASSES} passes; try a larger tolerance"
        )
    top_indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues[-1])[
        -num_patterns:
    ]
    eigenvectors = eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    explained = np.square(sketch @ eigenvectors).sum(axis=0)
    descending_order = np.argsort(-explained)
    return (basis @ eigenvectors)[:, descending_order], explained[descending_order]


def _multiply_by_gram(
    columns: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A A^T ``basis``. Each task sums over its own locations and emits one row per date."""
    broadcast_basis = columns.sparkSession.sparkContext.broadcast((days, basis))
    width = basis.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_days, local_basis = broadcast_basis.value
        product = np.zeros_like(local_basis)
        for _, block in _iter_dense_blocks(batches, local_days):
            product += block.T @ (block @ local_basis)
        yield pa.record_batch(
            [np.arange(len(local_days)), list(product)], names=["line", "sums"]
        )

    partial_sums = columns.mapInArrow(
        multiply_partition, "line bigint, sums array<double>"
    )
    sums = partial_sums.groupBy("line").agg(
        *[expr(f"sum(sums[{index}])") for index in range(width)]
    )
    product = np.array(sorted(sums.collect()))[:, 1:]
    broadcast_basis.unpersist()
    return product


def _complete_basis(
    anchor_columns: pa.Table, days: np.ndarray, weights: np.ndarray
) -> dict[int, np.ndarray]:
    """Build extra orthogonal patterns on the anchor locations when the rank of A is below the requested count."""
    anchor_loadings = np.vstack(
        [
            block @ weights
            for _, block in _iter_dense_blocks(anchor_columns.to_batches(), days)
        ]
    )
    orthogonal_complement = np.linalg.svd(anchor_loadings).U[:, weights.shape[1] :]
    return dict(zip(anchor_columns["codigo_ibge"].to_pylist(), orthogonal_complement))


def _compute_loadings(
    columns: DataFrame,
    days: np.ndarray,
    weights: np.ndarray,
    complement_by_code: dict[int, np.ndarray],
) -> DataFrame:
    broadcast_weights = columns.sparkSession.sparkContext.broadcast((days, weights))
    zeros = np.zeros(len(complement_by_code) - weights.shape[1])

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_days, local_weights = broadcast_weights.value
        for codes, block in _iter_dense_blocks(batches, local_days):
            extra_loadings = np.array(
                [complement_by_code.get(code, zeros) for code in codes.to_pylist()]
            )
            yield pa.record_batch(
                [codes, list(np.hstack([block @ local_weights, extra_loadings]))],
                names=["codigo_ibge", "loadings"],
            )

    return columns.mapInArrow(
        project_partition, "codigo_ibge bigint, loadings array<double>"
    )


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield location codes and their rows of A^T as dense blocks of bounded size."""
    rows_per_block = max(1, _BLOCK_CELLS // len(days))
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            chunk = batch.slice(start, rows_per_block)
            block = np.zeros((len(chunk), len(days)))
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["days"].value_lengths()
            )
            block[row_indices, np.searchsorted(days, chunk["days"].flatten())] = chunk[
                "values"
            ].flatten()
            yield chunk["codigo_ibge"], block


# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
