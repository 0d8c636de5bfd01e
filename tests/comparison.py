"""Helpers for comparing Spark and DuckDB results on the same dataset."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLES = (
    "estados",
    "collector_runs",
    "municipios",
    "municipios_csv",
    "api_calls",
    "raw_diario",
    "raw_diario_drift",
    "raw_horario",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` against the dataset's tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i in range(len(actual_col))
                if not actual_col[i].equals(expected_col[i])
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(pc.add(column, 1.234e-8), 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        exact_columns + rounded_columns,
        names=[str(i) for i in range(table.num_columns)],
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
