"""Test lake-wide jobs against each table's reference SQL, run on the raw rows the job should have ingested."""

import pyarrow.parquet as pq
import pytest
from garoa.plans.curation.jobs import raw_zone_replace_days
from garoa.plans.statements import build_statement

LANDED_NOW_SQL = "TIMESTAMPTZ '2025-11-15 02:30:00+00' AS landed_at"


def over(statement_name, **table_overrides):
    """Return the named statement as a subquery, overriding the given tables with CTEs."""
    ctes = ", ".join(
        f"{table} AS ({query})" for table, query in table_overrides.items()
    )
    return f"({'WITH ' if ctes else ''}{ctes} FROM ({build_statement(statement_name)}))"


def test_replace_days_fails_if_raw_zone_already_exists(spark, awkward_dir, tmp_path):
    (tmp_path / "raw/clima/horario").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        raw_zone_replace_days(spark, awkward_dir, out=str(tmp_path))
