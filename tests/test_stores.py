"""Tests for the raw zone, location store, daily store and shared workspace folder."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from garoa import workspace
from garoa.grains import DAILY
from garoa.operators.refine import type_daily
from garoa.plans.curation.jobs import raw_snapshot_preview
from garoa.plans.quality.jobs import daily_quarantine
from garoa.sources.daily_store import DailyStore
from garoa.sources.location_list import LocationStore, read_lines
from garoa.sources.tables import Table
from tests import awkward
from tests.comparison import assert_same_rows
from tests.rows import hours_after_landing, make_raw_daily, values


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    path = tmp_path / "list.csv"
    path.write_bytes("\n".join(awkward.LIST_LINES[1:]).encode())
    assert sorted(values(read_lines(spark, str(path)), "line_no", "line")) == list(
        enumerate(awkward.LIST_LINES[1:], 1)
    )


def test_reading_missing_location_list_or_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_lines(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError):
        LocationStore(spark, str(tmp_path)).read()


def test_location_upsert_is_idempotent(spark, tmp_path, awkward_data):
    store = LocationStore(spark, str(tmp_path))
    assert set(values(store.upsert(awkward_data.list_lines()), "merge_action")) == {
        "inserted"
    }
    initial_rows = store.read().toArrow()
    assert set(values(store.upsert(awkward_data.list_lines()), "merge_action")) == {
        "unchanged"
    }
    assert_same_rows(store.read().toArrow(), initial_rows)
    assert ("24;Pouco;Pará;1", "field_count") in values(
        store.rejected(), "line", "reject_reason"
    )


def test_location_store_ignores_incomplete_version(spark, tmp_path, awkward_data):
    store = LocationStore(spark, str(tmp_path))
    store.save(awkward_data.locations())
    (tmp_path / "locations/version=2").mkdir()
    assert_same_rows(store.read().toArrow(), awkward_data.locations().toArrow())


def test_merge_is_idempotent_and_preserves_unaffected_partitions(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path / "daily"))
    store.load(
        type_daily(
            make_raw_daily(
                spark, {"data": "2025-09-01", "chuva_mm": 1.0}, {"chuva_mm": 2.0}
            )
        )
    )
    september_files = set(tmp_path.glob("daily/ano=2025/mes=9/*.parquet"))
    revision_df = type_daily(
        make_raw_daily(spark, {"chuva_mm": 3.0, "landed_at": hours_after_landing(1)})
    )
    assert values(
        store.merge(revision_df),
        "mes",
        "days_revised",
        "rain_before_mm",
        "rain_after_mm",
    ) == [(10, 1, 2.0, 3.0)]
    assert store.merge(revision_df).isEmpty()
    assert sorted(values(store.read(), "chuva_mm")) == [1.0, 3.0]
    assert september_files and september_files <= set(tmp_path.rglob("*.parquet"))


def test_merge_is_atomic_when_commit_is_interrupted(spark, tmp_path, monkeypatch):
    def truncate_october_and_fail(table, df):
        replace_partitions(table, df.filter("mes = 11"))
        Table(spark, table.folder_of((2025, 10))).replace(
            df.drop("ano", "mes").limit(0)
        )
        raise InterruptedError

    store = DailyStore(spark, str(tmp_path))
    replace_partitions = Table.replace_partitions
    store.load(
        type_daily(
            make_raw_daily(
                spark, {"data": "2025-10-01", "chuva_mm": 1.0}, {"chuva_mm": 2.0}
            )
        )
    )
    late_df = make_raw_daily(
        spark,
        {"chuva_mm": 3.0, "landed_at": hours_after_landing(1)},
        {"data": "2025-11-01", "chuva_mm": 4.0},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", truncate_october_and_fail)
        store.merge(type_daily(late_df))
    assert sorted(values(store.read(), "chuva_mm")) == [1.0, 2.0]
    assert sorted(values(store.merge(type_daily(late_df)), "mes", "rain_after_mm")) == [
        (10, 4.0),
        (11, 4.0),
    ]
    assert sorted(values(store.read(), "chuva_mm")) == [1.0, 3.0, 4.0]


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path, awkward_data):
    raw_df = awkward_data.raw(DAILY)
    for _ in range(2):
        preview_df = raw_snapshot_preview(spark, awkward_data.folder, out=str(tmp_path))
        assert values(preview_df, "snapshot_rows") == [raw_df.count()] * 10
    assert preview_df.drop("snapshot_rows").exceptAll(raw_df).isEmpty()
    assert_same_rows(
        spark.table("raw.clima_diario_snapshot").toArrow(), raw_df.toArrow()
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, tmp_path, awkward_data
):
    quarantined_df = daily_quarantine(
        spark, awkward_data.folder, out=str(tmp_path)
    ).drop("broken_rules")
    combined_df = spark.read.parquet(str(tmp_path / "accepted")).unionByName(
        quarantined_df
    )
    assert_same_rows(combined_df.toArrow(), awkward_data.raw(DAILY).toArrow())


def test_write_preserves_session_config(spark, tmp_path, configure):
    configure("spark.sql.parquet.outputTimestampType", "INT96")
    original_conf = spark.conf.getAll
    Table(spark, str(tmp_path / "table")).append(spark.range(1))
    assert spark.conf.getAll == original_conf


def test_intermediate_paths_are_unique_and_under_shared_folder(spark):
    assert workspace.unique_folder_path(spark, "a").startswith(
        workspace.get_shared_folder(spark)
    )
    assert workspace.unique_folder_path(spark, "a") != workspace.unique_folder_path(
        spark, "a"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
