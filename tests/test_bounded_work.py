"""Test that task count, not task size, grows with the input, and that shuffles and writes are minimized."""

import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from garoa import schemas
from garoa.operators import latest, rainfall, skew, versions
from garoa.operators.refine import silver_daily, type_daily, type_hourly
from garoa.operators.trends import daily_trends
from garoa.plans.registry import discover_jobs
from garoa.session import SPLIT_BYTES_SETTING
from garoa.sources.daily_store import DailyStore
from garoa.sources.tables import Table
from garoa.streaming.hourly import RainAlerts, RainEvents
from tests import awkward
from tests.rows import (
    LANDED_AT,
    make_df,
    hours_after_landing,
    make_raw_daily,
    make_raw_hourly,
    values,
)


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def shuffled(capsys):
    """Return a function that lists the input column names of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", exchange_input)) for exchange_input in inputs]

    return get_shuffle_columns


def test_trends_partition_count_scales_with_row_count(spark, cores, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    trends_df = daily_trends(
        silver_daily(
            make_raw_daily(
                spark, *[{"codigo_ibge": code} for code in range(30 * cores)]
            )
        )
    )
    assert trends_df.rdd.getNumPartitions() > 3 * cores
    assert sorted(values(trends_df, "codigo_ibge")) == list(range(30 * cores))


@pytest.fixture
def towns(cores):
    return 3 * max(cores, 8)


@pytest.fixture
def many_files(tmp_path, towns, configure):
    """Write a synthetic dataset with one raw file per town and grain, each filling one input split."""
    data_dir = tmp_path / "many"
    day = date(2025, 10, 31)
    data_dir.mkdir()
    awkward.write_empty_dataset(tmp_path)
    for name in ("estados.parquet", "raw_diario_drift.parquet"):
        pq.write_table(pq.read_table(tmp_path / name), data_dir / name)
    landing_metadata = {
        "data_referencia": day,
        "landed_at": LANDED_AT,
        "origem": "incremental",
    }
    days = [{"data": str(day), "nome_uf": "Pará", "temp_max_c": 30.0}]
    hours = [
        {
            "data_hora": f"{day}T0{hour}:00",
            "temperatura_c": 20.0,
            "precipitacao_mm": 1.0,
        }
        for hour in range(6)
    ]
    for name, schema, rows in (
        ("raw_diario", schemas.RAW_DAILY, days),
        ("raw_horario", schemas.RAW_HOURLY, hours),
    ):
        (data_dir / f"{name}.parquet").mkdir()
        for town in range(towns):
            town_rows = [
                {
                    **landing_metadata,
                    **row,
                    "codigo_ibge": town,
                    "latitude": float(town),
                }
                for row in rows
            ]
            table = pa.Table.from_pylist(town_rows, to_arrow_schema(schema))
            pq.write_table(table, data_dir / f"{name}.parquet/{town}.parquet")
    configure(SPLIT_BYTES_SETTING, "5k")
    return str(data_dir)


def get_compression_codecs(directory):
    return {path.suffixes[-2] for path in directory.rglob("*.parquet")}


@pytest.fixture
def writes(monkeypatch):
    """Capture written DataFrames by directory name, including any rebalance shuffle added by the write."""
    written_dfs = defaultdict(list)
    original_save = Table._save

    def save_spy(table, df, *args, **kwargs):
        should_rebalance = table.partition_by and table.rebalance
        written_dfs[Path(table.path).name].append(
            df.hint("rebalance", *table.partition_by) if should_rebalance else df
        )
        original_save(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_save", save_spy)
    return written_dfs


def make_heavy_rain_readings(spark, num_locations, version=0):
    reading = {
        "precipitacao_mm": 30.0 + version,
        "landed_at": hours_after_landing(version),
    }
    return type_hourly(
        make_raw_hourly(
            spark, *[{**reading, "latitude": float(i)} for i in range(num_locations)]
        )
    )


def test_rain_alerts_state_update_uses_one_shuffle(spark, tmp_path, writes, shuffled):
    table = RainAlerts(spark, str(tmp_path))
    for version in range(2):
        table.update(make_heavy_rain_readings(spark, 2, version), version)
    assert [len(shuffled(df)) for df in writes["state"]] == [1, 1]
    assert values(table.read(), "total_mm") == [31.0] * 8


def count_rows_per_file(directory):
    return [
        pq.read_metadata(path).num_rows
        for path in directory.glob("*/ano=*/mes=*/*.parquet")
    ]


def test_rain_events_state_update_uses_one_shuffle(spark, tmp_path, writes, shuffled):
    table = RainEvents(spark, str(tmp_path))
    for version in range(2):
        table.update(make_heavy_rain_readings(spark, 2, version), version)
    assert [len(shuffled(df)) for df in writes["state"]] == [1, 1]
    assert values(table.read(), "wet_hours", "total_mm") == [(1, 31.0)] * 2


def count_rows_and_max_stage_tasks(spark, job_name, data_dir):
    """Run a job and return its output row count and the maximum task count across its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        rows = discover_jobs()[job_name](spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(data_dir)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return len(rows), max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_merge_reads_existing_months_with_one_task_per_split(
    spark, tmp_path, configure, monkeypatch
):
    configure(SPLIT_BYTES_SETTING, "1k")
    partition_counts = []
    original_compare = versions.before_and_after

    def compare_spy(current, incoming):
        partition_counts.append(current.rdd.getNumPartitions())
        return original_compare(current, incoming)

    monkeypatch.setattr(versions, "before_and_after", compare_spy)
    store = DailyStore(spark, str(tmp_path))
    store.load(type_daily(make_raw_daily(spark, {"chuva_mm": 1.0})))
    changes_df = store.merge(
        type_daily(
            make_raw_daily(
                spark, {"chuva_mm": 2.0, "landed_at": hours_after_landing(1)}
            )
        )
    )
    assert values(changes_df, "days_revised", "rain_after_mm") == [(1, 2.0)]
    assert partition_counts[0] > 3


@pytest.fixture
def few_partitions(configure, monkeypatch):
    """Configure two shuffle partitions, too few for any input file, and a target of five rows per task."""
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(skew, "split_bytes", lambda spark: 1, raising=False)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)


def make_dataset(data_dir, table_name, df):
    """Write a synthetic dataset with one Brazilian state and ``df`` in a single file, and return its path."""
    awkward.write_empty_dataset(data_dir)
    states_df = make_df(df.sparkSession, schemas.STATES, [("Pará", "PA", "Norte")])
    pq.write_table(states_df.toArrow(), data_dir / "estados.parquet")
    pq.write_table(df.toArrow(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def make_constant_hourly_readings(spark, towns):
    weather = {"temperatura_c": 20.0, "precipitacao_mm": 1.0}
    hourly_rows = [
        {**weather, "data_hora": f"2025-10-31T0{hour}:00"} for hour in range(6)
    ]
    return make_raw_hourly(
        spark,
        *[
            {**row, "latitude": float(town)}
            for town in range(towns)
            for row in hourly_rows
        ],
    )


def test_hot_key_is_reduced_before_repartitioning(spark, tmp_path, few_partitions):
    log_df = Table(spark, str(tmp_path)).store(
        spark.range(60).selectExpr("if(id < 40, NULL, id) AS code", "id")
    )
    input_counts = []

    def get_latest_records(df, key):
        input_counts.append(df.count())
        return latest.greatest_per_key(df, key, ["id"])

    latest_df = skew.reduce_per_key(log_df, ["code"], get_latest_records, ["code"])
    assert input_counts == [40, 21]
    assert values(latest_df.sort("id"), *latest_df.columns) == [
        (None, 39),
        *[(code, code) for code in range(40, 60)],
    ]


def test_find_rain_alerts_uses_one_shuffle(spark, shuffled):
    alerts_df = rainfall.find_rain_alerts(make_heavy_rain_readings(spark, 2))
    assert len(shuffled(alerts_df)) == 1
    assert (
        values(alerts_df, "total_mm", "hour_count", "peak_hour_mm")
        == [(30.0, 1, 30.0)] * 8
    )


def test_peak_intensity_aggregates_only_rows_with_a_new_running_max(spark, monkeypatch):
    rain_mm = [1.0, 0.0, 4.0, 0.0, 0.0, 4.0000001, 0.0, 3.0, 3.0, 0.0]
    rows = [
        {"data_hora": f"2025-10-31T0{hour}:00", "precipitacao_mm": mm}
        for hour, mm in enumerate(rain_mm)
    ]
    readings_df = type_hourly(make_raw_hourly(spark, *rows))
    group_by_inputs = []
    original_group_by = type(readings_df).groupBy

    def group_by_spy(candidates_df, *keys):
        group_by_inputs.append(sorted(values(candidates_df, "precipitacao_mm")))
        return original_group_by(candidates_df, *keys)

    monkeypatch.setattr(type(readings_df), "groupBy", group_by_spy)
    peaks_df = rainfall.peak_intensity(readings_df, (1, 2))
    assert group_by_inputs == [[1.0, 3.0, 4.0, 4.0000001]]
    assert values(peaks_df, "duration_h", "peak_mm", F.hour("last_hour")) == [
        (1, 4.0, 2),
        (2, 6.0, 8),
    ]


def test_writes_one_file_per_partition_when_open_file_limit_is_exceeded(
    spark, tmp_path
):
    df = spark.range(0, 80, 1, 1).selectExpr("id", "int(id % 40) AS day")
    stored_df = Table(spark, str(tmp_path), ("day",), rebalance=False).store(df)
    assert len(stored_df.inputFiles()) == 40
    assert sorted(values(stored_df, "id", "day")) == [(i, i % 40) for i in range(80)]
