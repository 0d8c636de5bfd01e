"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="garoa-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_folder_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{(parent or get_shared_folder(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and truncate its lineage, unless it is already materialized."""
    if df not in _materialized:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
