"""Spark configuration tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Java's upper-casing is several times faster than ICU's, and equivalent unless the JVM's locale is Turkic.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A reading takes about 4 bytes in Parquet and 150 in a sort, so Spark's default 128 MB split expands to gigabytes.
SPLIT_BYTES_SETTING = "spark.garoa.splitBytes"
SPLIT_BYTES = 8 * 1024**2
_FILES_PER_SPLIT = 32

_lock = threading.Lock()
_session_ref_counts: Counter[SparkSession] = Counter()
_applied_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("garoa").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def table_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for day-partitioned tables while any thread is inside this context.

    Explicit session settings take precedence, except that splits are capped at ``spark.garoa.splitBytes``.
    The original configuration is restored when the last context exits.
    """
    with _lock:
        if not _session_ref_counts[spark]:
            defaults = {
                key: value
                for key, value in _get_table_defaults(spark).items()
                if spark.conf.get(key, None) is None
            }
            overrides = {**defaults, **_get_split_limits(spark)}
            _applied_settings[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            for key, value in overrides.items():
                spark.conf.set(key, value)
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                for key, previous_value in _applied_settings.pop(spark).items():
                    if previous_value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, previous_value)


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of Parquet bytes that one task should read."""
    return _parse_bytes(spark.conf.get(SPLIT_BYTES_SETTING, str(SPLIT_BYTES)))


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a new session with the configuration of ``spark`` and splits capped at ``spark.garoa.splitBytes``."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **_get_split_limits(spark),
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def _get_split_limits(spark: SparkSession) -> dict[str, str]:
    max_bytes = split_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": max_bytes // _FILES_PER_SPLIT,
    }
    return {
        key: str(min(limit, _parse_bytes(spark.conf.get(key))))
        for key, limit in limits.items()
    }


def _parse_bytes(size: str) -> int:
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())):
        raise ValueError(f"{size!r} is not a size such as 1048576 or 8m")
    return int(match[1]) * 1024 ** ("", "k", "m", "g", "t", "p").index(match[2])


def _get_table_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        # Avoid launching one listing task per directory during partition discovery.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # A small output can still span many files, which a single coalesced task would write serially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # The default, INT96, has no statistics for row group skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # With one writer, a task first sorts all its decoded rows by partition. Concurrent writers buffer them encoded.
        "spark.sql.maxConcurrentOutputFileWriters": "32",
    }
