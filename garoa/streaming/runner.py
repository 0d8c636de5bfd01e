"""Helpers for creating file source streams and running them with available-now or periodic triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from garoa.session import table_settings
from garoa.sources import files
from garoa.sources.tables import Table

# Cap the micro-batch size so that interrupting a backlog loses at most one batch of work.
BATCH_BYTES_SETTING = "spark.garoa.batchBytes"
BATCH_BYTES = 256 * 1024**3
BATCH_FILES_SETTING = "spark.garoa.batchFiles"
BATCH_FILES = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from ``*.parquet`` files under ``path`` recursively, reading each file once.

    Extra columns are ignored and missing columns are null. For column type changes, see :func:`stream_file_names`.
    """
    with table_settings(spark):
        return (
            _with_max_bytes_per_trigger(spark, _create_parquet_file_reader(spark))
            .schema(schema)
            .parquet(_to_glob_pattern(spark, path))
        )


def stream_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of each ``*.parquet`` file under ``path`` once, without opening it."""
    reader = _create_parquet_file_reader(spark).option(
        "maxFilesPerTrigger", spark.conf.get(BATCH_FILES_SETTING, str(BATCH_FILES))
    )
    with table_settings(spark):
        return reader.load(
            _to_glob_pattern(spark, path), "binaryFile", _BINARY_FILE_SCHEMA
        ).select("path", "length")


def stream_table(table: Table, schema: StructType, bounded: bool = True) -> DataFrame:
    """Stream rows appended to a table, limiting the micro-batch size if ``bounded`` is true."""
    # Spark moves partition columns to the end on discovery, which may happen after the stream has started.
    read_schema = StructType(
        sorted(schema, key=lambda field: field.name in table.partition_by)
    )
    reader = (
        _with_max_bytes_per_trigger(table.spark, _create_stream_reader(table.spark))
        if bounded
        else _create_stream_reader(table.spark)
    )
    with table_settings(table.spark):
        return reader.schema(read_schema).parquet(table.path).select(*schema.names)


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query and block until it has processed all data available at startup."""
    with table_settings(spark):
        writer.trigger(availableNow=True).start().awaitTermination()


def start_periodic_stream(
    spark: SparkSession, writer: DataStreamWriter, interval: str
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval`` (e.g. "1 minute") until stopped."""
    with table_settings(spark):
        return writer.trigger(processingTime=interval).start()


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark skips files more than a week older than the newest, such as restored or copied files.
    return spark.readStream.option("maxFileAge", "36500d")


def _create_parquet_file_reader(spark: SparkSession) -> DataStreamReader:
    return (
        _create_stream_reader(spark)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", True)
    )


def _with_max_bytes_per_trigger(
    spark: SparkSession, reader: DataStreamReader
) -> DataStreamReader:
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a missing path to a glob, since Spark rejects missing paths but waits for a glob to match."""
    if files.exists(spark, path) or files.glob_paths(spark, path):
        return path
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return f"{files.escape_glob(parent)}/{{{files.escape_glob(name)}}}"
