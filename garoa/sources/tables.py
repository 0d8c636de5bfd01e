"""Parquet tables with full-table and partition-level reads and writes, and idempotent batch appends."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from garoa.session import split_bytes, table_settings
from garoa.sources import files
from garoa.workspace import materialize

Partition = tuple
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sorted input yields about one file per task plus one per partition. Up to this multiple is cheaper than a shuffle.
_MAX_SCATTER = 4


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, optionally partitioned by calendar columns.

    Rows are rebalanced on the partition columns before a write, which limits the file count and spreads a skewed
    partition across many tasks. Disable ``rebalance`` for input that is already clustered by partition.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    compression: str = "snappy"
    max_file_rows: int | None = None

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows with columns in ``schema`` order. Return an empty DataFrame if the table does not exist."""
        return self._load([self.path], schema)

    def read_partitions(
        self, partitions: Iterable[Partition], schema: StructType
    ) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._load(
            [self.folder_of(partition) for partition in partitions], schema
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._save(df, "append")

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` idempotently under a monotonically increasing ``batch_id``, such as a micro-batch ID.

        Files are written to one of two hidden staging directories, a marker records the batch ID and directory, and
        the files are then moved into place. A retry only moves the remaining files and does not evaluate ``df``.
        """
        spark = self.spark
        staging_dir = f"{self.path}/_incoming"
        marker_prefix = f"{self.path}/_appended"
        markers = files.glob_paths(spark, f"{files.escape_glob(marker_prefix)}-*")
        last_batch_id, slot = (
            map(int, markers[0].split("-")[-2:]) if markers else (-1, 1)
        )
        if last_batch_id < batch_id:
            slot = 1 - slot
            replace(self, path=f"{staging_dir}/{slot}").replace(df)
            if markers:
                files.rename(spark, markers[0], f"{marker_prefix}-{batch_id}-{slot}")
            else:
                files.make_folder(spark, f"{marker_prefix}-{batch_id}-{slot}")
        depth = len(self.partition_by)
        for staged_path in files.glob_paths(
            spark, f"{files.escape_glob(staging_dir)}/{slot}/{'*/' * depth}*.parquet"
        ):
            *partition_dirs, file_name = staged_path.split("/")[-depth - 1 :]
            target_dir = "/".join([self.path, *partition_dirs])
            files.make_folder(spark, target_dir)
            files.rename(spark, staged_path, f"{target_dir}/{file_name}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._save(df, "overwrite", partitionOverwriteMode="static")

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.replace(df)
        return self.read(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._save(df, "overwrite", partitionOverwriteMode="dynamic")

    def restate(self, partitions: Iterable[Partition], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that have no rows in it."""
        df = materialize(df)
        populated_partitions = self.partitions_in(df)
        if populated_partitions:
            self.replace_partitions(df)
        empty_df = empty_dataframe(self.spark, df.drop(*self.partition_by).schema)
        for partition in set(partitions) - populated_partitions:
            partition_table = Table(self.spark, self.folder_of(partition))
            if partition_table.exists():
                partition_table.replace(empty_df)

    def partitions_in(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df``. Calendar partitioning keeps the result bounded."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def suited_to(self, df: DataFrame) -> Table:
        """Return a copy of this table that rebalances only if writing ``df`` as is would create too many files."""
        with table_settings(df.sparkSession):
            layout_df = df.select(
                spark_partition_id().alias("task"),
                struct(*self.partition_by).alias("partition"),
            )
            count_exprs = (
                count("*"),
                count_distinct("task"),
                count_distinct("partition"),
            )
            num_files, num_tasks, num_partitions = (
                layout_df.distinct().agg(*count_exprs).first()
            )
        return replace(
            self, rebalance=num_files > _MAX_SCATTER * (num_tasks + num_partitions)
        )

    def file_options(self) -> dict[str, str]:
        """Return the Parquet writer options. Row groups are capped at the split size, as tasks cannot share one."""
        options = {
            "compression": self.compression,
            "parquet.block.size": str(split_bytes(self.spark)),
        }
        return (
            {**options, "maxRecordsPerFile": str(self.max_file_rows)}
            if self.max_file_rows
            else options
        )

    def folder_of(self, partition: Partition) -> str:
        """Return a partition's directory, given the values of the leading partition columns."""
        values = [NULL_PARTITION if value is None else value for value in partition]
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return empty_dataframe(self.spark, schema)
        with table_settings(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)[schema.names]
            )

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        with table_settings(df.sparkSession):
            df.write.save(
                self.path,
                "parquet",
                mode,
                list(self.partition_by),
                **self.file_options(),
                **options,
            )


def in_partitions(columns: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Return a non-null, partition-pruning predicate matching integer or date ``columns`` against ``partitions``."""
    partition_key = concat_ws(
        "/", *[coalesce(col(name).cast("string"), lit(str(None))) for name in columns]
    )
    return partition_key.isin(
        ["/".join(map(str, partition)) for partition in partitions]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )
