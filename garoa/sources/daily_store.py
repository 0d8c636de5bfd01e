"""A month-partitioned table of the latest daily observations, updated by batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import latest, versions
from garoa.schemas import MONTH_COLUMNS, SILVER_DAILY
from garoa.session import table_settings
from garoa.sources import files
from garoa.sources.tables import Partition, Table, in_partitions
from garoa.workspace import materialize


class DailyStore:
    """A table with one row per location and date, using the silver schema with nulls for missing measures.

    A merge backs up the affected month partitions before overwriting them. Until it commits, reads use the backup
    and the next merge starts by restoring it, so an interrupted merge has no visible effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(spark, path, MONTH_COLUMNS)
        self._saved_rows = Table(spark, f"{path}/_undo/rows")
        self._saved_months = Table(spark, f"{path}/_undo/months")
        self._merging, self._merged = (
            f"{self._saved_months.path}/_{stage}" for stage in ("merging", "merged")
        )

    def read(self) -> DataFrame:
        """Read the committed observations."""
        df = self.table.read(SILVER_DAILY)
        if months := self._unfinished_months():
            return df.filter(~in_partitions(MONTH_COLUMNS, months)).unionByName(
                self._saved_rows.read(SILVER_DAILY)
            )
        return df

    def load(self, typed_df: DataFrame) -> None:
        """Overwrite the table with the latest version of each observation in ``typed_df``."""
        self.table.replace(latest.deduplicate_daily(typed_df))

    def merge(self, typed_df: DataFrame) -> DataFrame:
        """Upsert late and re-ingested rows, rewriting only their months. Return the location-months that changed."""
        if files.exists(self.spark, self._merging):
            self.table.restate(
                self._unfinished_months(), self._saved_rows.read(SILVER_DAILY)
            )
            files.rename(self.spark, self._merging, self._merged)

        months_df = self._saved_months.store(
            typed_df.filter(latest.has_daily_key()).select(*MONTH_COLUMNS).distinct()
        )
        backup_df = self._saved_rows.store(
            self.table.read_partitions(
                self.table.partitions_in(months_df), SILVER_DAILY
            )
        )
        with table_settings(self.spark):
            changes_df = materialize(versions.before_and_after(backup_df, typed_df))
        files.make_folder(self.spark, self._merging)
        self.table.replace_partitions(versions.select_after_image(changes_df))
        files.rename(self.spark, self._merging, self._merged)
        return versions.restated_months(changes_df)

    def _unfinished_months(self) -> set[Partition]:
        if not files.exists(self.spark, self._merging):
            return set()
        return self.table.partitions_in(self._saved_months.read(SILVER_DAILY))
