"""Readers for a dataset: a directory holding the collector's tables as ``<name>.parquet`` files or directories."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from garoa import schemas
from garoa.grains import DAILY, HOURLY, Grain
from garoa.operators import latest, refine
from garoa.session import with_small_splits
from garoa.sources import files
from garoa.sources.tables import empty_dataframe

MAX_STATES = 1000


@dataclass(frozen=True)
class Dataset:
    """Typed access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path_of(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def raw_path(self, grain: Grain) -> str:
        """Return the path of a grain's landing log."""
        return self.path_of(f"raw_{grain.name}")

    def raw(self, grain: Grain) -> DataFrame:
        """Read a grain's full landing log, including superseded rows."""
        # A scan uses the split settings of the session that created it. The union rebinds it to the caller's session.
        log_df = (
            with_small_splits(self.spark)
            .read.schema(grain.raw_schema)
            .parquet(self.raw_path(grain))
        )
        return empty_dataframe(self.spark, log_df.schema).unionByName(log_df)

    def drifted_daily(self) -> DataFrame:
        """Read schema-drifted daily rows from another collector version, inferring their schema."""
        return self.spark.read.parquet(self.path_of("raw_diario_drift"))

    def daily_paths_with_drift(self) -> str:
        """Return a glob pattern matching both the daily landing log and the schema-drifted table."""
        return f"{files.escape_glob(str(self.folder).rstrip('/'))}/{{raw_diario,raw_diario_drift}}.parquet"

    def locations(self) -> DataFrame:
        """Read the current location list, raising an error if it is missing."""
        return self._read("municipios", schemas.LOCATIONS)

    def list_lines(self) -> DataFrame:
        """Read the numbered text lines of a revised location list."""
        return self._read("municipios_csv", schemas.LIST_LINES)

    def calls(self) -> DataFrame:
        """Read the weather API call log."""
        return self._read("api_calls", schemas.API_CALLS)

    def runs(self) -> DataFrame:
        """Read the collector's run history, including the saved last-run markers."""
        return self._read("collector_runs", schemas.RUNS)

    @property
    def state_codes(self) -> dict[str, str]:
        """Mapping of state name to state code."""
        return {state.nome_uf: state.uf for state in self._states}

    @property
    def state_regions(self) -> dict[str, str]:
        """Mapping of state code to region."""
        return {state.uf: state.regiao for state in self._states}

    def typed_daily(self) -> DataFrame:
        """Return all daily rows with typed columns and nulls for missing measures."""
        return refine.type_daily(self.raw(DAILY), self.state_codes)

    def typed_hourly(self) -> DataFrame:
        """Return all hourly rows with typed columns and nulls for missing measures."""
        return refine.type_hourly(self.raw(HOURLY), self.state_codes)

    def daily(self, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of the latest version of each daily observation."""
        state_codes = self.state_codes if "uf" in columns else {}
        return latest.get_latest_daily_values(
            refine.type_daily(self.raw(DAILY), state_codes), columns
        )

    def hourly(self, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of the latest version of each hourly reading."""
        return latest.get_latest_hourly_values(self.typed_hourly(), columns)

    @cached_property
    def _states(self) -> list[Row]:
        states = self._read("estados", schemas.STATES).take(MAX_STATES + 1)
        if len(states) > MAX_STATES:
            raise ValueError(
                f"{self.path_of('estados')} has too many rows to be a state table"
            )
        return states

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(name))
