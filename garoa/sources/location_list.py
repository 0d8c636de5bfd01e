"""Read location lists from text files and upsert them into the stored location table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from garoa.operators.locations import upsert_locations, parse_location_list
from garoa.operators.skew import with_global_position
from garoa.schemas import LIST_LINES, LOCATIONS, STRING, struct_of
from garoa.sources import files
from garoa.sources.tables import Table
from garoa.workspace import materialize

REJECTED_LINES = struct_of(LIST_LINES, reject_reason=STRING)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory's files in name order, as ``line_no`` and ``line``. The path must exist."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("order_read"),
        col("value").alias("line"),
    )
    numbered_df = with_global_position(
        lines_df, ("file_path", "file_block_start", "order_read")
    )
    return numbered_df.select((col("position") + 1).alias("line_no"), "line")


class LocationStore:
    """A versioned location table under ``root``, with the rejected lines from the most recent list.

    Every change is written as a new version, so an interrupted merge leaves the previous version in use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/locations"
        self._rejected = Table(spark, f"{self._folder}/rejected_lines")

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        success_markers = files.glob_paths(
            self._spark, f"{files.escape_glob(self._folder)}/version=*/_SUCCESS"
        )
        return max(
            (
                int(path.split("/")[-2].removeprefix("version="))
                for path in success_markers
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read the current locations. Raise if no list is stored, so the collector does not run without locations."""
        version = self.version()
        if not version:
            raise FileNotFoundError(
                f"no location list has been stored in {self._folder}"
            )
        return self._table(version).read(LOCATIONS)

    def save(self, locations_df: DataFrame) -> None:
        """Write ``locations_df`` as a new version of the table."""
        self._table(self.version() + 1).replace(locations_df.select(*LOCATIONS.names))

    def rejected(self) -> DataFrame:
        """Read the rejected lines from the most recently validated list."""
        return self._rejected.read(REJECTED_LINES)

    def validate(self, lines_df: DataFrame) -> DataFrame:
        """Parse a list and store its rejected lines with their text and rejection reason."""
        parsed_df = materialize(parse_location_list(lines_df))
        self._rejected.replace(
            parsed_df.dropna(subset="reject_reason")[REJECTED_LINES.names]
        )
        return parsed_df.drop("line")

    def upsert(self, lines_df: DataFrame) -> DataFrame:
        """Upsert a list's valid lines into the table and return every location with its ``merge_action``."""
        merged_df = materialize(
            upsert_locations(
                self._table(self.version()).read(LOCATIONS), self.validate(lines_df)
            )
        )
        self.save(merged_df)
        return merged_df

    def _table(self, version: int) -> Table:
        return Table(self._spark, f"{self._folder}/version={version}")
