"""Jobs that maintain the raw zone, the location table and the deduplicated observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from garoa.grains import DAILY, HOURLY
from garoa.operators import latest, locations, refine, versions
from garoa.plans.defaults import FIRST_LOAD_UNTIL
from garoa.schemas import HOURLY_COLUMNS, HOURLY_MEASURES, PLACE_COLUMNS
from garoa.sources import catalog
from garoa.sources.daily_store import DailyStore
from garoa.sources.dataset import Dataset
from garoa.sources.drift import union_layouts
from garoa.sources.location_list import LocationStore
from garoa.sources.raw_zone import RawZone
from garoa.sources.tables import Table
from garoa.streaming.replay import split_into_batches
from garoa.workspace import unique_folder_path

SNAPSHOT_TABLE = "raw.clima_diario_snapshot"


def raw_snapshot_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10, out: str | None = None
) -> DataFrame:
    """Store all raw daily rows as the table ``raw.clima_diario_snapshot`` and show a few, with its size."""
    table = Table(
        spark, f"{out or unique_folder_path(spark, 'snapshot')}/clima_diario_snapshot"
    )
    snapshot_df = table.store(Dataset(spark, data_dir).raw(DAILY))
    namespace = catalog.scratch_namespace(spark, [SNAPSHOT_TABLE])
    catalog.register(
        table,
        SNAPSHOT_TABLE,
        snapshot_df.schema,
        "Copy of the raw daily rows",
        "raw",
        namespace,
    )
    return snapshot_df.limit(num_rows).withColumn(
        "snapshot_rows", lit(snapshot_df.count()).cast("long")
    )


def raw_zone_replace_days(
    spark: SparkSession, data_dir: str, num_batches: int = 2, out: str | None = None
) -> DataFrame:
    """Rebuild the hourly raw zone from its ingestion log. Full-day loads overwrite their day; replays are appended."""
    raw_zone = RawZone(spark, out or unique_folder_path(spark, "raw-zone"), HOURLY)
    if raw_zone.exists():
        raise FileExistsError(
            f"{raw_zone.path} is in use; the log's replays would be added to it a second time"
        )
    for batch_df in split_into_batches(
        Dataset(spark, data_dir).raw(HOURLY), "landed_at", num_batches
    ):
        raw_zone.apply_landings(batch_df)
    return raw_zone.read()


def raw_drift_union(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write standard and schema-drifted daily rows with a merged schema that preserves the added columns."""
    dataset = Dataset(spark, data_dir)
    merged_df = union_layouts(
        {"standard": dataset.raw(DAILY), "drifted": dataset.drifted_daily()},
        DAILY.raw_schema,
    )
    return Table(
        spark,
        f"{out or unique_folder_path(spark, 'drift')}/all_layouts",
        ("data_referencia",),
    ).store(merged_df)


def location_list_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the semicolon-delimited location list and quarantine malformed lines with a rejection reason."""
    return LocationStore(spark, out or unique_folder_path(spark, "locations")).validate(
        Dataset(spark, data_dir).list_lines()
    )


def location_list_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the revised list into a stored copy of the location table and return the outcome for each code."""
    dataset = Dataset(spark, data_dir)
    store = LocationStore(spark, out or unique_folder_path(spark, "locations"))
    if not store.version():
        store.save(dataset.locations())
    return store.upsert(dataset.list_lines())


def hourly_attach_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich hourly readings with location codes, disambiguating municipalities that share a name."""
    dataset = Dataset(spark, data_dir)
    places_df = refine.normalize_places(
        dataset.raw(HOURLY).select(*PLACE_COLUMNS).distinct(), [], dataset.state_codes
    )
    matches_df = locations.match_places(
        places_df, dataset.locations(), dataset.state_codes
    )
    return locations.attach_codes(
        dataset.hourly(*HOURLY_MEASURES).select(*HOURLY_COLUMNS), matches_df
    )


def daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per location and date, leaving missing measures null."""
    return latest.deduplicate_daily(Dataset(spark, data_dir).typed_daily())


def hourly_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per place and hour, leaving missing measures null."""
    return latest.deduplicate_hourly(Dataset(spark, data_dir).typed_hourly())


def daily_version_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each version of a daily observation with its validity interval (SCD Type 2)."""
    history_df = versions.version_history(Dataset(spark, data_dir).typed_daily())
    return Table(
        spark, f"{out or unique_folder_path(spark, 'versions')}/daily_versions"
    ).store(history_df)


def restate_late_months(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
    out: str | None = None,
) -> DataFrame:
    """Run an initial load, merge the late-arriving rows into it and return the restated months."""
    typed_df = Dataset(spark, data_dir).typed_daily()
    store = DailyStore(
        spark, f"{out or unique_folder_path(spark, 'restatement')}/daily"
    )
    is_initial_load = col("ingested_at") < first_load_until
    store.load(typed_df.filter(is_initial_load))
    return store.merge(typed_df.filter(~is_initial_load))
