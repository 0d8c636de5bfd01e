"""Jobs that detect invalid, missing or inconsistent data in the ingested rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from garoa.grains import DAILY, HOURLY
from garoa.operators import coverage, locations, quality, refine, sketches
from garoa.schemas import DAILY_MEASURES, HOURLY_MEASURES, PLACE_COLUMNS
from garoa.sources.dataset import Dataset
from garoa.sources.tables import Table
from garoa.workspace import unique_folder_path, run_concurrently


def daily_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split raw daily rows into accepted and quarantine tables; return quarantined rows with their rule violations."""
    dataset = Dataset(spark, data_dir)
    output_dir = out or unique_folder_path(spark, "quarantine")
    checked_df = quality.with_rule_violations(
        dataset.raw(DAILY), quality.daily_rules(dataset.state_codes)
    )
    is_valid = col("broken_rules") == ""
    _, quarantined_df = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/accepted").replace(
            checked_df.filter(is_valid).drop("broken_rules")
        ),
        lambda: Table(spark, f"{output_dir}/quarantine").store(
            checked_df.filter(~is_valid)
        ),
    )
    return quarantined_df


def recover_unkeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the requests to retry for daily rows that lack a location code or a parseable date."""
    dataset = Dataset(spark, data_dir)
    return locations.count_missing_keys_by_request(
        dataset.raw(DAILY), dataset.locations()
    )


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how zero-filling nulls in the silver layer biases each daily measure, by state and month."""
    return quality.zero_fill_impact(Dataset(spark, data_dir).typed_daily())


def unmapped_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state names that map to null in the silver layer and suggest the most likely match."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unmapped_state_names(
        dataset.raw(DAILY), dataset.raw(HOURLY), dataset.state_codes
    )


def daily_hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily observation with the hourly readings for the same place and date."""
    dataset = Dataset(spark, data_dir)
    daily_df = dataset.daily(
        *PLACE_COLUMNS, "temp_max_c", "temp_min_c", "precipitacao_total_mm"
    )
    return quality.reconcile_grains(
        daily_df, dataset.hourly("temperatura_c", "precipitacao_mm")
    )


def wind_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether hourly wind speed, labelled m/s, is actually in km/h like daily wind speed."""
    dataset = Dataset(spark, data_dir)
    return quality.infer_wind_units(
        dataset.daily(*PLACE_COLUMNS, "vento_velocidade_max_kmh"),
        dataset.hourly("velocidade_vento_ms"),
    )


def location_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed location's daily high-water mark, flagging those that lag or were never ingested."""
    dataset = Dataset(spark, data_dir)
    return coverage.high_water_marks(dataset.locations(), dataset.daily("ingested_at"))


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges to backfill in each location's daily history."""
    return coverage.missing_day_ranges(Dataset(spark, data_dir).daily(*DAILY_MEASURES))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped days, duplicate ingestions, replays and late-arriving rows per grain and date partition."""
    dataset = Dataset(spark, data_dir)
    return coverage.landing_audit(dataset.raw(DAILY), dataset.raw(HOURLY))


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of complete hours out of 24 and the longest gap per place and date."""
    return coverage.hourly_completeness(
        Dataset(spark, data_dir).hourly(*HOURLY_MEASURES)
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of places and readings per day, per month and overall."""
    return sketches.distinct_coverage(Dataset(spark, data_dir).typed_hourly())


def approx_most_relanded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places that dominate a date partition of hourly data because of duplicate ingestions."""
    dataset = Dataset(spark, data_dir)
    return sketches.find_frequent_places(
        refine.normalize_places(
            dataset.raw(HOURLY), ["data_referencia"], dataset.state_codes
        )
    )
