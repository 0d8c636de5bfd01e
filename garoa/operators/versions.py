"""Version history and change detection for re-ingested daily observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from garoa.functions.clock import calendar_parts
from garoa.operators.latest import DAILY_PRECEDENCE, greatest_per_key, has_daily_key
from garoa.operators.skew import (
    MAX_GROUP_ROWS,
    lookup_join,
    split_into_overlapping_blocks,
    process_by_group_size,
    with_global_position,
)
from garoa.schemas import DAILY_KEY, DAILY_VALUES, MONTH_COLUMNS, SILVER_DAILY

_VERSION_KEY = (*DAILY_KEY, "valid_from")


def version_history(
    typed_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval for each version of an observation.

    Re-ingesting unchanged values does not create a new version. An observation ingested more than
    ``max_group_rows`` times is processed in blocks, with the same result.
    """
    rows = (
        typed_df.filter(has_daily_key())
        .withColumnRenamed("ingested_at", "valid_from")
        .select(*_VERSION_KEY, *DAILY_VALUES)
    )
    return process_by_group_size(
        rows, DAILY_KEY, max_group_rows, _build_history_by_key, _build_history_in_blocks
    )


def _build_history_by_key(rows: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(*DAILY_KEY).orderBy("valid_from")
    deduplicated_df = _deduplicate_landings(rows.repartition(*DAILY_KEY))
    versions_df = _with_change_flag(deduplicated_df, key_window).filter("changed")
    version_cols = {
        "version_no": row_number().over(key_window),
        "valid_to": lead("valid_from").over(key_window),
    }
    return _select_output_columns(versions_df.withColumns(version_cols))


def _build_history_in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    block_window = Window.partitionBy("block", *DAILY_KEY).orderBy("position")
    input_blocks_df = split_into_overlapping_blocks(
        with_global_position(_deduplicate_landings(rows), _VERSION_KEY),
        block_rows,
        before=1,
    )
    changes_df = _with_change_flag(input_blocks_df, block_window).filter(
        "changed AND block = home"
    )
    versions_df = with_global_position(changes_df.select(*rows.columns), _VERSION_KEY)

    first_positions_df = versions_df.groupBy(*DAILY_KEY).agg(
        F.min("position").alias("first")
    )
    version_blocks_df = split_into_overlapping_blocks(
        lookup_join(versions_df, first_positions_df, DAILY_KEY), block_rows, after=1
    )
    version_cols = {
        "version_no": (col("position") - col("first") + 1).cast("int"),
        "valid_to": lead("valid_from").over(block_window),
    }
    return _select_output_columns(
        version_blocks_df.withColumns(version_cols).filter("block = home")
    )


def _deduplicate_landings(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, _VERSION_KEY, DAILY_VALUES)


def _with_change_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
    values = struct(*DAILY_VALUES)
    return df.withColumn("changed", ~values.eqNullSafe(lag(values).over(window)))


def _select_output_columns(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        *DAILY_KEY, "version_no", *DAILY_VALUES, "valid_from", "valid_to"
    )


def before_and_after(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version per location and date ``before`` and ``after`` merging the incoming typed rows."""
    version = struct(*DAILY_PRECEDENCE).alias("version")
    current_versions_df = current.select(*DAILY_KEY, version, lit(True).alias("known"))
    incoming_versions_df = incoming.filter(has_daily_key()).select(
        *DAILY_KEY, version, lit(False).alias("known")
    )
    return (
        current_versions_df.unionByName(incoming_versions_df)
        .groupBy(*DAILY_KEY)
        .agg(
            F.max(when(col("known"), col("version"))).alias("before"),
            F.max("version").alias("after"),
        )
        .withColumns(calendar_parts("data"))
    )


def select_after_image(changes_df: DataFrame) -> DataFrame:
    """Select the ``after`` image from :func:`before_and_after` output, using the silver schema."""
    return changes_df.select(*DAILY_KEY, *MONTH_COLUMNS, "dia", "after.*").select(
        *SILVER_DAILY.names
    )


def restated_months(changes_df: DataFrame) -> DataFrame:
    """Return the location-months in :func:`before_and_after` output with added or revised days, with rain totals."""
    before, after = (
        struct(*[f"{image}.{name}" for name in DAILY_VALUES])
        for image in ("before", "after")
    )
    monthly_df = changes_df.groupBy("codigo_ibge", *MONTH_COLUMNS).agg(
        count_if(isnull("before")).alias("days_added"),
        count_if(isnotnull("before") & (before != after)).alias("days_revised"),
        zeroifnull(F.sum("before.chuva_mm")).alias("rain_before_mm"),
        zeroifnull(F.sum("after.chuva_mm")).alias("rain_after_mm"),
    )
    return monthly_df.filter("days_added + days_revised > 0")
