"""Extremes of temperature, precipitation, wind speed, gusts and solar radiation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
    year,
)

from garoa.functions.weather import EXTREMES, Extreme
from garoa.operators.skew import lookup_join
from garoa.schemas import DAILY_KEY, EXTREME_MEASURES, PLACE_COLUMNS, METADATA_COLUMNS
from garoa.workspace import materialize


def extreme_values(df: DataFrame, group_cols: Sequence[str] = ("data",)) -> DataFrame:
    """Aggregate the six extreme values by ``group_cols``, with one column per extreme label."""
    return df.groupBy(*group_cols).agg(
        *[extreme.best().alias(extreme.label) for extreme in EXTREMES]
    )


def find_extreme_rows(
    df: DataFrame, group_cols: Sequence[str] = ("data",)
) -> DataFrame:
    """Return each row once per group extreme it matches, adding ``tipo_extremo`` and ``valor``.

    Ties are kept; rows with a null in ``group_cols`` are dropped. The extremes are aggregated and
    joined back because a window would shuffle the whole table and put each day into one task.
    """
    df = df.dropna(subset=list(group_cols))
    extreme_structs = [
        when(col(extreme.measure) == col(extreme.label), _build_extreme_struct(extreme))
        for extreme in EXTREMES
    ]
    return _explode_findings(
        lookup_join(df, extreme_values(df, group_cols), group_cols),
        df.columns,
        extreme_structs,
    )


def daily_extremes(silver: DataFrame) -> DataFrame:
    """Build the published extremes table from the rows that match one of their day's six extremes."""
    return find_extreme_rows(
        silver.select(
            "data", "codigo_ibge", *PLACE_COLUMNS, *EXTREME_MEASURES, *METADATA_COLUMNS
        )
    )


def record_breaking_days(daily: DataFrame, min_history: int = 30) -> DataFrame:
    """Find days on which a location set a record high or low, given at least ``min_history`` earlier values."""
    history_window = (
        Window.partitionBy("codigo_ibge")
        .orderBy("data")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = daily.withColumns(
        {extreme.label: extreme.best().over(history_window) for extreme in EXTREMES}
    )

    def detect_new_record(extreme: Extreme) -> Column:
        previous_record = col(extreme.label)
        sets_record = coalesce(
            extreme.beats(previous_record), col(extreme.measure).isNotNull()
        )
        previous_record_date = F.max(when(sets_record, col("data"))).over(
            history_window
        )
        return when(
            extreme.beats(previous_record)
            & (count(extreme.measure).over(history_window) >= min_history),
            _build_extreme_struct(
                extreme,
                previous_record.alias("previous_value"),
                previous_record_date.alias("previous_day"),
            ),
        )

    new_records = history_df.select(
        *DAILY_KEY,
        *[detect_new_record(extreme).alias(extreme.label) for extreme in EXTREMES],
    )
    return _explode_findings(
        new_records, DAILY_KEY, [col(extreme.label) for extreme in EXTREMES]
    )


def leaderboard(daily: DataFrame) -> DataFrame:
    """Rank locations by the number of days per year on which they recorded each of their state's extremes."""
    observations = materialize(daily.select("uf", *DAILY_KEY, *EXTREME_MEASURES))
    is_dry_day = (col("tipo_extremo") == "chuva_maior") & (col("valor") <= 0)
    extreme_rows = find_extreme_rows(observations, ("uf", "data")).filter(~is_dry_day)
    wins = materialize(extreme_rows.select("uf", "data", "tipo_extremo", "codigo_ibge"))
    untied_wins = (
        wins.groupBy("uf", "data", "tipo_extremo")
        .agg(
            F.min("codigo_ibge").alias("codigo_ibge"), (count("*") == 1).alias("alone")
        )
        .filter("alone")
    )
    group_cols = ("uf", "ano", "tipo_extremo")
    win_counts = materialize(
        wins.unionByName(untied_wins, allowMissingColumns=True)
        .withColumn("ano", year("data"))
        .groupBy(*group_cols, "codigo_ibge")
        .agg(
            count_if(isnull("alone")).alias("days_won"),
            count("alone").alias("days_won_alone"),
        )
    )
    # Rank distinct scores instead of locations, which limits each window partition to 366 rows.
    score_counts = win_counts.groupBy(*group_cols, "days_won").count()
    higher_ranked_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(desc("days_won"))
    ) - col("count")
    ranks = score_counts.select(
        *group_cols, "days_won", (higher_ranked_count + 1).cast("int").alias("standing")
    )
    return lookup_join(win_counts, ranks, [*group_cols, "days_won"])


def _build_extreme_struct(extreme: Extreme, *extra_fields: Column) -> Column:
    return struct(
        lit(extreme.label).alias("tipo_extremo"),
        col(extreme.measure).alias("valor"),
        *extra_fields,
    )


def _explode_findings(
    df: DataFrame, keep_cols: Sequence[str], structs: Sequence[Column]
) -> DataFrame:
    """Explode the non-null ``structs`` into rows. Most input rows have none and are filtered out first."""
    filtered_df = df.filter(coalesce(*structs).isNotNull())
    exploded_df = filtered_df.select(
        *keep_cols, explode(array(*structs)).alias("_finding")
    )
    return exploded_df.filter(col("_finding").isNotNull()).select(
        *keep_cols, "_finding.*"
    )
