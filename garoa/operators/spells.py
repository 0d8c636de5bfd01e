"""Heat waves, dry spells and soil water balance from each location's deduplicated daily history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from garoa.operators.runs import with_run_id


def heat_waves(
    daily_df: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days above the location's ``percentile`` of daily maxima."""
    location_window = Window.partitionBy("codigo_ibge")
    ranked_df = daily_df.dropna(subset="temp_max_c").withColumns(
        {
            "at_or_below": count("*").over(location_window.orderBy("temp_max_c")),
            "days": count("*").over(location_window),
        }
    )
    reaches_percentile = col("at_or_below") * 100 >= col("days") * percentile
    threshold = F.min(when(reaches_percentile, col("temp_max_c"))).over(location_window)
    hot_days_df = ranked_df.withColumn("threshold_c", threshold).filter(
        "temp_max_c > threshold_c"
    )
    return (
        with_run_id(hot_days_df, ["codigo_ibge"], unix_date("data"))
        .groupBy("codigo_ibge", "run")
        .agg(
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.min("threshold_c").alias("threshold_c"),
            F.max("temp_max_c").alias("peak_c"),
            F.sum(col("temp_max_c") - col("threshold_c")).alias("excess_c"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def dry_spells(daily_df: DataFrame) -> DataFrame:
    """Return each location's dry spell count, longest spell (earliest on ties) and current spell length."""
    dry_date = when(col("chuva_mm") <= 0, col("data"))
    cumulative_window = Window.partitionBy("codigo_ibge").orderBy("data")
    # Gaps and islands: the date minus the running count of dry days is constant within a spell.
    spell_id = unix_date(dry_date) - count(dry_date).over(cumulative_window)
    spells_df = (
        daily_df.withColumn("spell", spell_id)
        .groupBy("codigo_ibge", "spell")
        .agg(
            count(dry_date).cast("int").alias("days"),
            F.min(dry_date).alias("first_day"),
            F.max(dry_date).alias("last_day"),
            F.max("data").alias("last_seen"),
        )
    )
    ranking_key = struct("days", -unix_date("first_day"))
    return spells_df.groupBy("codigo_ibge").agg(
        count("spell").alias("spell_count"),
        F.max("days").alias("longest_days"),
        max_by("first_day", ranking_key).alias("longest_first_day"),
        max_by("last_day", ranking_key).alias("longest_last_day"),
        max_by("days", "last_seen").alias("current_days"),
    )


def soil_water_balance(
    daily_df: DataFrame, capacity_mm: float = 100.0, evaporation_mm_per_mj: float = 0.22
) -> DataFrame:
    """Compute the daily soil water balance with a bucket model that starts at full capacity.

    Each day adds precipitation, subtracts solar evaporation and clamps storage to ``[0, capacity_mm]``, so a
    cumulative sum does not apply. However, any sequence of days composes into one add-then-clamp step, bounded
    by the results of starting empty and starting full. Each month is reduced to its net gain and those two
    bounds. Folding the prior months gives a month's opening storage, from which its daily values are computed.
    """
    zero = lit(0.0)
    capacity = lit(float(capacity_mm))

    def apply_daily_gains(days: Column, initial_storage: Column) -> Column:
        return aggregate(
            days,
            initial_storage,
            lambda acc, day: _clamp(acc + day["gain"], zero, capacity),
        )

    net_gain = col("precipitacao_total_mm") - evaporation_mm_per_mj * col(
        "radiacao_solar_mj_m2"
    )
    monthly_df = (
        daily_df.filter("precipitacao_total_mm >= 0 AND radiacao_solar_mj_m2 >= 0")
        .select(
            "codigo_ibge",
            trunc("data", "month").alias("month"),
            struct("data", net_gain.alias("gain")).alias("day"),
        )
        .repartition("codigo_ibge")
        .groupBy("codigo_ibge", "month")
        .agg(sort_array(collect_list("day")).alias("days"))
    )
    monthly_transition = struct(
        aggregate("days", zero, lambda acc, day: acc + day["gain"]).alias("gain"),
        apply_daily_gains(col("days"), zero).alias("least"),
        apply_daily_gains(col("days"), capacity).alias("most"),
    )
    prior_months_window = (
        Window.partitionBy("codigo_ibge")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_storage = aggregate(
        "effects",
        capacity,
        lambda acc, month: _clamp(acc + month["gain"], month["least"], month["most"]),
    )
    balance_df = (
        monthly_df.withColumn(
            "effects", collect_list(monthly_transition).over(prior_months_window)
        )
        .withColumn("opening", opening_storage)
        .select(
            "codigo_ibge", "opening", "days", posexplode("days").alias("index", "day")
        )
        .withColumn(
            "balance",
            apply_daily_gains(F.slice("days", 1, col("index")), col("opening"))
            + col("day.gain"),
        )
    )
    return balance_df.select(
        "codigo_ibge",
        "day.data",
        _clamp(col("balance"), zero, capacity).alias("store_mm"),
        greatest(col("balance") - capacity, zero).alias("surplus_mm"),
        greatest(zero - col("balance"), zero).alias("deficit_mm"),
    )


def _clamp(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    return least(greatest(value, lower_bound), upper_bound)
