"""Tables maintained from a stream of typed hourly rows, partitioned by local date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    floor,
    lit,
    timestamp_add,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from garoa import schemas
from garoa.functions.clock import to_local_time, to_epoch_hour
from garoa.operators import latest, rainfall
from garoa.operators.hourly import aggregate_state_windows
from garoa.schemas import (
    DATE,
    DOUBLE,
    HOURLY_COLUMNS,
    LOCAL_TIME,
    LONG,
    PLACES,
    STRING,
    struct_of,
)
from garoa.sources.tables import Partition, Table
from garoa.streaming.maintained import (
    MaintainedTable,
    State,
    StatefulTable,
    fold_in_ranges,
)
from garoa.workspace import materialize

DAY_PARTITION_SCHEMA = struct_of(data=DATE)

# The ordering columns that determine which version's precipitation and temperature are kept.
_RAIN_PRECEDENCE = latest.HOURLY_PRECEDENCE[
    : latest.HOURLY_PRECEDENCE.index("precipitacao_mm") + 1
]
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


class DistinctReadings(MaintainedTable):
    """Deduplicated readings. Exact duplicates are dropped however late they arrive, and revisions are kept.

    The output table doubles as the deduplication state. A streaming ``dropDuplicates`` would keep a second copy of
    every reading in state indefinitely, and would shuffle large volumes of duplicates without partial aggregation.
    """

    schema = StructType([schemas.SILVER_HOURLY[name] for name in HOURLY_COLUMNS])
    partitioning = DAY_PARTITION_SCHEMA
    rebalance = False

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        def with_seen_flag(df: DataFrame, seen: bool) -> DataFrame:
            return _with_day(df.select(*HOURLY_COLUMNS), "data_hora").withColumn(
                "seen", lit(seen)
            )

        def read_existing(days: set[Partition]) -> DataFrame:
            return with_seen_flag(self.table.read_partitions(days, self.schema), True)

        def deduplicate(df: DataFrame) -> DataFrame:
            grouped = _with_place_hash(df).groupBy(
                "data", "place_hash", *HOURLY_COLUMNS
            )
            return grouped.agg(bool_or("seen").alias("seen")).select(*df.columns)

        incoming_df = with_seen_flag(batch_df.dropna(subset="data_hora"), False)
        _, readings_df = fold_in_ranges(
            incoming_df,
            self.partitioning.names,
            read_existing,
            deduplicate,
            _day_and_place_keys(),
        )
        self.table.append_once(readings_df.filter("NOT seen").drop("seen"), batch_id)


class LatestHourlyReadings(StatefulTable):
    """A table whose state holds the latest temperature and precipitation per place and whole hour."""

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return _with_day(
            batch_df.filter(latest.is_whole_hour()).select(
                *schemas.HOURLY_KEY, *_RAIN_PRECEDENCE
            ),
            "data_hora",
        )

    def order(self) -> Sequence[str | Column]:
        return _day_and_place_keys()

    def fold(self, entries_df: DataFrame) -> DataFrame:
        key_columns = ("place_hash", "data", *schemas.HOURLY_KEY)
        return latest.greatest_per_key(
            _with_place_hash(entries_df), key_columns, _RAIN_PRECEDENCE
        ).drop("place_hash")


class StateWindows(LatestHourlyReadings):
    """Six-hour aggregates per state. Readings past the allowed lateness are excluded and sent to a quarantine table."""

    schema = struct_of(
        uf=STRING,
        window_start=LOCAL_TIME,
        reading_count=LONG,
        temp_mean_c=DOUBLE,
        temp_max_c=DOUBLE,
        wet_readings=LONG,
    )
    partitioning = DAY_PARTITION_SCHEMA
    allowed_lateness_hours = 72

    def late_rows(self) -> DataFrame:
        """Read the rows quarantined for exceeding the allowed lateness."""
        return Table(self.spark, f"{self.folder}/late").read(schemas.SILVER_HOURLY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Lateness is based on each row's ingestion time, so unlike a watermark it does not depend on batch order.
        deadline = timestamp_add("HOUR", lit(self.allowed_lateness_hours), "data_hora")
        is_late = to_local_time("ingested_at") > deadline
        readings_df = batch_df.filter(latest.is_whole_hour())
        Table(self.spark, f"{self.folder}/late").append_once(
            readings_df.filter(is_late), batch_id
        )
        super().update(readings_df.filter(~is_late), batch_id)

    def refresh(
        self, state: State, affected_partitions: set[Partition], batch_id: int
    ) -> None:
        self.table.replace_partitions(
            _with_day(
                aggregate_state_windows(state.read(affected_partitions)), "window_start"
            )
        )


class RainAlerts(LatestHourlyReadings):
    """Heavy rain alerts over sliding 24-hour windows. An alert is retracted if revisions lower its total."""

    schema = struct_of(
        PLACES,
        window_start=LOCAL_TIME,
        total_mm=DOUBLE,
        hour_count=LONG,
        peak_hour_mm=DOUBLE,
    )
    partitioning = DAY_PARTITION_SCHEMA

    def refresh(
        self, state: State, affected_partitions: set[Partition], batch_id: int
    ) -> None:
        # A window can span its start day and the following day.
        stale_days = _shift_days(affected_partitions, (-1, 0))
        alerts_df = rainfall.find_rain_alerts(
            _read_precipitation(state, _shift_days(stale_days, (0, 1)))
        )
        self.table.restate(
            stale_days,
            _filter_by_days(_with_day(alerts_df, "window_start"), stale_days),
        )


class RainEvents(LatestHourlyReadings):
    """Rain events per place, partitioned by start date. Late readings can merge, split or remove events."""

    schema = struct_of(
        PLACES,
        first_hour=LOCAL_TIME,
        last_hour=LOCAL_TIME,
        wet_hours=LONG,
        total_mm=DOUBLE,
        peak_hour_mm=DOUBLE,
    )
    partitioning = DAY_PARTITION_SCHEMA

    def refresh(
        self, state: State, affected_partitions: set[Partition], batch_id: int
    ) -> None:
        # Event duration is unbounded, so widen the date range until no affected event is truncated at its boundary.
        margin_days = 3
        while True:
            loaded_days = _shift_days(
                affected_partitions, range(-margin_days, margin_days + 1)
            )
            events_df = materialize(
                _with_day(
                    rainfall.find_rain_events(_read_precipitation(state, loaded_days)),
                    "first_hour",
                )
            )
            dependencies = _get_event_day_dependencies(events_df)
            stale_days = _shift_days(affected_partitions, (0, 1)) | {
                start
                for start, days in dependencies.items()
                if days & affected_partitions
            }
            required_days = stale_days.union(
                *[days for start, days in dependencies.items() if start in stale_days]
            )
            if not state.holding(required_days - loaded_days):
                break
            margin_days *= 2
        self.table.restate(stale_days, _filter_by_days(events_df, stale_days))


def _get_event_day_dependencies(
    events_df: DataFrame,
) -> dict[Partition, set[Partition]]:
    """Map each event start date to the days whose readings could belong to or extend its events."""
    start_offset = floor(
        (to_epoch_hour("first_hour") - rainfall.EVENT_GAP_HOURS) / 24
    ) - unix_date("data")
    end_offset = floor(
        (to_epoch_hour("last_hour") + rainfall.EVENT_GAP_HOURS) / 24
    ) - unix_date("data")
    offset_ranges = (
        events_df.groupBy("data").agg(F.min(start_offset), F.max(end_offset)).collect()
    )
    return {
        (day,): _shift_days([(day,)], range(start, end + 1))
        for day, start, end in offset_ranges
    }


def _read_precipitation(state: State, days: Iterable[Partition]) -> DataFrame:
    return state.read(days).select(*schemas.HOURLY_KEY, "precipitacao_mm")


def _day_and_place_keys() -> Sequence[str | Column]:
    return ("data", xxhash64(*schemas.PLACE_COLUMNS))


def _with_place_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("place_hash", xxhash64(*schemas.PLACE_COLUMNS))


def _with_day(df: DataFrame, local_time_column: str) -> DataFrame:
    return df.withColumn("data", to_date(local_time_column))


def _filter_by_days(df: DataFrame, days: Iterable[Partition]) -> DataFrame:
    return df.filter(
        unix_date("data").isin([day.toordinal() - _EPOCH_ORDINAL for (day,) in days])
    )


def _shift_days(days: Iterable[Partition], offsets: Sequence[int]) -> set[Partition]:
    ordinals = {day.toordinal() + offset for (day,) in days for offset in offsets}
    return {
        (date.fromordinal(ordinal),)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
