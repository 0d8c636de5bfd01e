"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    dayofmonth,
    explode,
    hour,
    lit,
    month,
    sequence,
    timestamp_add,
    to_date,
    transform,
    unix_date,
    unix_micros,
    when,
    year,
)

LOCAL_ZONE = "America/Sao_Paulo"


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. A reversed range is empty."""

    first: date
    last: date

    def days(self) -> list[date]:
        """Return the dates in ascending order."""
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per date."""
        return explode(date_range(lit(self.first), lit(self.last)))


def yesterday(now: datetime, zone: str = LOCAL_ZONE) -> date:
    """Return the last complete day in ``zone`` as of ``now``."""
    if now.tzinfo is None:
        raise ValueError("the clock must carry a time zone")
    return now.astimezone(ZoneInfo(zone)).date() - timedelta(days=1)


def calendar_parts(time_col: str) -> dict[str, Column]:
    """Extract the ``ano``, ``mes`` and ``dia`` columns from a date or local timestamp."""
    return {"ano": year(time_col), "mes": month(time_col), "dia": dayofmonth(time_col)}


def to_epoch_hour(time_col: str) -> Column:
    """Convert a local timestamp to whole hours since 1970-01-01 00:00, treating every day as 24 hours."""
    return unix_date(to_date(time_col)) * 24 + hour(time_col)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour from :func:`to_epoch_hour` back to a local timestamp."""
    return timestamp_add("HOUR", epoch_hour, _epoch())


def to_local_time(time_col: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``."""
    utc = timestamp_add("MICROSECOND", unix_micros(time_col), _epoch())
    return convert_timezone(lit("UTC"), lit(zone), utc)


def date_range(first: Column, last: Column) -> Column:
    """Return the dates from ``first`` to ``last`` inclusive. A reversed range returns null, not a descending array."""
    days = sequence(unix_date(first), unix_date(last))
    return when(first <= last, transform(days, date_from_unix_date))


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")
