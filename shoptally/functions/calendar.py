"""Local business days of the stores.

Instants are stored in UTC; a store's business day is the calendar date in
its zone. Filters are placed on the raw instant column, so Parquet statistics
can skip row groups; the local day is derived only for grouping.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Asia/Colombo"


def local_day(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in the stores' zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(col, tz))


def local_month(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """First day of the local month of an instant."""
    return F.trunc(local_day(ts, tz), "month")


def as_utc(instant: datetime) -> datetime:
    if instant.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    return instant.astimezone(timezone.utc)


def day_start(day: date, tz: str = DEFAULT_TZ) -> datetime:
    """The UTC instant at which a local day begins."""
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).astimezone(timezone.utc)


def local_date_of(instant: datetime, tz: str = DEFAULT_TZ) -> date:
    return as_utc(instant).astimezone(ZoneInfo(tz)).date()


def day_bounds(start: date, end: date, tz: str = DEFAULT_TZ) -> tuple[datetime, datetime]:
    """Half-open UTC bounds [lo, hi) covering local days start..end inclusive."""
    if start > end:
        raise ValueError(f"date range starts after it ends: {start} > {end}")
    return day_start(start, tz), day_start(end + timedelta(days=1), tz)


def rolling_bounds(as_of: datetime, days: int, tz: str = DEFAULT_TZ) -> tuple[datetime, datetime]:
    """Closed UTC bounds [as_of - days, as_of] in local wall-clock days."""
    local = as_utc(as_of).astimezone(ZoneInfo(tz))
    start = (local.replace(tzinfo=None) - timedelta(days=days)).replace(tzinfo=ZoneInfo(tz))
    return start.astimezone(timezone.utc), as_utc(as_of)


def in_half_open(col: str, lo: datetime, hi: datetime) -> Column:
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


def in_closed(col: str, lo: datetime, hi: datetime) -> Column:
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))
