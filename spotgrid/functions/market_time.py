"""Market calendar: instants to market-time dates, hours and months.

Stored timestamps are instants marking the end of a 5-minute interval.  All
calendar logic (days, hours, months) uses market time, ``Australia/Brisbane``
by default.  ``convert_timezone`` with the session zone as its source gives
the same wall clock whatever the session zone is, and the zone name (not a
fixed +10 offset) keeps historical offsets right.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.session import MARKET_TZ

# Market-time layout of report timestamps, e.g. "2026/05/01 00:05:00".
# Single-letter fields also accept unpadded values, as the report reader does.
REPORT_TIME_PATTERN = "yyyy/M/d H:m:s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Zone-less market wall-clock time (TIMESTAMP_NTZ) of an instant."""
    return F.convert_timezone(None, F.lit(tz), _col(ts))


def market_date(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Calendar date of an instant in market time."""
    return F.to_date(local_time(ts, tz))


def market_hour(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    return F.hour(local_time(ts, tz))


def market_month(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """``yyyy-MM`` label of an instant in market time."""
    return F.date_format(local_time(ts, tz), "yyyy-MM")


def is_weekend(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Saturday or Sunday of the market-time date (dayofweek: 1 = Sunday)."""
    return F.dayofweek(local_time(ts, tz)).isin(1, 7)


def day_start(day: dt.date, tz: str = MARKET_TZ) -> Column:
    """The instant at which a market date begins, as a constant that scans can prune by."""
    start = dt.datetime.combine(day, dt.time(), ZoneInfo(tz))
    return F.timestamp_micros(F.lit(int(start.timestamp()) * 1_000_000))


def parse_market_time(text: Column | str, tz: str = MARKET_TZ) -> Column:
    """Parse report time text in market time to an instant; NULL if invalid."""
    return F.try_to_timestamp(
        F.concat(_col(text), F.lit(" " + tz)), F.lit(REPORT_TIME_PATTERN + " VV")
    )
