"""Date and time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Calendar name patterns: English three-letter month ('Jan') and day ('Mon').
MONTH_NAME_FORMAT = "MMM"
DAY_NAME_FORMAT = "EEE"


def epoch_ms_to_date(ms: Column) -> Column:
    """1970-01-01 plus floor(ms / 86400000) days; -1 gives 1969-12-31.

    Integer arithmetic only, so the session time zone cannot shift the day.
    """
    whole_days = (ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its zone-less UTC wall clock (TIMESTAMP_NTZ)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def date_at_midnight(d: Column) -> Column:
    """A DATE as the zone-less timestamp of its midnight."""
    return d.cast("timestamp_ntz")


def day_of_week_sunday0(d: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(d) - F.lit(1)


def lookback_start(as_of_date: Column, years_back: int) -> Column:
    """Start of an extraction window: 365 days per year, leap days ignored."""
    return F.date_sub(as_of_date, 365 * years_back)
