"""Numeric expressions: deterministic rounding and the daily price measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """sign(x) * floor(|x| * 10^p + 0.5) / 10^p, computed in doubles.

    Engines disagree on ``round`` for doubles near a half; this form is the
    same everywhere.  NaN, infinities and magnitudes beyond exact long range
    pass through unchanged; ``+ 0.0`` turns -0.0 into 0.0 so keys and
    comparisons never see a negative zero.
    """
    scale = float(10 ** places)
    rounded = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
    passthrough = F.isnan(x) | (F.abs(x) >= F.lit(1e15))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(passthrough, x).otherwise(rounded + F.lit(0.0))


def daily_change(open_: Column, close: Column) -> Column:
    return round_half_away(close - open_, 4)


def daily_pct_change(open_: Column, close: Column) -> Column:
    """Open-to-close percentage; null when the open is 0 or null."""
    ratio = F.when(open_ != F.lit(0.0), (close - open_) / open_ * F.lit(100.0))
    return round_half_away(ratio, 4)


def daily_range(high: Column, low: Column) -> Column:
    return round_half_away(high - low, 4)


def dollar_volume(close: Column, volume: Column) -> Column:
    """close * volume as a double, unrounded."""
    return close * volume.cast("double")


def size_mb(size_bytes: Column) -> Column:
    """Bytes to mebibytes, rounded half away from zero to 2 places."""
    return F.round(size_bytes.cast("double") / F.lit(1048576.0), 2)
