"""Column expressions shared by the jobs; all run inside the JVM."""

from tickwright.functions.text import clean_ticker, strip_tags, url_path, vendor_symbol
from tickwright.functions.numeric import (
    daily_change, daily_pct_change, daily_range, dollar_volume, round_half_away, size_mb)
from tickwright.functions.temporal import (
    DAY_NAME_FORMAT, MONTH_NAME_FORMAT, date_at_midnight, day_of_week_sunday0,
    epoch_ms_to_date, lookback_start, utc_wall_clock)
from tickwright.functions.keys import surrogate_key

__all__ = [
    "clean_ticker", "strip_tags", "url_path", "vendor_symbol",
    "daily_change", "daily_pct_change", "daily_range", "dollar_volume",
    "round_half_away", "size_mb",
    "DAY_NAME_FORMAT", "MONTH_NAME_FORMAT", "date_at_midnight",
    "day_of_week_sunday0", "epoch_ms_to_date", "lookback_start", "utc_wall_clock",
    "surrogate_key",
]
