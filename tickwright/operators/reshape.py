"""Wide vendor frames (one column per symbol and field) to long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vendor field names in a wide frame, in column order per symbol.
VENDOR_FIELDS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]


def normalize_name(name: str) -> str:
    """Vendor field name to column name: lower case, spaces to underscores."""
    return name.lower().replace(" ", "_")


def wide_column(symbol: str, field: str) -> str:
    return f"{symbol}|{field}"


def wide_to_long(wide: DataFrame, symbols: list[str], date_col: str = "date",
                 fields: list[str] = VENDOR_FIELDS) -> DataFrame:
    """One row per symbol and wide row whose Close is neither null nor NaN.

    ``inline`` over an array of per-symbol structs keeps missing values as
    nulls; columns of symbols that are absent from the frame are skipped.
    """
    present = [s for s in symbols if wide_column(s, "Close") in wide.columns]
    structs = [F.struct(F.lit(s).alias("ticker"),
                        *[F.col(f"`{wide_column(s, f)}`").cast("double").alias(normalize_name(f))
                          for f in fields])
               for s in present]
    if not structs:
        raise ValueError("none of the requested symbols has columns in the wide frame")
    long = wide.select(F.col(date_col).alias("date"), F.inline(F.array(*structs)))
    close = F.col("close")
    names = [normalize_name(f) for f in fields]
    return long.where(close.isNotNull() & ~F.isnan(close)).select("date", *names, "ticker")
