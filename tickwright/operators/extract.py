"""The nightly extraction run: requested symbols, their bars over a lookback
window, stamped with one extraction instant."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.dedup import keep_greatest

LANDED_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker",
                  "extracted_at"]


def extraction_window(as_of: _dt.datetime, years_back: int) -> tuple[str, str]:
    """[as_of date - 365 * years_back days, as_of date) as ISO dates."""
    end = as_of.date()
    start = end - _dt.timedelta(days=365 * years_back)
    return start.isoformat(), end.isoformat()


def price_history(store: DataFrame, symbols: DataFrame, start: str | None, end: str) -> DataFrame:
    """Bars of the requested symbols with start <= date < end (null start: however
    old) from a store keyed (ticker, price_date); the semi join keeps the store's partitioning."""
    rows = store.where(F.col("price_date") < F.lit(end).cast("date"))
    if start is not None:
        rows = rows.where(F.col("price_date") >= F.lit(start).cast("date"))
    return rows.join(symbols.select(F.col("symbol").alias("ticker")).distinct(), "ticker", "left_semi")


def vendor_columns() -> list[Column]:
    """Staged bars as a vendor delivers them."""
    return [F.col("price_date").alias("date"), F.col("open_price").alias("open"),
            F.col("high_price").alias("high"), F.col("low_price").alias("low"),
            F.col("close_price").alias("close"), F.col("adj_close_price").alias("adj_close"),
            F.col("volume").cast("double").alias("volume"), F.col("ticker")]


def landed_rows(bars: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Landing layout: one row for each symbol and day, however many batches
    hold it; rows without a usable close dropped; one extraction instant
    (zone-less UTC) for the whole run."""
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    usable = bars.where(F.col("close").isNotNull() & ~F.isnan("close"))
    return keep_greatest(usable, ["ticker", "date"], []).withColumn("extracted_at", stamp).select(*LANDED_COLUMNS)


def land_rows(history: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Landing layout of staged bars, which hold each symbol and day once."""
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    close = F.col("close_price")
    return history.where(close.isNotNull() & ~F.isnan(close)).select(*vendor_columns(), stamp.alias("extracted_at"))


def missing_symbols(symbols: DataFrame, landed: DataFrame) -> DataFrame:
    """Requested symbols that returned no rows (anti join)."""
    return (symbols.select(F.col("symbol").alias("ticker")).distinct()
            .join(landed.select("ticker"), "ticker", "left_anti"))

