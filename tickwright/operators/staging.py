"""Staging: filter, clean and deduplicate raw price bars.

Order matters: the not-null filter runs on the raw columns *before* cleaning
(so a ticker of spaces survives as ''), and before deduplication (so a newer
delivery with a missing close never displaces an older valid one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import clean_ticker
from tickwright.operators.dedup import keep_greatest, keep_greatest_agg

STAGING_KEYS = ["ticker", "price_date"]
# Latest delivery wins: extraction instant, then load day, then source file,
# each descending with nulls first.
STAGING_ORDER = ["source_extracted_at", "warehouse_loaded_date", "source_file_path"]


def staging_filter(raw: DataFrame) -> DataFrame:
    """Raw rows with a trading day, a close and a non-empty raw ticker."""
    return raw.where(
        F.col("close").isNotNull() & F.col("ticker").isNotNull()
        & (F.col("ticker") != F.lit("")) & F.col("date").isNotNull())


def staging_clean(raw: DataFrame) -> DataFrame:
    """Rename and normalise raw columns to the staging layout."""
    return raw.select(
        F.col("date").alias("price_date"),
        clean_ticker(F.col("ticker")).alias("ticker"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        F.col("adj_close").alias("adj_close_price"),
        F.col("volume").cast("decimal(20,0)").alias("volume"),
        F.col("extracted_at").alias("source_extracted_at"),
        F.col("load_date").alias("warehouse_loaded_date"),
        F.col("source_file").alias("source_file_path"),
    )


def staged_rows(raw: DataFrame) -> DataFrame:
    """Filtered and cleaned raw rows, repeats kept (before deduplication)."""
    return staging_clean(staging_filter(raw))


def dedup_latest(rows: DataFrame) -> DataFrame:
    """One row per (ticker, price_date): the latest delivery."""
    if rows.isStreaming:
        return keep_greatest_agg(rows, STAGING_KEYS, STAGING_ORDER)
    return keep_greatest(rows, STAGING_KEYS, STAGING_ORDER)


def dedup_in_day_order(rows: DataFrame) -> DataFrame:
    """The rows of ``dedup_latest``, dealt out by ranges of (price_date, ticker)
    and sorted by them: ready to be stored in that order after one shuffle.

    All deliveries are shuffled, but ranges hold few days each, so the repeats
    of one symbol spread over many tasks.
    """
    keys = ["price_date", "ticker"]
    return keep_greatest(rows.repartitionByRange(*keys), keys, STAGING_ORDER).sortWithinPartitions(*keys)


def build_staging(raw: DataFrame) -> DataFrame:
    return dedup_latest(staged_rows(raw))


def distinct_tickers(raw: DataFrame) -> DataFrame:
    """Distinct cleaned tickers of staging.

    Deduplication never removes a ticker, so this reads the filtered raw rows
    directly and skips the per-day ranking.
    """
    return staged_rows(raw).select("ticker").distinct()


# Oracle (DuckDB): filtered and cleaned raw rows of a table named price_bars.
STAGED_ROWS_SQL = """
SELECT date AS price_date, upper(trim(ticker, ' ')) AS ticker,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       adj_close AS adj_close_price, CAST(volume AS DECIMAL(20,0)) AS volume,
       extracted_at AS source_extracted_at, load_date AS warehouse_loaded_date,
       source_file AS source_file_path
FROM price_bars
WHERE close IS NOT NULL AND ticker IS NOT NULL AND ticker <> '' AND date IS NOT NULL
"""

# Oracle (DuckDB): latest delivery per key over a CTE named staged_rows.
DEDUP_SQL = """
SELECT price_date, ticker, open_price, high_price, low_price, close_price, adj_close_price,
       volume, source_extracted_at, warehouse_loaded_date, source_file_path
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY ticker, price_date
      ORDER BY source_extracted_at DESC NULLS FIRST, warehouse_loaded_date DESC NULLS FIRST,
               source_file_path DESC NULLS FIRST, open_price DESC NULLS LAST,
               high_price DESC NULLS LAST, low_price DESC NULLS LAST,
               close_price DESC NULLS LAST, adj_close_price DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
  FROM staged_rows
) WHERE rn = 1
"""

STAGING_SQL = f"WITH staged_rows AS ({STAGED_ROWS_SQL}) {DEDUP_SQL}"
