"""Star-schema marts: company dimension, calendar dimension, daily price fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright import functions as TF
from tickwright.operators.pit import pit_join
from tickwright.operators.scd2 import OPEN_END_SENTINEL
from tickwright.operators.staging import dedup_in_day_order
from tickwright.schemas import FACT_COLUMNS

CALENDAR_START = "2020-01-01"
CALENDAR_END_EXCLUSIVE = "2030-12-31"


def dim_company(history: DataFrame, loaded_at) -> DataFrame:
    """One row per history version: open ends filled with the 9999-12-31
    sentinel, current flag, surrogate key of (ticker, valid_from), build time."""
    if isinstance(loaded_at, _dt.datetime):
        loaded_at = loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return history.select(
        TF.surrogate_key((F.col("ticker"), T.StringType()),
                         (F.col("valid_from"), T.TimestampNTZType())).alias("company_key"),
        "ticker", "sector", "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END_SENTINEL).cast("timestamp_ntz")).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        "scd_id",
        F.lit(str(loaded_at)).cast("timestamp_ntz").alias("loaded_at"))


def date_spine(spark: SparkSession, start: str = CALENDAR_START,
               end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """One row per day in ``[start, end_exclusive)``."""
    n_days = (_dt.date.fromisoformat(end_exclusive) - _dt.date.fromisoformat(start)).days
    return spark.range(n_days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START,
             end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """Calendar attributes; ISO week number beside the calendar year,
    day_of_week 0 = Sunday, English three-letter names, holidays ignored."""
    d = F.col("date_key")
    dow = TF.day_of_week_sunday0(d)
    weekend = dow.isin(0, 6)
    return date_spine(spark, start, end_exclusive).select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, TF.MONTH_NAME_FORMAT).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"), F.date_format(d, TF.DAY_NAME_FORMAT).alias("day_name"),
        (~weekend).alias("is_weekday"), weekend.alias("is_weekend"))


def priced_bars(staging: DataFrame) -> DataFrame:
    """Staged bars with their surrogate key and daily measures: the fact
    without its company key (one row per staged row)."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    return staging.select(
        TF.surrogate_key((F.col("ticker"), T.StringType()),
                         (F.col("price_date"), T.DateType())).alias("price_key"),
        "price_date", "ticker", "open_price", "high_price", "low_price",
        "close_price", "adj_close_price", "volume",
        TF.daily_change(o, c).alias("daily_change"),
        TF.daily_pct_change(o, c).alias("daily_pct_change"),
        TF.daily_range(h, lo).alias("daily_range"),
        TF.dollar_volume(c, F.col("volume")).alias("dollar_volume"),
        "source_extracted_at", "warehouse_loaded_date")


def fact_daily_prices(staging: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged bars joined at date grain to the company version valid that
    day (unmatched bars keep a null company_key), with the daily measures.
    Versions of a ticker never overlap, so the join keeps one row per bar."""
    joined = pit_join(priced_bars(staging), dim, how="left", grain="date", carry=("company_key",))
    return joined.select(*FACT_COLUMNS)


def fact_in_day_order(staged_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact of staged rows (repeats included), dealt out and sorted by
    (price_date, ticker).  The dimension has a row per company version, so it
    is sent to every task and the bars stay where they are."""
    return fact_daily_prices(dedup_in_day_order(staged_rows), F.broadcast(dim))


# Oracle fragments (DuckDB) over a history CTE named history and a staging CTE named staging.
DIM_COMPANY_SQL = """
SELECT md5(ticker || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS company_key,
       ticker, sector, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       valid_to IS NULL AS is_current,
       md5(ticker || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       TIMESTAMP '2026-01-02 22:00:00' AS loaded_at
FROM history
"""

FACT_SQL = """
SELECT md5(p.ticker || '-' || strftime(p.price_date, '%Y-%m-%d')) AS price_key,
       c.company_key, p.price_date, p.ticker, p.open_price, p.high_price, p.low_price,
       p.close_price, p.adj_close_price, p.volume,
       sign(p.close_price - p.open_price) * floor(abs(p.close_price - p.open_price) * 10000 + 0.5) / 10000 + 0.0 AS daily_change,
       CASE WHEN p.open_price <> 0 THEN
         sign((p.close_price - p.open_price) / p.open_price * 100)
         * floor(abs((p.close_price - p.open_price) / p.open_price * 100) * 10000 + 0.5) / 10000 + 0.0
       END AS daily_pct_change,
       sign(p.high_price - p.low_price) * floor(abs(p.high_price - p.low_price) * 10000 + 0.5) / 10000 + 0.0 AS daily_range,
       p.close_price * CAST(p.volume AS DOUBLE) AS dollar_volume,
       p.source_extracted_at, p.warehouse_loaded_date
FROM staging p
LEFT JOIN dim_company c
  ON p.ticker = c.ticker AND p.price_date >= CAST(c.valid_from AS DATE)
 AND p.price_date < CAST(c.valid_to AS DATE)
"""
