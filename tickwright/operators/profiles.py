"""Delivery, coverage and calendar profiles of the staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ticker_coverage(staged_rows: DataFrame) -> DataFrame:
    """Per cleaned ticker: staged days, first and last day, and raw rows.

    One aggregation per (ticker, day) — combined map-side, so repeated
    deliveries of a hot symbol collapse before the shuffle — then one per
    ticker over at most one row per day.
    """
    per_day = staged_rows.groupBy("ticker", "price_date").agg(F.count(F.lit(1)).alias("raw"))
    return per_day.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("staged_days"), F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"), F.sum("raw").alias("raw_rows"))


def revision_audit(staged_rows: DataFrame) -> DataFrame:
    """(ticker, day) keys delivered more than once: deliveries, files,
    distinct closes, first/last extraction and whether the close changed."""
    g = staged_rows.groupBy("ticker", "price_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("source_file_path").alias("files"),
        F.count_distinct("close_price").alias("distinct_closes"),
        F.min("source_extracted_at").alias("first_extracted_at"),
        F.max("source_extracted_at").alias("last_extracted_at"))
    return g.where(F.col("deliveries") > 1).withColumn("revised", F.col("distinct_closes") > 1)


def late_arrivals(staged_rows: DataFrame) -> DataFrame:
    """Keys first delivered after their trading day, with the delay in days."""
    first = (staged_rows.where(F.col("source_extracted_at").isNotNull())
             .groupBy("ticker", "price_date")
             .agg(F.min("source_extracted_at").alias("first_extracted_at")))
    delay = F.datediff(F.to_date("first_extracted_at"), F.col("price_date"))
    return first.withColumn("delay_days", delay.cast("int")).where(F.col("delay_days") > 0)


def monthly_ohlc(fact: DataFrame) -> DataFrame:
    """Monthly bars: first open, highest high, lowest low, last close,
    total volume and trading days per (ticker, year, month)."""
    return fact.groupBy("ticker", F.year("price_date").alias("year"),
                        F.month("price_date").alias("month")).agg(
        F.min_by("open_price", "price_date").alias("open"),
        F.max("high_price").alias("high"), F.min("low_price").alias("low"),
        F.max_by("close_price", "price_date").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trading_days"))


def top_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by a total order.  Spark applies
    the limit on each side of the shuffle (window group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_movers(fact: DataFrame, n: int = 5) -> DataFrame:
    rows = fact.where(F.col("daily_pct_change").isNotNull()).select(
        "price_date", "ticker", "daily_pct_change")
    ranked = top_per_group(rows, ["price_date"],
                           [F.abs("daily_pct_change").desc(), F.col("ticker").asc()], n)
    return ranked.select("price_date", "rank", "ticker", "daily_pct_change")


def dollar_volume_leaders(fact: DataFrame, n: int = 10) -> DataFrame:
    monthly = (fact.groupBy(F.year("price_date").alias("year"), F.month("price_date").alias("month"),
                            "ticker")
               .agg(F.sum("dollar_volume").alias("dollar_volume"))
               .where(F.col("dollar_volume").isNotNull()))
    ranked = top_per_group(monthly, ["year", "month"],
                           [F.col("dollar_volume").desc(), F.col("ticker").asc()], n)
    return ranked.select("year", "month", "rank", "ticker", "dollar_volume")
