"""Vendor-feed checks on the staged series of each ticker.

Both use windows per ticker ordered by trading day (at most one row per
day), so no partition grows with the raw delivery volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stale_price_runs(staging: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive staged days of a ticker with
    the same close: a feed that stopped updating.  Islands are found with
    the difference of two row numbers, without self-joins."""
    w = Window.partitionBy("ticker").orderBy("price_date")
    close, prev, following = F.col("close_price"), F.lag("close_price").over(w), F.lead("close_price").over(w)
    marked = staging.select("ticker", "price_date", "close_price",
                            F.when(prev.eqNullSafe(close), 0).otherwise(1).alias("__new"),
                            following.eqNullSafe(close).alias("__goes_on"))
    runs = marked.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if min_days > 1:  # Most days are runs of their own; they need no group.
        runs = runs.where("__new = 0 or __goes_on")
    grouped = runs.groupBy("ticker", "__run").agg(
        F.min("price_date").alias("run_start"), F.max("price_date").alias("run_end"),
        F.count(F.lit(1)).alias("days"), F.first("close_price").alias("close_price"))
    return grouped.where(F.col("days") >= min_days).drop("__run")


def adjustment_breaks(staging: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days where the adjustment factor adj_close / close moves by more than
    ``tolerance`` (relative) from the ticker's previous staged day: a
    dividend or split entering the adjusted history."""
    w = Window.partitionBy("ticker").orderBy("price_date")
    ratio = F.when((F.col("close_price") > 0) & F.col("adj_close_price").isNotNull(),
                   F.col("adj_close_price") / F.col("close_price"))
    rows = staging.select("ticker", "price_date", ratio.alias("factor"))
    rows = rows.withColumn("prev_factor", F.lag("factor").over(w)).withColumn(
        "prev_date", F.lag("price_date").over(w))
    change = F.col("factor") / F.col("prev_factor") - F.lit(1.0)
    return (rows.where(F.col("prev_factor") > 0).withColumn("change", change)
            .where(F.abs(F.col("change")) > F.lit(tolerance))
            .select("ticker", "price_date", "prev_date", "prev_factor", "factor", "change"))
