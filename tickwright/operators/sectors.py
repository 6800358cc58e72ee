"""Sector classification from a fixed symbol list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER_SECTOR = "Other"


def classify_sector(tickers: DataFrame, rules: DataFrame, key: str = "ticker") -> DataFrame:
    """Each ticker with the rule sector of the exactly equal symbol, else 'Other'."""
    r = rules.select(F.col("symbol").alias("__symbol"), F.col("sector").alias("__sector"))
    joined = tickers.join(r, F.col(key) == F.col("__symbol"), "left")
    return joined.select(*tickers.columns,
                         F.coalesce(F.col("__sector"), F.lit(OTHER_SECTOR)).alias("sector"))
