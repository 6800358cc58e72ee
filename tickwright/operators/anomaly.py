"""Unusual daily bars: each bar scored against its ticker's own recent history.

Features per staged bar: close-to-close log return, intraday range relative
to the close, and log volume.  Each is compared with the mean and sample
deviation of the same feature over the ticker's previous ``lookback`` staged
days (the bar itself excluded), giving z-scores; the anomaly score is the
largest absolute z-score.  Everything is window arithmetic per ticker, whose
partitions hold at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("log_return", "rel_range", "log_volume")


def bar_features(staging: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("price_date")
    prev_close = F.lag("close_price").over(w)
    c, h, lo = F.col("close_price"), F.col("high_price"), F.col("low_price")
    vol = F.col("volume").cast("double")
    return staging.select(
        "ticker", "price_date",
        F.when((c > 0) & (prev_close > 0), F.log(c / prev_close)).alias("log_return"),
        F.when(c > 0, (h - lo) / c).alias("rel_range"),
        F.when(vol > 0, F.log(vol)).alias("log_volume"))


def anomaly_scores(staging: DataFrame, lookback: int = 60, min_history: int = 2) -> DataFrame:
    """Per bar: z-score of each feature against the previous ``lookback``
    days and ``anomaly_score`` = the largest absolute z-score.  A feature counts
    from ``min_history`` prior values that differ; ``history_days`` says how
    many bars the score rests on."""
    feats = bar_features(staging)
    hist = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(-lookback, -1)
    cols = []
    for f in FEATURES:
        n = F.count(f).over(hist)
        mean = F.avg(f).over(hist)
        sd = F.stddev_samp(f).over(hist)
        z = F.when((n >= min_history) & (sd > 0), (F.col(f) - mean) / sd)
        cols.append(z.alias(f"{f}_z"))
    scored = feats.select("ticker", "price_date", F.count(F.lit(1)).over(hist).alias("history_days"), *cols)
    absz = [F.abs(F.col(f"{f}_z")) for f in FEATURES]
    return scored.withColumn("anomaly_score", F.greatest(*absz))
