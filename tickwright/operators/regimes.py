"""Return regimes: tickers clustered by the profile of their daily returns.

Each ticker's profile is the mean, deviation, skewness and kurtosis of its
daily percentage change and its share of up days (one distributed
aggregation).  Profiles are standardised and clustered with Spark ML's
k-means (k-means|| initialisation, fixed seed), which runs as distributed
iterations over the profile table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ["mean_ret", "vol", "skew", "kurt", "up_share"]


def return_profiles(fact: DataFrame) -> DataFrame:
    """One profile per ticker; null where a short or flat history leaves a value
    undefined."""
    x = F.col("daily_pct_change")
    prof = fact.groupBy("ticker").agg(
        F.count(x).alias("days"), F.avg(x).alias("mean_ret"), F.stddev_samp(x).alias("vol"),
        F.skewness(x).alias("skew"), F.kurtosis(x).alias("kurt"),
        F.avg((x > 0).cast("double")).alias("up_share"))
    return prof.select("ticker", "days", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in PROFILE])


def cluster_regimes(profiles: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, object]:
    """Cluster label per ticker and the fitted pipeline pieces (scaler, model).

    An undefined value counts as the mean over all tickers, so it does not sway
    the label.  ``profiles`` is read several times; pass a stored table."""
    means = profiles.agg(*[F.avg(c).alias(c) for c in PROFILE]).first()
    filled = profiles.fillna({c: means[c] or 0.0 for c in PROFILE})
    assembled = VectorAssembler(inputCols=PROFILE, outputCol="raw").transform(filled)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="regime", maxIter=50).fit(scaled)
    labelled = model.transform(scaled).select("ticker", F.col("regime").cast("int"), "days", *PROFILE)
    return labelled, (scaler, model)
