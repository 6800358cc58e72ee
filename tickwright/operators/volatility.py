"""Return and volatility aggregates over the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def volatility_by_group(rows: DataFrame, groups: list[str] | tuple[str, ...] = ("sector", "ticker"),
                        measure: str = "daily_pct_change") -> DataFrame:
    """Per group: mean and sample deviation of the measure (nulls ignored;
    deviation null below two values) and the row count including nulls.
    Partial aggregation runs before the shuffle, so a hot group costs one
    partial row per map task."""
    return rows.groupBy(*groups).agg(
        F.avg(measure).alias("avg_daily_return"),
        F.stddev_samp(measure).alias("volatility"),
        F.count(F.lit(1)).alias("trading_days"))


def top_volatility(groups: DataFrame, n: int = 10) -> DataFrame:
    """The n most volatile groups: volatility descending with nulls first,
    then ticker and sector ascending (a total order, so ties are stable)."""
    return groups.orderBy(F.col("volatility").desc_nulls_first(),
                          F.col("ticker").asc_nulls_first(),
                          F.col("sector").asc_nulls_first()).limit(n)


VOLATILITY_SQL = """
SELECT c.sector, f.ticker, avg(f.daily_pct_change) AS avg_daily_return,
       stddev_samp(f.daily_pct_change) AS volatility, count(*) AS trading_days
FROM fact f
JOIN dim_company c ON f.ticker = c.ticker
 AND CAST(f.price_date AS TIMESTAMP) >= c.valid_from AND CAST(f.price_date AS TIMESTAMP) < c.valid_to
WHERE f.price_date >= DATE '{since}'
GROUP BY c.sector, f.ticker
"""
