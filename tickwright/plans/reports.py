"""Reporting jobs over staging and the fact: returns, risk, coverage,
deliveries and sector summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import profiles, returns
from tickwright.operators.pit import pit_join
from tickwright.plans.warehouse import WAREHOUSE_CTES, Warehouse
from tickwright.workspace import new_dir

DEFAULT_BENCHMARK = "QXINDX"


def _fact_with_sector(wh: Warehouse) -> DataFrame:
    """Fact rows with the sector valid that day (date grain); rows without a
    version are dropped."""
    return pit_join(wh.priced, wh.dim_company, how="inner", grain="date", carry=("sector",))


def close_to_close_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily close-to-close returns per ticker between consecutive staged days."""
    return returns.close_to_close_returns(Warehouse(spark, root).staging)


def rolling_volatility_20d(spark: SparkSession, root: str, days: int = 20) -> DataFrame:
    """Sample deviation of daily percentage change over each ticker's last
    twenty staged trading days."""
    return returns.rolling_volatility(Warehouse(spark, root).priced, days)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of the adjusted close per ticker."""
    return returns.max_drawdown(Warehouse(spark, root).staging)


def beta_to_benchmark(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Slope and correlation of each ticker's daily percentage change against
    the benchmark symbol's on common days."""
    return returns.beta_to_benchmark(Warehouse(spark, root).priced, benchmark)


def trading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays missing inside each ticker's staged history."""
    return returns.trading_gaps(Warehouse(spark, root).staging)


def ohlc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars whose prices contradict each other."""
    return returns.ohlc_problems(Warehouse(spark, root).staging)


def ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned ticker: staged days, first and last day, raw rows behind them."""
    return profiles.ticker_coverage(Warehouse(spark, root).staged_rows)


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered several times and whether the close was revised."""
    return profiles.revision_audit(Warehouse(spark, root).staged_rows)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Bars first delivered after their trading day, with the delay."""
    return profiles.late_arrivals(Warehouse(spark, root).staged_rows)


def monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars per ticker from the daily fact."""
    return profiles.monthly_ohlc(Warehouse(spark, root).priced)


def top_movers_daily(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five largest absolute daily percentage moves of each trading day."""
    return profiles.top_movers(Warehouse(spark, root).priced, n)


def dollar_volume_leaders_monthly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten tickers with the highest dollar volume in each month."""
    return profiles.dollar_volume_leaders(Warehouse(spark, root).priced, n)


def sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and trading day: tickers, mean percentage change and dollar
    volume, with the sector valid that day.  The fact holds one row per
    (ticker, day) and versions never overlap, so counting rows counts
    distinct tickers."""
    rows = _fact_with_sector(Warehouse(spark, root))
    return rows.groupBy("sector", "price_date").agg(
        F.count("ticker").alias("tickers"),
        F.avg("daily_pct_change").alias("avg_pct_change"),
        F.sum("dollar_volume").alias("dollar_volume"))


def weekday_return_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and count of daily percentage change by sector and weekday name,
    through the calendar dimension (a fixed 4,017-day table, broadcast)."""
    wh = Warehouse(spark, root)
    cal = wh.dim_date.select(F.col("date_key").alias("price_date"), "day_name")
    rows = _fact_with_sector(wh).join(F.broadcast(cal), "price_date")
    return rows.groupBy("sector", "day_name").agg(
        F.count("daily_pct_change").alias("n"), F.avg("daily_pct_change").alias("avg_pct_change"))


def sector_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sector of the fixed list (and 'Other'): tickers and staged days."""
    wh = Warehouse(spark, root)
    per_ticker = wh.staging.groupBy("ticker").agg(F.count(F.lit(1)).alias("days"))
    joined = per_ticker.join(wh.classified_tickers, "ticker")
    return joined.groupBy("sector").agg(F.count(F.lit(1)).alias("tickers"),
                                        F.sum("days").alias("staged_days"))


def approx_distinct_tickers_daily(spark: SparkSession, root: str, lg_nom_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct cleaned tickers per trading day.

    Sketches are built per map task and merged after the shuffle.  A theta
    sketch counts exactly while a day has fewer than 2^lg_nom_entries
    distinct tickers (16,384 by default) and has a relative standard error
    of about 1/sqrt(2^lg_nom_entries) (0.8%) above that, so small days never
    suffer the register collisions of HyperLogLog."""
    rows = Warehouse(spark, root).staged_rows
    # Sketches skip empty strings, which staging keeps as a ticker.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "ticker"), lg_nom_entries)
    return rows.groupBy("price_date").agg(
        F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias("est_tickers"))


def approx_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily percentage change
    per sector (valid that day); n is exact.  Rank error is at most n/accuracy."""
    rows = _fact_with_sector(Warehouse(spark, root)).where(F.col("daily_pct_change").isNotNull())
    q = F.percentile_approx("daily_pct_change", [0.05, 0.5, 0.95], accuracy)
    out = rows.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("sector", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p95"))


def approx_heavy_tickers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Cleaned tickers holding at least ``share`` of the staged raw rows.

    Per-ticker counts are combined map-side, so the shuffle carries one row
    per ticker per task regardless of skew; the counts reported are exact,
    which is within any error bound an estimate would have.  Only the grand
    total returns to the driver.
    """
    rows = Warehouse(spark, root).staged_rows
    counts = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("est_rows"))
    total = rows.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("est_rows") >= F.lit(share * total))


_W = f"WITH {WAREHOUSE_CTES}"
_SECTOR_FACT = """fact_sector AS (
  SELECT f.*, c.sector FROM fact f JOIN dim_company c ON f.ticker = c.ticker
   AND f.price_date >= CAST(c.valid_from AS DATE) AND f.price_date < CAST(c.valid_to AS DATE))"""

# Oracles (DuckDB) over the raw tables registered as views.
CLOSE_TO_CLOSE_RETURNS_SQL = f"""{_W}, l AS (
  SELECT ticker, price_date, close_price, adj_close_price,
         lag(price_date) OVER w AS prev_date, lag(close_price) OVER w AS pc,
         lag(adj_close_price) OVER w AS pa
  FROM staging WINDOW w AS (PARTITION BY ticker ORDER BY price_date))
SELECT ticker, price_date, prev_date,
       CASE WHEN pc <> 0 THEN (close_price / pc - 1) * 100 END AS return_pct,
       CASE WHEN pa <> 0 AND adj_close_price IS NOT NULL THEN (adj_close_price / pa - 1) * 100 END AS adj_return_pct
FROM l WHERE prev_date IS NOT NULL"""

ROLLING_VOLATILITY_20D_SQL = f"""{_W}
SELECT ticker, price_date, CAST(count(daily_pct_change) OVER w AS INTEGER) AS n,
       avg(daily_pct_change) OVER w AS mean_20, stddev_samp(daily_pct_change) OVER w AS vol_20
FROM fact WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

MAX_DRAWDOWN_SQL = f"""{_W}, r AS (
  SELECT ticker, price_date, adj_close_price AS px,
         max(adj_close_price) OVER (PARTITION BY ticker ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS m
  FROM staging WHERE adj_close_price > 0),
d AS (SELECT *, 1 - px / m AS dd FROM r),
p AS (SELECT d.*, (SELECT min(r2.price_date) FROM r r2 WHERE r2.ticker = d.ticker
                   AND r2.price_date <= d.price_date AND r2.px = d.m) AS peak_date FROM d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dd DESC, price_date) AS rn FROM p)
SELECT ticker, dd AS max_drawdown, peak_date, price_date AS trough_date FROM ranked WHERE rn = 1"""

BETA_TO_BENCHMARK_SQL = f"""{_W}, b AS (
  SELECT price_date, daily_pct_change AS b FROM fact
  WHERE ticker = 'QXINDX' AND daily_pct_change IS NOT NULL),
p AS (SELECT f.ticker, f.daily_pct_change AS x, b.b FROM fact f JOIN b USING (price_date)
      WHERE f.ticker <> 'QXINDX' AND f.daily_pct_change IS NOT NULL),
s AS (SELECT ticker, count(*) AS n, covar_samp(x, b) AS c, var_samp(x) AS vx, var_samp(b) AS vb,
             corr(x, b) AS r FROM p GROUP BY ticker)
SELECT ticker, n, CASE WHEN vb <> 0 THEN c / vb END AS beta,
       CASE WHEN vb <> 0 AND vx <> 0 THEN r END AS correlation
FROM s WHERE n >= 2"""

TRADING_GAPS_SQL = f"""{_W}, span AS (
  SELECT ticker, min(price_date) AS lo, max(price_date) AS hi FROM staging GROUP BY ticker),
days AS (SELECT ticker, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span WHERE hi - lo > 1)
SELECT ticker, d AS missing_date FROM days
WHERE dayofweek(d) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM staging s WHERE s.ticker = days.ticker AND s.price_date = days.d)"""

OHLC_CONSISTENCY_SQL = f"""{_W}, p AS (
  SELECT ticker, price_date, CASE
    WHEN low_price > high_price THEN 'low_gt_high'
    WHEN open_price > high_price THEN 'open_gt_high'
    WHEN open_price < low_price THEN 'open_lt_low'
    WHEN close_price > high_price THEN 'close_gt_high'
    WHEN close_price < low_price THEN 'close_lt_low'
    WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
      OR adj_close_price <= 0 THEN 'non_positive' END AS problem
  FROM staging)
SELECT * FROM p WHERE problem IS NOT NULL"""

TICKER_COVERAGE_SQL = f"""{_W}, r AS (SELECT ticker, count(*) AS raw_rows FROM staged_rows GROUP BY ticker)
SELECT s.ticker, count(*) AS staged_days, min(price_date) AS first_date, max(price_date) AS last_date,
       any_value(r.raw_rows) AS raw_rows
FROM staging s JOIN r USING (ticker) GROUP BY s.ticker"""

REVISION_AUDIT_SQL = f"""{_W}
SELECT ticker, price_date, count(*) AS deliveries, count(DISTINCT source_file_path) AS files,
       count(DISTINCT close_price) AS distinct_closes, min(source_extracted_at) AS first_extracted_at,
       max(source_extracted_at) AS last_extracted_at, count(DISTINCT close_price) > 1 AS revised
FROM staged_rows GROUP BY ticker, price_date HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""{_W}, f AS (
  SELECT ticker, price_date, min(source_extracted_at) AS first_extracted_at FROM staged_rows
  WHERE source_extracted_at IS NOT NULL GROUP BY ticker, price_date)
SELECT ticker, price_date, first_extracted_at,
       CAST(CAST(first_extracted_at AS DATE) - price_date AS INTEGER) AS delay_days
FROM f WHERE CAST(first_extracted_at AS DATE) - price_date > 0"""

MONTHLY_OHLC_SQL = f"""{_W}
SELECT ticker, CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month,
       arg_min_null(open_price, price_date) AS open, max(high_price) AS high, min(low_price) AS low,
       arg_max_null(close_price, price_date) AS close, CAST(sum(volume) AS DECIMAL(30,0)) AS volume,
       count(*) AS trading_days
FROM fact GROUP BY ALL"""

TOP_MOVERS_DAILY_SQL = f"""{_W}, r AS (
  SELECT price_date, ticker, daily_pct_change,
         row_number() OVER (PARTITION BY price_date ORDER BY abs(daily_pct_change) DESC, ticker) AS rank
  FROM fact WHERE daily_pct_change IS NOT NULL)
SELECT price_date, CAST(rank AS INTEGER) AS rank, ticker, daily_pct_change FROM r WHERE rank <= 5"""

DOLLAR_VOLUME_LEADERS_MONTHLY_SQL = f"""{_W}, m AS (
  SELECT CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month,
         ticker, sum(dollar_volume) AS dollar_volume FROM fact GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY dollar_volume DESC, ticker) AS rank
      FROM m WHERE dollar_volume IS NOT NULL)
SELECT year, month, CAST(rank AS INTEGER) AS rank, ticker, dollar_volume FROM r WHERE rank <= 10"""

SECTOR_DAILY_SUMMARY_SQL = f"""{_W}, {_SECTOR_FACT}
SELECT sector, price_date, count(DISTINCT ticker) AS tickers, avg(daily_pct_change) AS avg_pct_change,
       sum(dollar_volume) AS dollar_volume
FROM fact_sector GROUP BY sector, price_date"""

WEEKDAY_RETURN_PROFILE_SQL = f"""{_W}, {_SECTOR_FACT}
SELECT sector, strftime(price_date, '%a') AS day_name, count(daily_pct_change) AS n,
       avg(daily_pct_change) AS avg_pct_change
FROM fact_sector WHERE price_date >= DATE '2020-01-01' AND price_date < DATE '2030-12-31'
GROUP BY ALL"""

CLASSIFY_SECTOR_SQL = f"""{_W}
SELECT t.ticker, coalesce(r.sector, 'Other') AS sector
FROM (SELECT DISTINCT ticker FROM staging) t LEFT JOIN sector_rules r ON r.symbol = t.ticker"""

SECTOR_RULE_COVERAGE_SQL = f"""{_W}, c AS ({CLASSIFY_SECTOR_SQL.replace(_W, '')})
SELECT c.sector, count(DISTINCT s.ticker) AS tickers, count(*) AS staged_days
FROM staging s JOIN c USING (ticker) GROUP BY c.sector"""


def bar_anomaly_scores(spark: SparkSession, root: str, lookback: int = 60) -> DataFrame:
    """Each staged bar's z-scores of return, range and volume against its
    ticker's previous ``lookback`` days, and the largest as its score."""
    from tickwright.operators.anomaly import anomaly_scores
    return anomaly_scores(Warehouse(spark, root).staging, lookback)


def return_regime_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """One return-regime label per ticker from k-means over return profiles."""
    from tickwright.operators.regimes import cluster_regimes, return_profiles
    path = new_dir(spark, "return_profiles")
    return_profiles(Warehouse(spark, root).priced).write.parquet(path)
    labelled, _ = cluster_regimes(spark.read.parquet(path), k)
    return labelled


def return_correlation_matrix(spark: SparkSession, root: str, block: int = 128) -> DataFrame:
    """Correlation of close-to-close returns for every two cleaned tickers
    over the trading days both have."""
    from tickwright.operators.correlation import pairwise_correlation
    return pairwise_correlation(returns.close_to_close_returns(Warehouse(spark, root).staging),
                                block=block)


def stale_price_runs(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Runs of consecutive staged days with an unchanged close per ticker."""
    from tickwright.operators.feed_checks import stale_price_runs as runs
    from tickwright.operators.staging import dedup_in_day_order
    return runs(dedup_in_day_order(Warehouse(spark, root).staged_rows), min_days)


def adjustment_breaks(spark: SparkSession, root: str, tolerance: float = 0.005) -> DataFrame:
    """Days where a ticker's adj_close / close factor jumps."""
    from tickwright.operators.feed_checks import adjustment_breaks as breaks
    return breaks(Warehouse(spark, root).staging, tolerance)


def sector_drawdown_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sector (valid that day) and calendar month: the deepest drawdown
    of any of its tickers from that ticker's running peak, with the ticker
    and day (earliest day, then smallest ticker, on ties).  The ranking
    keeps one row per group on each side of the shuffle."""
    wh = Warehouse(spark, root)
    rows = pit_join(returns.drawdown_series(wh.staging), wh.dim_company, how="inner", grain="date",
                    carry=("sector",))
    rows = rows.withColumn("year", F.year("price_date")).withColumn("month", F.month("price_date"))
    worst = profiles.top_per_group(
        rows, ["sector", "year", "month"],
        [F.col("drawdown").desc(), F.col("price_date").asc(), F.col("ticker").asc()], 1)
    return worst.select("sector", "year", "month", F.col("drawdown").alias("max_drawdown"),
                        "ticker", "price_date")


SECTOR_DRAWDOWN_SUMMARY_SQL = f"""{_W}, dd AS (
  SELECT ticker, price_date,
         1 - adj_close_price / max(adj_close_price) OVER (PARTITION BY ticker ORDER BY price_date
                                                          ROWS UNBOUNDED PRECEDING) AS drawdown
  FROM staging WHERE adj_close_price > 0),
s AS (SELECT c.sector, dd.* FROM dd JOIN dim_company c ON dd.ticker = c.ticker
       AND dd.price_date >= CAST(c.valid_from AS DATE) AND dd.price_date < CAST(c.valid_to AS DATE)),
r AS (SELECT *, CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month,
             row_number() OVER (PARTITION BY sector, year(price_date), month(price_date)
                                ORDER BY drawdown DESC, price_date, ticker) AS rn FROM s)
SELECT sector, year, month, drawdown AS max_drawdown, ticker, price_date FROM r WHERE rn = 1"""


STALE_PRICE_RUNS_SQL = f"""{_W}, m AS (
  SELECT ticker, price_date, close_price,
         CASE WHEN lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) IS NOT DISTINCT FROM close_price
              THEN 0 ELSE 1 END AS new_run
  FROM staging),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY ticker ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT ticker, min(price_date) AS run_start, max(price_date) AS run_end, count(*) AS days,
       any_value(close_price) AS close_price
FROM r GROUP BY ticker, run HAVING count(*) >= 3"""

ADJUSTMENT_BREAKS_SQL = f"""{_W}, f AS (
  SELECT ticker, price_date,
         CASE WHEN close_price > 0 AND adj_close_price IS NOT NULL THEN adj_close_price / close_price END AS factor
  FROM staging),
l AS (SELECT *, lag(factor) OVER w AS prev_factor, lag(price_date) OVER w AS prev_date
      FROM f WINDOW w AS (PARTITION BY ticker ORDER BY price_date))
SELECT ticker, price_date, prev_date, prev_factor, factor, factor / prev_factor - 1 AS change
FROM l WHERE prev_factor > 0 AND abs(factor / prev_factor - 1) > 0.005"""
