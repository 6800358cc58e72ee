"""Jobs that follow bars, securities and listings through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import returns, timelines
from tickwright.plans.ingest import _PAGE_SYMBOLS
from tickwright.plans.reports import CLOSE_TO_CLOSE_RETURNS_SQL
from tickwright.plans.warehouse import WAREHOUSE_CTES, Warehouse


def price_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each daily bar and when it was the latest known, for
    backtests without hindsight."""
    return timelines.price_versions(Warehouse(spark, root).staged_rows)


def security_price_history(spark: SparkSession, root: str) -> DataFrame:
    """One unbroken daily price series per security across symbol changes."""
    wh = Warehouse(spark, root)
    return timelines.security_prices(wh.staging, wh.table("symbol_assignments"))


def listing_index_levels(spark: SparkSession, root: str) -> DataFrame:
    """Daily equal-weight index of each listing from the members it had then."""
    wh = Warehouse(spark, root)
    return timelines.listing_levels(timelines.listing_members(wh.table("constituent_pages")),
                                    returns.close_to_close_returns(wh.staging))


def volatility_forecast(spark: SparkSession, root: str, since: str = "2025-01-01") -> DataFrame:
    """How far each ticker is expected to move on a day, from earlier days only."""
    return timelines.expected_moves(Warehouse(spark, root).priced, since)


# Oracles (DuckDB) over the raw tables registered as views.
PRICE_VERSION_HISTORY_SQL = f"""WITH {WAREHOUSE_CTES}, one AS (
  SELECT * FROM staged_rows WHERE source_extracted_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date, source_extracted_at
    ORDER BY warehouse_loaded_date DESC, source_file_path DESC, close_price DESC NULLS LAST,
             adj_close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
             low_price DESC NULLS LAST, volume DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM one
  WINDOW w AS (PARTITION BY ticker, price_date ORDER BY source_extracted_at)
  QUALIFY row_number() OVER w = 1
       OR lag(open_price) OVER w IS DISTINCT FROM open_price OR lag(high_price) OVER w IS DISTINCT FROM high_price
       OR lag(low_price) OVER w IS DISTINCT FROM low_price OR lag(close_price) OVER w IS DISTINCT FROM close_price
       OR lag(adj_close_price) OVER w IS DISTINCT FROM adj_close_price OR lag(volume) OVER w IS DISTINCT FROM volume)
SELECT ticker, price_date, CAST(row_number() OVER w AS INTEGER) AS version, open_price, high_price, low_price,
       close_price, adj_close_price, volume, source_extracted_at AS known_from,
       lead(source_extracted_at) OVER w AS known_to
FROM changes WINDOW w AS (PARTITION BY ticker, price_date ORDER BY source_extracted_at)"""

SECURITY_PRICE_HISTORY_SQL = f"""WITH {WAREHOUSE_CTES}, notices AS (
  SELECT assignment_id, security_id, replace(symbol, '.', '-') AS symbol, assigned_on FROM symbol_assignments),
periods AS (
  SELECT n.*, (SELECT min(o.assigned_on) FROM notices o
               WHERE (o.assigned_on, o.assignment_id) > (n.assigned_on, n.assignment_id)
                 AND (o.security_id = n.security_id OR o.symbol = n.symbol)) AS end_day
  FROM notices n),
bars AS (
  SELECT p.security_id, s.price_date, s.ticker, s.close_price FROM staging s JOIN periods p ON s.ticker = p.symbol
  WHERE s.price_date >= p.assigned_on AND (p.end_day IS NULL OR s.price_date < p.end_day))
SELECT security_id, price_date, ticker, arg_max(ticker, price_date) OVER (PARTITION BY security_id) AS latest_ticker,
       close_price, CASE WHEN lag(close_price) OVER w <> 0 THEN (close_price / lag(close_price) OVER w - 1) * 100 END AS return_pct
FROM bars WINDOW w AS (PARTITION BY security_id ORDER BY price_date)"""

LISTING_INDEX_LEVELS_SQL = _PAGE_SYMBOLS + f""",
listings AS (
  SELECT url_path, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_on,
         CAST(timezone('UTC', lead(fetched_at) OVER (PARTITION BY url_path ORDER BY fetched_at)) AS DATE) AS next_on
  FROM (SELECT DISTINCT split_part(url, '?', 1) AS url_path, fetched_at FROM constituent_pages)),
listed AS (SELECT DISTINCT split_part(url, '?', 1) AS url_path, fetched_at, symbol FROM page_symbols WHERE symbol IS NOT NULL),
sizes AS (SELECT url_path, fetched_at, count(*) AS members FROM listed GROUP BY ALL),
returns AS ({CLOSE_TO_CLOSE_RETURNS_SQL}),
daily AS (
  SELECT l.url_path, r.price_date, max(z.members) AS members, count(*) AS priced, avg(r.adj_return_pct) AS return_pct
  FROM returns r JOIN listed m ON m.symbol = r.ticker
  JOIN listings l ON l.url_path = m.url_path AND l.fetched_at = m.fetched_at
  JOIN sizes z ON z.url_path = m.url_path AND z.fetched_at = m.fetched_at
  WHERE r.adj_return_pct IS NOT NULL AND r.price_date > l.fetched_on AND (l.next_on IS NULL OR r.price_date <= l.next_on)
  GROUP BY ALL)
SELECT *, 100 * product(1 + return_pct / 100) OVER (
  PARTITION BY url_path ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS level
FROM daily"""
