"""Data-quality jobs over the raw table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import quality
from tickwright.plans.marts import materialize_marts
from tickwright.plans.warehouse import DEFAULT_AS_OF, WAREHOUSE_CTES, Warehouse


def check_raw_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking a not-null rule on date, ticker or close, one row per rule."""
    return quality.raw_not_null_rows(Warehouse(spark, root).raw)


def check_unique_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers occurring more than once in the company dimension (a warning:
    every ticker with history repeats)."""
    return quality.unique_violations(Warehouse(spark, root).dim_company, "ticker")


def check_fact_company_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose ticker has no row in the company dimension."""
    wh = Warehouse(spark, root)
    return quality.relationship_violations(wh.priced, wh.dim_company, "ticker").select(
        "price_key", "ticker", "price_date")


def check_one_current(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with more than one current version."""
    return quality.one_current_violations(Warehouse(spark, root).dim_company)


def check_non_empty_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows and whether none of them has a trading day."""
    landing = Warehouse(spark, root).table("landing_bars")
    return landing.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("rows"), (F.count("date") == 0).alias("empty"))


def quality_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   target: str | None = None, gate: bool = False) -> DataFrame:
    """The sixteen checks over the raw table and freshly built marts.  The
    marts are materialised first, so each check scans stored tables instead
    of recomputing the fact.  Warnings are logged; with ``gate`` the run fails
    when another check does."""
    wh = Warehouse(spark, root, as_of)
    built = materialize_marts(spark, root, as_of, target, with_history=False)
    return quality.reported(quality.quality_report(wh.raw, built["dim_company"], built["dim_date"],
                                                   built["fct_daily_prices"]), gate)


_W = f"WITH {WAREHOUSE_CTES}"

# Oracles (DuckDB) over the raw tables registered as views.
CHECK_RAW_NOT_NULL_SQL = """
SELECT 'date' AS column_name, * FROM price_bars WHERE date IS NULL
UNION ALL SELECT 'ticker', * FROM price_bars WHERE ticker IS NULL
UNION ALL SELECT 'close', * FROM price_bars WHERE close IS NULL"""

CHECK_UNIQUE_TICKERS_SQL = f"""{_W}
SELECT ticker, count(*) AS n FROM dim_company WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1"""

CHECK_FACT_COMPANY_RELATIONSHIP_SQL = f"""{_W}
SELECT price_key, ticker, price_date FROM fact f
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.ticker = f.ticker)"""

CHECK_ONE_CURRENT_SQL = f"""{_W}
SELECT ticker, count(*) AS current_count FROM dim_company WHERE is_current GROUP BY ticker HAVING count(*) <> 1"""

CHECK_NON_EMPTY_BATCH_SQL = """
SELECT file_key, count(*) AS rows, count(date) = 0 AS empty FROM landing_bars GROUP BY file_key"""

QUALITY_REPORT_SQL = f"""{_W}, dim_date AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-30', INTERVAL 1 DAY)) AS DATE) AS date_key),
c AS (
  SELECT 'not_null' AS "check", 'price_bars' AS table_name, 'date' AS column_name,
         (SELECT count(*) FROM price_bars WHERE date IS NULL) AS failures
  UNION ALL SELECT 'not_null', 'price_bars', 'ticker', (SELECT count(*) FROM price_bars WHERE ticker IS NULL)
  UNION ALL SELECT 'not_null', 'price_bars', 'close', (SELECT count(*) FROM price_bars WHERE close IS NULL)
  UNION ALL SELECT 'unique', 'dim_company', 'company_key',
    (SELECT count(*) FROM (SELECT company_key FROM dim_company WHERE company_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'dim_company', 'company_key', (SELECT count(*) FROM dim_company WHERE company_key IS NULL)
  UNION ALL SELECT 'unique', 'dim_company', 'ticker',
    (SELECT count(*) FROM (SELECT ticker FROM dim_company WHERE ticker IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'dim_company', 'ticker', (SELECT count(*) FROM dim_company WHERE ticker IS NULL)
  UNION ALL SELECT 'unique', 'dim_date', 'date_key',
    (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'dim_date', 'date_key', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
  UNION ALL SELECT 'unique', 'fct_daily_prices', 'price_key',
    (SELECT count(*) FROM (SELECT price_key FROM fact WHERE price_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'fct_daily_prices', 'price_key', (SELECT count(*) FROM fact WHERE price_key IS NULL)
  UNION ALL SELECT 'not_null', 'fct_daily_prices', 'ticker', (SELECT count(*) FROM fact WHERE ticker IS NULL)
  UNION ALL SELECT 'not_null', 'fct_daily_prices', 'price_date', (SELECT count(*) FROM fact WHERE price_date IS NULL)
  UNION ALL SELECT 'not_null', 'fct_daily_prices', 'close_price', (SELECT count(*) FROM fact WHERE close_price IS NULL)
  UNION ALL SELECT 'relationships', 'fct_daily_prices', 'ticker',
    (SELECT count(*) FROM fact f WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.ticker = f.ticker))
  UNION ALL SELECT 'one_current_per_ticker', 'dim_company', 'ticker',
    (SELECT count(*) FROM (SELECT ticker FROM dim_company WHERE is_current GROUP BY 1 HAVING count(*) <> 1))
)
SELECT "check", table_name, column_name, failures, failures = 0 AS passed FROM c"""
