"""Point-in-time analysis jobs over the fact and the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import marts, scd2
from tickwright.operators.pit import pit_join
from tickwright.operators.volatility import top_volatility, volatility_by_group
from tickwright.plans.warehouse import DEFAULT_AS_OF, Warehouse

DEFAULT_SINCE = "2025-01-01"
DEFAULT_INITIAL_VALID_FROM = "2020-01-01 00:00:00"


def _since(df: DataFrame, since: str) -> DataFrame:
    return df.where(F.col("price_date") >= F.lit(since).cast("date"))


def pit_join_date(spark: SparkSession, root: str) -> DataFrame:
    """Each staged bar with the company version valid on its trading day
    (date grain); bars without a version are kept with nulls."""
    wh = Warehouse(spark, root)
    joined = pit_join(wh.staging, wh.dim_company, how="left", grain="date")
    return joined.select("ticker", "price_date", "sector", "valid_from")


def pit_join_timestamp(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Each fact row with the version valid at its trading day's midnight;
    rows before a ticker's first version are dropped."""
    wh = Warehouse(spark, root, marts=marts)
    joined = pit_join(wh.priced, wh.dim_company, how="inner", grain="timestamp")
    return joined.select("ticker", "price_date", "sector", "valid_from")


def fact_slice(spark: SparkSession, root: str, start: str = DEFAULT_SINCE,
               end: str | None = None, ticker: str | None = None,
               marts: str | None = None) -> DataFrame:
    """Fact rows with start <= price_date < end, optionally one ticker.  The
    date bounds reach the Parquet scan as pushed filters (of the raw table,
    or of the stored fact, whose files are sorted by date, with ``marts``)."""
    fact = Warehouse(spark, root, marts=marts).fact
    cond = F.col("price_date") >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col("price_date") < F.lit(end).cast("date"))
    if ticker is not None:
        cond = cond & (F.col("ticker") == F.lit(ticker))
    return fact.where(cond)


def _volatility(fact: DataFrame, dim: DataFrame, since: str, grain: str) -> DataFrame:
    joined = pit_join(_since(fact, since), dim, how="inner", grain=grain, carry=("sector",))
    return volatility_by_group(joined).select(
        "sector", "ticker", "avg_daily_return", "volatility", "trading_days")


def sector_volatility(spark: SparkSession, root: str, since: str = DEFAULT_SINCE,
                      marts: str | None = None) -> DataFrame:
    """Mean and sample deviation of daily percentage change per (sector,
    ticker) since a date, sector taken at the trading day's midnight."""
    wh = Warehouse(spark, root, marts=marts)
    return _volatility(wh.priced, wh.dim_company, since, "timestamp")


def sector_volatility_top10(spark: SparkSession, root: str, since: str = DEFAULT_SINCE,
                            n: int = 10, marts: str | None = None) -> DataFrame:
    """The ten most volatile (sector, ticker) groups since a date."""
    return top_volatility(sector_volatility(spark, root, since, marts), n)


def sector_volatility_date_grain(spark: SparkSession, root: str, since: str = DEFAULT_SINCE,
                                 n: int = 10, marts: str | None = None) -> DataFrame:
    """Flagship ranking with the sector taken at date grain (a change day
    counts under the new sector)."""
    wh = Warehouse(spark, root, marts=marts)
    return top_volatility(_volatility(wh.priced, wh.dim_company, since, "date"), n)


def sector_volatility_backdated(spark: SparkSession, root: str, since: str = DEFAULT_SINCE,
                                as_of: str = DEFAULT_AS_OF,
                                initial_valid_from: str = DEFAULT_INITIAL_VALID_FROM,
                                n: int = 10) -> DataFrame:
    """Flagship ranking on a history built by one snapshot run of the staged
    tickers at ``as_of`` whose first versions are backdated, so earlier
    prices find a sector."""
    wh = Warehouse(spark, root, as_of)
    history = scd2.apply_snapshot(scd2.empty_history(spark), wh.classified_tickers, as_of,
                                  check_as_of=False)
    dim = marts.dim_company(scd2.backdate_first_versions(history, initial_valid_from), as_of)
    return top_volatility(_volatility(wh.priced, dim, since, "timestamp"), n)


def current_companies(spark: SparkSession, root: str) -> DataFrame:
    """The open version of each company: current sector and since when."""
    dim = Warehouse(spark, root).dim_company
    return dim.where(F.col("is_current")).select("ticker", "sector", "valid_from")


def company_sector_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded sector change: old and new sector and the instant."""
    return scd2.sector_changes(Warehouse(spark, root).history)


def _sql():
    from tickwright.operators.volatility import VOLATILITY_SQL
    from tickwright.plans.warehouse import WAREHOUSE_CTES
    w = f"WITH {WAREHOUSE_CTES}"
    vol = VOLATILITY_SQL.format(since=DEFAULT_SINCE)
    date_grain = vol.replace(
        "CAST(f.price_date AS TIMESTAMP) >= c.valid_from AND CAST(f.price_date AS TIMESTAMP) < c.valid_to",
        "f.price_date >= CAST(c.valid_from AS DATE) AND f.price_date < CAST(c.valid_to AS DATE)")
    order = " ORDER BY volatility DESC NULLS FIRST, ticker ASC NULLS FIRST, sector ASC NULLS FIRST LIMIT 10"
    return {
        "sector_volatility": f"{w} {vol}",
        "sector_volatility_top10": f"{w} {vol} {order}",
        "sector_volatility_date_grain": f"{w} {date_grain} {order}",
        "pit_join_date": f"""{w} SELECT p.ticker, p.price_date, c.sector, c.valid_from FROM staging p
            LEFT JOIN dim_company c ON p.ticker = c.ticker
             AND p.price_date >= CAST(c.valid_from AS DATE) AND p.price_date < CAST(c.valid_to AS DATE)""",
        "pit_join_timestamp": f"""{w} SELECT f.ticker, f.price_date, c.sector, c.valid_from FROM fact f
            JOIN dim_company c ON f.ticker = c.ticker
             AND CAST(f.price_date AS TIMESTAMP) >= c.valid_from AND CAST(f.price_date AS TIMESTAMP) < c.valid_to""",
        "fact_slice": f"{w} SELECT * FROM fact WHERE price_date >= DATE '{DEFAULT_SINCE}'",
        "current_companies": f"{w} SELECT ticker, sector, valid_from FROM dim_company WHERE is_current",
        "company_sector_changes": f"""{w} SELECT b.ticker, b.valid_from AS changed_at, a.sector AS old_sector,
            b.sector AS new_sector FROM history a JOIN history b
            ON a.ticker = b.ticker AND a.valid_to = b.valid_from""",
    }


# Oracles (DuckDB) over the raw tables registered as views, keyed by job name.
ANALYTICS_SQL = _sql()


def _backdated_sql() -> str:
    from tickwright.operators.marts import DIM_COMPANY_SQL, FACT_SQL
    from tickwright.operators.staging import DEDUP_SQL, STAGED_ROWS_SQL
    from tickwright.operators.volatility import VOLATILITY_SQL
    history = """SELECT t.ticker, coalesce(r.sector, 'Other') AS sector,
        TIMESTAMP '2020-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
        FROM (SELECT DISTINCT ticker FROM staged_rows) t LEFT JOIN sector_rules r ON r.symbol = t.ticker"""
    return (f"WITH staged_rows AS ({STAGED_ROWS_SQL}), staging AS ({DEDUP_SQL}), history AS ({history}), "
            f"dim_company AS ({DIM_COMPANY_SQL}), fact AS ({FACT_SQL}) "
            f"{VOLATILITY_SQL.format(since=DEFAULT_SINCE)} "
            "ORDER BY volatility DESC NULLS FIRST, ticker ASC NULLS FIRST, sector ASC NULLS FIRST LIMIT 10")


ANALYTICS_SQL["sector_volatility_backdated"] = _backdated_sql()
