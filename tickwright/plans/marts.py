"""Nightly transform jobs: staging view, company history, dimensions, fact."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas as S
from tickwright.operators import marts, scd2
from tickwright.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tickwright.sources.history_store import HistoryStore
from tickwright.workspace import VersionedTable, new_dir

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_stock_prices"


def build_staging(spark: SparkSession, root: str) -> DataFrame:
    """Clean, retype and deduplicate the raw table, exposed as the view
    ``stg_stock_prices`` that always reflects the raw table."""
    Warehouse(spark, root).staging.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned tickers of staging: the company snapshot's input."""
    from tickwright.operators.staging import distinct_tickers as tickers
    return tickers(Warehouse(spark, root).raw)


def classify_sector(spark: SparkSession, root: str) -> DataFrame:
    """Sector of every staged ticker from the fixed list, 'Other' otherwise."""
    return Warehouse(spark, root).classified_tickers


def company_snapshot_run(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         prior_history: DataFrame | None = None,
                         store_path: str | None = None) -> DataFrame:
    """One type-2 snapshot run: staged tickers classified by the sector list,
    applied to the prior history at ``as_of`` and stored; closed versions are
    not written again.

    With ``store_path`` the prior history is that of the store (unless
    ``prior_history`` is given), and it stays readable until the run commits.
    """
    store = HistoryStore(spark, store_path or new_dir(spark, "company_history"))
    if prior_history is not None:
        store.seed(prior_history)
    store.apply(Warehouse(spark, root, as_of).classified_tickers, as_of)
    return store.history()


def company_history_replay(spark: SparkSession, root: str,
                           store_path: str | None = None) -> DataFrame:
    """Company history built by applying every stored snapshot run in time
    order, each at its own instant, persisting the history after each run.

    A stopped replay resumes from ``store_path``: runs at or before the last
    committed run instant are skipped.  The list of run instants is the only
    thing brought to the driver.
    """
    snapshots = Warehouse(spark, root).table("company_snapshots")
    store = HistoryStore(spark, store_path or new_dir(spark, "company_history_replay"))
    runs = [r[0] for r in snapshots.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    done = store.last_run()
    for run_at in runs:
        if done is None or run_at > done:
            store.apply(snapshots.where(F.col("snapshot_at") == scd2.wall_clock(run_at)).select("ticker", "sector"), run_at)
    return store.history()


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """The same history as ``company_history_replay`` derived in one pass."""
    return Warehouse(spark, root).history


def build_dim_company(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      store_path: str | None = None) -> DataFrame:
    """Company dimension from the type-2 history, replacing the table in full."""
    store = VersionedTable(spark, store_path or new_dir(spark, "dim_company"))
    store.commit(Warehouse(spark, root, as_of).dim_company)
    return store.read(S.struct(S.DIM_COMPANY_DDL))


def build_dim_date(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Calendar dimension 2020-01-01 .. 2030-12-30, replacing the table in full.

    It is part of the mart build over the raw table; the raw contents do not
    change it, but trading days outside the calendar are counted and logged,
    since joins through the calendar drop them."""
    outside = (Warehouse(spark, root).raw.select("date").where(
        (F.col("date") < F.lit(marts.CALENDAR_START).cast("date"))
        | (F.col("date") >= F.lit(marts.CALENDAR_END_EXCLUSIVE).cast("date")))
        .agg(F.count_distinct("date")).first()[0])
    if outside:
        log.warning("%d trading days of the raw table fall outside the calendar", outside)
    store = VersionedTable(spark, store_path or new_dir(spark, "dim_date"))
    store.commit(marts.dim_date(spark), sort_by=["date_key"], partitions=1)
    return store.read(S.struct(S.DIM_DATE_DDL))


def build_fct_daily_prices(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           store_path: str | None = None) -> DataFrame:
    """Daily price fact, replacing the table in full, stored range-partitioned
    and sorted by (price_date, ticker) so date-range and ticker filters skip
    files and row groups."""
    store = VersionedTable(spark, store_path or new_dir(spark, "fct_daily_prices"))
    wh = Warehouse(spark, root, as_of)
    store.commit(marts.fact_in_day_order(wh.staged_rows, wh.dim_company))
    return store.read(S.struct(S.FACT_DDL))


def materialize_marts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      target: str | None = None, with_history: bool = True) -> dict[str, DataFrame]:
    """Build and commit the company history (unless ``with_history`` is
    false), both dimensions and the fact under ``target``; returns each table
    read back from storage, so later steps start from stored data rather than
    the whole lineage."""
    target = target or new_dir(spark, "marts")
    wh = Warehouse(spark, root, as_of)
    if with_history:
        history = VersionedTable(spark, f"{target}/dim_company_snapshot")
        history.commit(wh.history)
        hist_df = history.read(S.struct(S.HISTORY_DDL))
    else:
        hist_df = wh.history
    dim = VersionedTable(spark, f"{target}/dim_company")
    dim.commit(marts.dim_company(hist_df, as_of))
    dim_df = dim.read(S.struct(S.DIM_COMPANY_DDL))
    cal = VersionedTable(spark, f"{target}/dim_date")
    cal.commit(marts.dim_date(spark), sort_by=["date_key"], partitions=1)
    fact = VersionedTable(spark, f"{target}/fct_daily_prices")
    fact.commit(marts.fact_in_day_order(wh.staged_rows, dim_df))
    built = {"dim_company_snapshot": hist_df} if with_history else {}
    return {**built, "dim_company": dim_df,
            "dim_date": cal.read(S.struct(S.DIM_DATE_DDL)),
            "fct_daily_prices": fact.read(S.struct(S.FACT_DDL))}


def build_marts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                target: str | None = None) -> DataFrame:
    """Whole nightly transform: the staging view, company history, company
    and date dimensions and the fact, each committed as a new version.
    Returns one row per stored table with its row count."""
    build_staging(spark, root)
    built = materialize_marts(spark, root, as_of, target)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in built.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _sql():
    from tickwright.plans.warehouse import WAREHOUSE_CTES
    w = f"WITH {WAREHOUSE_CTES}"
    return {
        "build_staging": f"{w} SELECT * FROM staging",
        "distinct_tickers": f"{w} SELECT DISTINCT ticker FROM staged_rows",
        "company_history_replay": f"{w} SELECT *, md5(ticker || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id FROM history",
        "build_dim_company": f"{w} SELECT * FROM dim_company",
        "build_fct_daily_prices": f"{w} SELECT * FROM fact",
        "build_dim_date": """
            SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
                   CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
                   strftime(d, '%b') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
                   CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
                   strftime(d, '%a') AS day_name, dayofweek(d) NOT IN (0, 6) AS is_weekday,
                   dayofweek(d) IN (0, 6) AS is_weekend
            FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-30', INTERVAL 1 DAY)) AS d)""",
        "company_snapshot_run": f"""{w}
            SELECT t.ticker, coalesce(r.sector, 'Other') AS sector,
                   TIMESTAMP '2026-01-02 22:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
                   md5(t.ticker || '|2026-01-02 22:00:00.000000') AS scd_id
            FROM (SELECT DISTINCT ticker FROM staged_rows) t LEFT JOIN sector_rules r ON r.symbol = t.ticker""",
    }


# Oracles (DuckDB) over the raw tables registered as views, keyed by job name.
MARTS_SQL = _sql()
