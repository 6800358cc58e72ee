"""Jobs that replace whole stored tables: a checked release of the marts, a
rebuild of the raw table and the first load of the price history."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas as S
from tickwright.operators import extract, marts, quality, scd2, staging
from tickwright.operators.sectors import classify_sector
from tickwright.plans.analytics import DEFAULT_INITIAL_VALID_FROM
from tickwright.plans.ingest import _PAGE_SYMBOLS, DEFAULT_EXTRACT_AS_OF, DEFAULT_LOAD_DAY, raw_store
from tickwright.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tickwright.sources import html
from tickwright.sources.batches import read_batches
from tickwright.workspace import PARQUET_OPTIONS, VersionedTable, new_dir, replace_files

log = logging.getLogger(__name__)

MART_DDL = {"dim_company": S.DIM_COMPANY_DDL, "dim_date": S.DIM_DATE_DDL, "fct_daily_prices": S.FACT_DDL}


def published_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The marts last released under ``target``; empty before the first release."""
    release = VersionedTable(spark, target).latest()
    return {} if release is None else {
        name: spark.read.schema(ddl).parquet(f"{release['data_path']}/{name}") for name, ddl in MART_DDL.items()}


def release_marts(raw: DataFrame, sector_rules: DataFrame, target: str, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Builds the marts from the raw rows that keep the not-null rules, checks
    them, and publishes all three by one log record.

    Raw rows that break a rule are written to ``quarantine`` beside the marts,
    once per rule.  When a check fails the run fails, and the marts published
    before stay.
    """
    spark = raw.sparkSession
    folder = new_dir(spark, "releases")
    quality.raw_not_null_rows(raw).write.parquet(f"{folder}/quarantine")
    usable = raw.where("date is not null and ticker is not null and close is not null")
    history = scd2.apply_snapshot(scd2.empty_history(spark), classify_sector(staging.distinct_tickers(usable), sector_rules),
                                  as_of, check_as_of=False)

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/{name}")
        return spark.read.schema(MART_DDL[name]).parquet(f"{folder}/{name}")

    companies = write("dim_company", marts.dim_company(scd2.backdate_first_versions(history, DEFAULT_INITIAL_VALID_FROM), as_of))
    days = write("dim_date", marts.dim_date(spark))
    prices = write("fct_daily_prices", marts.fact_in_day_order(staging.staged_rows(usable), companies))
    quality.reported(quality.quality_report(usable, companies, days, prices), gate=True)
    VersionedTable(spark, target).commit_path(folder, {"as_of": as_of})
    return published_marts(spark, target)


def checked_mart_release(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """The daily price fact after a release of the marts under ``target`` (a
    fresh folder when not given)."""
    wh = Warehouse(spark, root)
    return release_marts(wh.raw, wh.sector_rules, target or new_dir(spark, "published"), as_of)["fct_daily_prices"]


def raw_table_rebuild(spark: SparkSession, root: str, load_day: str = DEFAULT_LOAD_DAY, store_path: str | None = None) -> DataFrame:
    """The raw table with every landing file's current content, whatever was
    loaded of it before.

    One record replaces the table and adds the files to the load history, so an
    incremental load afterwards finds nothing new.  A value that does not fit
    fails the job and leaves the table as it was.
    """
    wh = Warehouse(spark, root)
    store = raw_store(spark, root, store_path)
    store.rebuild(wh.table("landing_bars"), wh.table("lake_objects"), load_day)
    return store.table()


BATCH_DDL = "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume DOUBLE, ticker STRING"


def fetch_batches(store: DataFrame, symbols: DataFrame, end: str, folder: str) -> str:
    """Writes the bars before ``end`` of ``symbols`` (symbol, batch) as one
    folder of files for each batch; returns ``folder``."""
    bars = store.where(F.col("price_date") < F.lit(end).cast("date")).join(symbols, F.col("ticker") == F.col("symbol"))
    bars.select(*extract.vendor_columns(), "batch").write.partitionBy("batch").parquet(folder)
    return folder


def history_backfill(spark: SparkSession, root: str, as_of: str = DEFAULT_EXTRACT_AS_OF,
                     landing_root: str | None = None) -> DataFrame:
    """The whole price history of every symbol listed up to ``as_of``, landed as
    the partition ``run_date=<as_of date>`` of ``landing_root``.

    The history comes in one batch for each listing page, with the bars of the
    symbols that no earlier page lists, and the batches are put together by
    column name.  Without any row the job fails; whatever fails, the earlier
    partition stays.
    """
    instant = _dt.datetime.fromisoformat(str(as_of))
    wh = Warehouse(spark, root)
    pages = wh.table("constituent_pages").where(F.col("fetched_at") <= F.lit(f"{instant}+00:00").cast("timestamp"))
    symbols = html.table_symbols(pages).where("symbol is not null").groupBy("symbol").agg(F.min("page_id").alias("batch"))
    batches = fetch_batches(wh.staging, symbols, instant.date().isoformat(), new_dir(spark, "vendor-batches"))
    rows = extract.landed_rows(read_batches(spark, batches, BATCH_DDL), instant)
    path = f"{landing_root or new_dir(spark, 'landing')}/run_date={instant.date()}"
    if not replace_files(rows.repartitionByRange("ticker", "date").sortWithinPartitions("ticker", "date"), path):
        raise RuntimeError("no listed symbol has any price history")
    landed = spark.read.schema(rows.schema).parquet(path)
    missing = extract.missing_symbols(symbols, landed)
    report = new_dir(spark, "missing-symbols")
    missing.write.parquet(report)
    log.info("history backfill %s: listed symbols without data are in %s", instant.date(), report)
    return landed.select(*extract.LANDED_COLUMNS)


def _release_sql() -> str:
    history = """SELECT t.ticker, coalesce(r.sector, 'Other') AS sector,
        TIMESTAMP '2020-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
        FROM (SELECT DISTINCT ticker FROM staged_rows) t LEFT JOIN sector_rules r ON r.symbol = t.ticker"""
    return (f"WITH staged_rows AS ({staging.STAGED_ROWS_SQL}), staging AS ({staging.DEDUP_SQL}), history AS ({history}), "
            f"dim_company AS ({marts.DIM_COMPANY_SQL}) {marts.FACT_SQL}")


# Oracles (DuckDB) over the raw tables registered as views.
CHECKED_MART_RELEASE_SQL = _release_sql()

RAW_TABLE_REBUILD_SQL = """
SELECT date, open, high, low, close, adj_close, volume, ticker, extracted_at, load_date, source_file
FROM price_bars WHERE source_file NOT IN (SELECT file_key FROM landing_bars)
UNION ALL
SELECT CAST(DATE '1970-01-01' + CAST(floor(date / 86400000.0) AS INTEGER) AS DATE), open, high, low, close, adj_close,
       CAST(round(volume) AS DECIMAL(20,0)), ticker, timezone('UTC', extracted_at), DATE '2026-01-02', file_key
FROM landing_bars"""

HISTORY_BACKFILL_SQL = _PAGE_SYMBOLS + f""",
staging AS ({staging.STAGING_SQL})
SELECT price_date AS date, open_price AS open, high_price AS high, low_price AS low, close_price AS close,
       adj_close_price AS adj_close, CAST(volume AS DOUBLE) AS volume, ticker, TIMESTAMP '2025-12-31 22:00:00' AS extracted_at
FROM staging
WHERE ticker IN (SELECT symbol FROM page_symbols WHERE symbol IS NOT NULL AND fetched_at <= TIMESTAMPTZ '2025-12-31 22:00:00+00')
  AND price_date < DATE '2025-12-31' AND NOT isnan(close_price)"""
