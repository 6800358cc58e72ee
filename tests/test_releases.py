"""What stays published or stored when a replacing job runs again or fails."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwright.operators import extract
from tickwright.plans import releases
from tickwright.plans.warehouse import Warehouse
from tickwright.sources.batches import read_batches

AS_OF = dt.datetime(2025, 12, 31, 22)


def test_failed_release_keeps_the_published_marts(spark, tmp_path):
    wh = Warehouse(spark, data_dir("sf0.001"))
    first = releases.release_marts(wh.raw, wh.sector_rules, str(tmp_path))["fct_daily_prices"].count()
    conflict = wh.sector_rules.unionByName(wh.sector_rules.withColumn("sector", F.lit("Elsewhere")))
    with pytest.raises(Exception, match="conflicting values|data checks failed"):
        releases.release_marts(wh.raw, conflict, str(tmp_path))
    assert releases.published_marts(spark, str(tmp_path))["fct_daily_prices"].count() == first > 0


def test_failed_backfill_keeps_the_partition(spark, tmp_path):
    root, landing = data_dir("sf0.001"), str(tmp_path)
    rows = releases.history_backfill(spark, root, landing_root=landing).count()
    releases.history_backfill(spark, root, landing_root=landing)
    with pytest.raises(RuntimeError):
        releases.history_backfill(spark, root, "2019-01-01 22:00:00", landing)
    assert spark.read.parquet(landing).count() == rows > 0


def test_spread_of_symbols_over_batches_never_changes_the_rows(spark, tmp_path):
    staging = Warehouse(spark, data_dir("sf0.001")).staging
    symbols = staging.select(F.col("ticker").alias("symbol")).distinct()
    spreads = [F.lit(1), F.pmod(F.hash("symbol"), F.lit(7)), F.explode(F.array(F.lit(1), F.pmod(F.hash("symbol"), F.lit(3)) + 2))]
    found = [extract.landed_rows(read_batches(spark, releases.fetch_batches(
        staging, symbols.select("symbol", spread.alias("batch")), "2025-12-31", str(tmp_path / str(k))), releases.BATCH_DDL), AS_OF)
        for k, spread in enumerate(spreads)]
    assert found[0].count() > 0
    for other in found[1:]:
        assert found[0].exceptAll(other).isEmpty() and other.exceptAll(found[0]).isEmpty()


def test_batches_with_other_columns_are_put_together_by_name(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    for name, columns in {"one": {"Date": [day], "Close": [1.5], "Adj Close": [1.4], "Volume": [7], "ticker": ["A"]},
                          "two/deep": {"ticker": ["B", "C"], "volume": [2.0, None], "close": [3.0, None], "date": [day, day], "Dividends": [0, 0]},
                          "three": {"ticker": pa.array([], pa.string())}}.items():
        (tmp_path / name).mkdir(parents=True)
        pq.write_table(pa.table(columns), tmp_path / name / "bars.parquet")
    bars = read_batches(spark, str(tmp_path), releases.BATCH_DDL)
    rows = {r.ticker: r for r in bars.collect()}
    assert (rows["A"].adj_close, rows["A"].volume, rows["A"].open) == (1.4, 7.0, None)
    assert (rows["B"].adj_close, rows["B"].volume, rows["B"].date) == (None, 2.0, day)
    assert [r.ticker for r in extract.landed_rows(bars, AS_OF).orderBy("ticker").collect()] == ["A", "B"]
