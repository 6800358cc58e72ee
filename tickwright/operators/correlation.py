"""Pairwise correlation of daily returns for every two tickers.

The all-pairs matrix is computed as matrix products of blocks of tickers: each
block is one row with the series of its tickers, and every two blocks meet in a
task.  Pairing the blocks reads them again instead of shuffling copies, and a
task gives finished correlations, so that nothing but the result grows with the
number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.workspace import new_dir

#: Tickers of one block whose pairs are returned together.
TILE = 128


def _matrix(block: pa.Array, first: int, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and (tickers x days) returns of a block; nan where a day is missing."""
    series = block.flatten()
    values = series.field("values")
    sizes = np.diff(values.offsets.to_numpy())
    matrix = np.full((len(series), days), np.nan)
    matrix[np.repeat(np.arange(len(series)), sizes), series.field("days").flatten().to_numpy() - first] = values.flatten().to_numpy()
    return np.array(series.field("ticker").to_pylist(), object), matrix


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation over them (nan: undefined) of each row of
    ``x`` with each row of ``y``."""
    mx, my = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x, nan=0.0), np.nan_to_num(y, nan=0.0)
    n, sx, sy = mx @ my.T, x @ my.T, mx @ y.T
    sxx, syy = (x * x) @ my.T, mx @ (y * y).T
    va, vb = n * sxx - sx * sx, n * syy - sy * sy
    # A constant series can leave rounding noise in n*sxx - sx^2; treat
    # variances below 1e-12 of the raw second moment as zero.
    varied = (n >= 2) & (va > 1e-12 * n * sxx) & (vb > 1e-12 * n * syy)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = np.clip((n * (x @ y.T) - sx * sy) / np.sqrt(va * vb), -1, 1)
    return n.astype(np.int64), np.where(varied, found, np.nan)


def _pairs(first: int, days: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (names_a, x), (names_b, y) = (_matrix(batch.column(c).slice(i, 1), first, days) for c in ("series_a", "series_b"))
                same = batch.column("a")[i] == batch.column("b")[i]
                for start in range(0, len(names_a), TILE):
                    n, found = correlations(x[start:start + TILE], y)
                    before = names_a[start:start + TILE, None] < names_b[None, :]
                    row, column = np.nonzero((n > 0) & (before if same else True))
                    one, two = names_a[start + row], names_b[column]
                    ordered, found = before[row, column], found[row, column]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.where(ordered, one, two), pa.string()), pa.array(np.where(ordered, two, one), pa.string()),
                         pa.array(n[row, column]), pa.array(found, mask=np.isnan(found))],
                        ["ticker_a", "ticker_b", "n_days", "correlation"])
    return run


def pairwise_correlation(returns: DataFrame, value: str = "return_pct", block: int = 1024) -> DataFrame:
    """One row per ticker pair (ticker_a < ticker_b) with at least one common
    day: n_days and the Pearson correlation over the common days (null below
    two days or with a constant series)."""
    spark = returns.sparkSession
    folder = new_dir(spark, "return_series")
    r = returns.where(F.col(value).isNotNull() & ~F.isnan(value) & F.col("ticker").isNotNull())
    r.groupBy("ticker").agg(F.collect_list(F.struct(F.unix_date("price_date").alias("day"), F.col(value).cast("double").alias("r"))).alias("s")).select(
        "ticker", F.col("s.day").alias("days"), F.col("s.r").alias("values")).write.parquet(folder)
    series = spark.read.schema("ticker STRING, days ARRAY<INT>, values ARRAY<DOUBLE>").parquet(folder)
    n, first, last = series.agg(F.count("*"), F.min(F.array_min("days")), F.max(F.array_max("days"))).first()
    n_blocks = max(1, math.ceil(n / block))
    blocks = (series.groupBy(F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("ticker", "days", "values")).alias("series")).repartitionByRange(n_blocks, "block"))
    a, b = (blocks.select(F.col("block").alias(x), F.col("series").alias(f"series_{x}")) for x in ("a", "b"))
    return a.join(b, F.col("a") <= F.col("b")).mapInArrow(
        _pairs(first or 0, (last or 0) - (first or 0) + 1), "ticker_a STRING, ticker_b STRING, n_days BIGINT, correlation DOUBLE")
