import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwright import schemas as S
from tickwright.operators.reshape import wide_column, wide_to_long
from tickwright.sources import html, lake

UTC = dt.timezone.utc

# Listing page made up for the test: the first table lists AAPL inside a link
# and BRK.B, with Symbol as the second column; the second table is ignored.
PAGE = """<html><body><TABLE class="x"><thead><tr><th>Security</th><th> Symbol </th></tr></thead>
<tbody><tr><td>Apple</td><td><a href="/q/AAPL">AAPL</a></td></tr>
<tr><td>Berkshire</td><td>
 BRK.B </td></tr></tbody></TABLE>
<table><tr><th>Symbol</th></tr><tr><td>ZZZ</td></tr></table></body></html>"""


def test_html_first_table_symbols(spark):
    pages = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC), "u?page=1", PAGE),
                                   (2, dt.datetime(2024, 1, 1, tzinfo=UTC), "u?page=2", "<p>none</p>")],
                                  S.struct(S.PAGES_DDL))
    got = [tuple(r) for r in html.table_symbols(pages).orderBy("position").collect()]
    assert got == [(1, 2, "AAPL"), (1, 3, "BRK-B")]


def test_wide_to_long_keeps_nulls_and_reports_missing(spark):
    cols = {"date": "DATE"}
    for s in ("AAA", "BBB"):
        for f in ("Open", "High", "Low", "Close", "Adj Close", "Volume"):
            cols[wide_column(s, f)] = "DOUBLE"
    schema = ", ".join(f"`{c}` {t}" for c, t in cols.items())
    rows = [(dt.date(2024, 1, 2), 1.0, None, 0.5, 1.1, 1.0, 10.0, 2.0, 2.2, 1.9, float("nan"), 2.0, 20.0),
            (dt.date(2024, 1, 3), 1.1, 1.2, 1.0, 1.15, 1.1, None, 2.1, 2.3, 2.0, 2.2, 2.2, 30.0)]
    out = wide_to_long(spark.createDataFrame(rows, schema), ["AAA", "BBB", "ZZZ"])
    got = sorted((r.ticker, r.date, r.high, r.volume) for r in out.collect())
    assert got == [("AAA", dt.date(2024, 1, 2), None, 10.0), ("AAA", dt.date(2024, 1, 3), 1.2, None),
                   ("BBB", dt.date(2024, 1, 3), 2.3, 30.0)]
    assert out.columns == ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]


def test_latest_partition_skips_test_runs(spark):
    objs = spark.createDataFrame(
        [(f"raw/date={p}/part-000/prices.parquet", 1, dt.datetime(2024, 1, 1, tzinfo=UTC))
         for p in ("2024-01-05", "2024-01-08", "test_2024-01-09")] +
        [("raw/manifests/x.json", 1, dt.datetime(2024, 1, 1, tzinfo=UTC))], S.struct(S.LAKE_OBJECTS_DDL))
    assert lake.latest_partition(objs).collect()[0][0] == "2024-01-08"
    none = objs.where(F.col("object_key").contains("test"))
    with pytest.raises(Exception):
        lake.latest_partition(none).collect()
    manifest = lake.partition_manifest(objs, "2024-02-01").collect()
    assert [tuple(r) for r in manifest] == [(None, None, False)]


def _landing(spark, key, n, ticker="AAA"):
    rows = [(1704153600000 + i * 86_400_000, 1.0, 1.1, 0.9, 1.0, 1.0, 1000.5, ticker,
             dt.datetime(2024, 1, 10, 22, tzinfo=UTC), key) for i in range(n)]
    return spark.createDataFrame(rows, S.struct(S.LANDING_DDL))


def _objects(spark, *entries):
    return spark.createDataFrame([(k, s, dt.datetime(2024, 1, 10, 23, tzinfo=UTC)) for k, s in entries],
                                 S.struct(S.LAKE_OBJECTS_DDL))


def test_html_rows_and_cells_without_closing_tags(spark):
    # Page made up for the test: rows and cells left unclosed, as HTML allows.
    page = ("<table><tr><th>Name<th>Symbol<tr><td>Alpha<td><b>AAA</b>"
            "<tr><td>Beta<td> BB.C </table><table><tr><th>Symbol<tr><td>ZZZ</table>")
    pages = spark.createDataFrame([(7, dt.datetime(2024, 1, 1, tzinfo=UTC), "u", page)], S.struct(S.PAGES_DDL))
    got = [tuple(r) for r in html.table_symbols(pages).orderBy("position").collect()]
    assert got == [(7, 2, "AAA"), (7, 3, "BB-C")]


def test_partition_name_uses_the_first_marker(spark):
    df = spark.createDataFrame([("raw/date=2024-01-05/x/raw/date=9/p",), ("raw/date=2024-01-06",), ("other",)],
                               "object_key STRING")
    got = [r[0] for r in df.select(lake.partition_name(F.col("object_key"))).collect()]
    assert got == ["2024-01-05", "2024-01-06", None]
