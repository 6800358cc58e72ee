"""What stored tables and published files hold after repeated runs."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwright import schemas as S
from tickwright.plans import reports
from tickwright.plans.warehouse import Warehouse
from tickwright.sources import lake
from tickwright.workspace import PartitionedStore


def _landing(spark, key, n):
    rows = [(1704844800000 + i * 86400000, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, "AAA", dt.datetime(2024, 1, 10), key) for i in range(n)]
    return spark.createDataFrame(rows, S.struct(S.LANDING_DDL))


def test_only_asked_partitions_are_opened(spark, tmp_path):
    store = PartitionedStore(spark, str(tmp_path), F.col("m"), "month")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "m STRING, v INT")
    store.commit({"t": (rows, None)})
    read = store.read("t", rows.schema, ["b", "c"])
    assert [tuple(r) for r in read.collect()] == [("b", 2)] and len(read.inputFiles()) == 1


def test_every_ticker_has_a_return_regime(spark):
    root = data_dir("odd")
    labels = reports.return_regime_clusters(spark, root)
    assert labels.where("regime is not null").count() == Warehouse(spark, root).priced.select("ticker").distinct().count()


def test_distinct_ticker_estimate_counts_the_empty_ticker(spark):
    root = data_dir("sf0.001")
    exact = Warehouse(spark, root).staged_rows.groupBy("price_date").agg(F.count_distinct("ticker").alias("n"))
    rows = reports.approx_distinct_tickers_daily(spark, root).join(exact, "price_date").collect()
    assert rows and all(abs(r.est_tickers - r.n) <= 0.05 * r.n for r in rows)


def test_publishing_copies_markers_and_finds_marker_only_partitions(spark, tmp_path):
    source, target = tmp_path / "store", tmp_path / "lake"
    for key in ("raw/date=2024-01-01/part-000/prices.parquet", "raw/date=2024-01-01/_SUCCESS",
                "raw/date=2024-01-01/part-000/.prices.parquet.crc", "raw/date=2023-12-31/part-000/prices.parquet"):
        os.makedirs((source / key).parent, exist_ok=True)
        (source / key).write_bytes(b"x" * len(key))
    published = lake.publish_partition(spark, str(source), str(target)).collect()
    assert [r.object_key for r in published] == ["raw/date=2024-01-01/part-000/prices.parquet"]
    copied = {r.object_key: r.size_bytes for r in lake.list_objects(spark, str(target)).collect()}
    assert copied == {k: len(k) for k in copied} and len(copied) == 3
    os.makedirs(source / "raw/date=2024-01-02")
    (source / "raw/date=2024-01-02/_SUCCESS").write_bytes(b"")
    assert lake.latest_partition(lake.list_objects(spark, str(source))).first()[0] == "2024-01-02"


def test_folders_of_a_level_are_listed_by_several_tasks(spark, tmp_path):
    for k in range(12):
        (tmp_path / f"a{k % 3}" / f"b{k}" / "c").mkdir(parents=True)
        (tmp_path / f"a{k % 3}" / f"b{k}" / "c" / "file").write_text("x" * k)
    (tmp_path / "top").write_text("")
    listed = lake.list_objects(spark, str(tmp_path))
    assert {(r.object_key, r.size_bytes) for r in listed.collect()} == {("top", 0)} | {(f"a{k % 3}/b{k}/c/file", k) for k in range(12)}
    dealt = lake.spread(spark.createDataFrame([(str(k),) for k in range(40)], "path STRING"), "path")
    assert dealt.select(F.spark_partition_id()).distinct().count() > 4
