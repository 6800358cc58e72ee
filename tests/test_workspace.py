import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwright import workspace
from tickwright.workspace import PartitionedStore, VersionedTable, finish_swaps, replace_files


def test_partitioned_commit_rewrites_only_touched_partitions(spark):
    store = PartitionedStore(spark, tempfile.mkdtemp(prefix="ps-"),
                             F.date_format(F.col("d"), "yyyy-MM"), "month")
    rows = [(dt.date(2024, m, 1 + i), float(i)) for m in (1, 2, 3) for i in range(3)]
    base = spark.createDataFrame(rows, "d DATE, v DOUBLE")
    store.commit({"t": (base, None)})
    before = store.parts("t")
    assert sorted(before) == ["2024-01", "2024-02", "2024-03"]
    feb = spark.createDataFrame([(dt.date(2024, 2, 9), 9.0)], "d DATE, v DOUBLE")
    store.commit({"t": (feb, ["2024-02"])}, meta={"step": 2})
    after = store.parts("t")
    assert after["2024-01"] == before["2024-01"] and after["2024-03"] == before["2024-03"]
    assert after["2024-02"] != before["2024-02"]
    got = sorted((r.d, r.v) for r in store.read("t", "d DATE, v DOUBLE").collect())
    assert got == sorted([r for r in rows if r[0].month != 2] + [(dt.date(2024, 2, 9), 9.0)])
    store.commit({"t": (feb.limit(0), ["2024-03"])})
    assert sorted(store.parts("t")) == ["2024-01", "2024-02"]
    assert PartitionedStore(spark, store.log.path, F.lit(""), "month").meta().get("step") is None


@pytest.mark.parametrize("partitioned", [False, True])
def test_keys_that_come_back_each_day_are_not_stored_in_every_row(spark, tmp_path, partitioned):
    tickers, days = 40_000, 4
    rows = spark.range(0, tickers * days, 1, 1).select(
        F.floor(F.col("id") / tickers).alias("day"), F.md5((F.col("id") % tickers).cast("string")).alias("company_key"))
    if partitioned:
        PartitionedStore(spark, str(tmp_path), F.lit("2024-01"), "month").commit({"t": (rows, None)}, in_place=True)
    else:
        VersionedTable(spark, str(tmp_path)).commit(rows)
    groups = [g for f in tmp_path.rglob("data/**/*.parquet") for m in [pq.ParquetFile(f).metadata] for g in map(m.row_group, range(m.num_row_groups))]
    assert sum(g.num_rows for g in groups) == tickers * days
    assert sum(g.column(1).total_compressed_size for g in groups) < 8 * tickers * days


@pytest.mark.parametrize("whole_folders", [True, False], ids=["folders", "files"])
def test_interrupted_replacement_ends_with_all_new_rows(spark, tmp_path, monkeypatch, whole_folders):
    monkeypatch.setattr(workspace, "_moves_folders", lambda fs: whole_folders)
    make = workspace._move
    made = []

    def stopping_after(n):
        def move(fs, source, target):
            if len(made) == n:
                raise OSError("stopped by the test")
            make(fs, source, target)
            made.append(target)
        return move

    read = lambda: sorted(r.id for r in spark.read.parquet(folder).collect())
    for n in range(20):
        folder = str(tmp_path / f"stop-{n}" / "run_date=2026-01-02")
        replace_files(spark.range(5).repartition(2), folder)
        made.clear()
        monkeypatch.setattr(workspace, "_move", stopping_after(n))
        try:
            replace_files(spark.range(100, 107).repartition(2), folder)
            finished = True
        except OSError:
            finished = False
        monkeypatch.setattr(workspace, "_move", make)
        assert finish_swaps(folder) == (0 if finished else 1)
        assert read() == list(range(100, 107))
        if finished:
            break
    assert finished and n >= (2 if whole_folders else 4)
    # A run that fails before its rows are written leaves the rows as they are.
    with pytest.raises(Exception):
        replace_files(spark.range(3).select(F.raise_error(F.lit("no rows")).alias("id")), folder)
    assert replace_files(spark.range(0), folder) == 0 and read() == list(range(100, 107))
