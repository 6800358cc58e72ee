"""Streaming jobs over small landing files built by the tests."""

import datetime as dt
import os
import random
import tempfile

from tickwright import schemas as S
from tickwright.operators.staging import build_staging
from tickwright.streaming import run_monitor
from tickwright.workspace import VersionedTable

UTC = dt.timezone.utc


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for f in range(4):
        extracted = dt.datetime(2024, 1, 10 + f, 22, tzinfo=UTC)
        for _ in range(30):
            day = 1704153600000 + rnd.randint(0, 5) * 86_400_000
            ticker = rnd.choice(["AAA", " aaa ", "BBB", "", None, "CCC"])
            close = None if rnd.random() < 0.1 else round(rnd.uniform(1, 2), 2)
            rows.append((day, 1.0, 2.0, 0.5, close, close, 100.0, ticker, extracted, f"k{f}"))
    return rows


def _write_files(spark, rows, folder):
    for key in sorted({r[-1] for r in rows}):
        part = [r for r in rows if r[-1] == key]
        spark.createDataFrame(part, S.struct(S.LANDING_DDL)).coalesce(1).write.parquet(f"{folder}/{key}")


def test_run_monitor_counts(spark):
    rows = _rows(2)
    src = tempfile.mkdtemp(prefix="landing-")
    for key in ("k0", "k1", "k2", "k3"):
        part = [r for r in rows if r[-1] == key]
        spark.createDataFrame(part, S.struct(S.LANDING_DDL)).coalesce(1).write.mode("append").parquet(src)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="mon-"))
    run_monitor.stream_run_monitor(spark, src, table, os.path.join(tempfile.mkdtemp(), "c"))
    got = {r.extracted_at: (r.rows, r.files, r.tickers) for r in table.read().collect()}
    want = {}
    for r in rows:
        n, files, tickers = want.get(r[8], (0, set(), set()))
        t = None if r[7] is None else r[7].strip(" ").upper()
        want[r[8]] = (n + 1, files | {r[9]}, tickers | ({t} if t else set()))
    assert {k.replace(tzinfo=None): v for k, v in got.items()} == {
        k.astimezone(UTC).replace(tzinfo=None): (n, len(f), len(t)) for k, (n, f, t) in want.items()}
