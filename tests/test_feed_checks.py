import datetime as dt
import math
import random
from decimal import Decimal

from tickwright import schemas as S
from tickwright.operators.feed_checks import adjustment_breaks, stale_price_runs


def _staging(spark, seed=9):
    rnd = random.Random(seed)
    rows = []
    for t in ["A", "B", "C"]:
        close, factor = 10.0, 0.95
        for i in range(200):
            if rnd.random() < 0.15:
                continue
            if rnd.random() > 0.3:
                close = round(close * (1 + rnd.uniform(-0.02, 0.02)), 2)
            if rnd.random() < 0.03:
                factor *= rnd.choice([0.98, 0.5, 1.001])
            adj = None if rnd.random() < 0.05 else round(close * factor, 6)
            rows.append((dt.date(2023, 1, 1) + dt.timedelta(days=i), t, close, close, close, close, adj,
                         Decimal(1), None, None, "f"))
    return rows, spark.createDataFrame(rows, S.struct(S.STAGING_DDL))


def test_stale_runs_match_direct_scan(spark):
    rows, df = _staging(spark)
    got = sorted((r.ticker, r.run_start, r.run_end, r.days, r.close_price)
                 for r in stale_price_runs(df, 3).collect())
    want = []
    for t in ["A", "B", "C"]:
        series = sorted((r[0], r[5]) for r in rows if r[1] == t)
        start = 0
        for i in range(1, len(series) + 1):
            if i == len(series) or series[i][1] != series[start][1]:
                if i - start >= 3:
                    want.append((t, series[start][0], series[i - 1][0], i - start, series[start][1]))
                start = i
    assert got == sorted(want)


def test_single_days_are_runs_when_asked_for(spark):
    rows, df = _staging(spark)
    every, longer = stale_price_runs(df, 1), stale_price_runs(df, 2)
    assert sum(r.days for r in every.collect()) == len(rows)
    assert sorted(longer.collect()) == sorted(every.where("days > 1").collect())


def test_adjustment_breaks_match_direct_scan(spark):
    rows, df = _staging(spark)
    got = {(r.ticker, r.price_date): r.change for r in adjustment_breaks(df, 0.005).collect()}
    want = {}
    for t in ["A", "B", "C"]:
        series = sorted((r[0], r[5], r[6]) for r in rows if r[1] == t)
        for (d0, c0, a0), (d1, c1, a1) in zip(series, series[1:]):
            f0 = a0 / c0 if a0 is not None and c0 > 0 else None
            f1 = a1 / c1 if a1 is not None and c1 > 0 else None
            if f0 is not None and f1 is not None and f0 > 0 and abs(f1 / f0 - 1) > 0.005:
                want[(t, d1)] = f1 / f0 - 1
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)
