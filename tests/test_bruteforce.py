"""Jobs without SQL against direct pandas/numpy computations on small data."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from tickwright import schemas as S
from tickwright.operators.anomaly import anomaly_scores
from tickwright.operators.correlation import pairwise_correlation
from tickwright.operators.regimes import PROFILE, cluster_regimes, return_profiles


def _returns(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for t in ["A", "B", "C", "D", "E"]:
        for i in range(400):
            if rnd.random() < 0.2:
                continue
            day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
            rows.append((t, day, None if rnd.random() < 0.05 else rnd.gauss(0, 1)))
    rows.append(("F", dt.date(2023, 1, 1), 1.0))
    rows.append(("G", dt.date(2023, 1, 1), 2.0))
    rows.append(("G", dt.date(2023, 1, 2), 2.0))
    return rows, spark.createDataFrame(rows, "ticker STRING, price_date DATE, return_pct DOUBLE")


@pytest.mark.parametrize("block", [1, 2, 128])
def test_pairwise_correlation_matches_pandas(spark, block):
    rows, df = _returns(spark)
    wide = pd.DataFrame(rows, columns=["t", "d", "r"]).dropna().pivot(index="d", columns="t", values="r")
    got = {(r.ticker_a, r.ticker_b): (r.n_days, r.correlation)
           for r in pairwise_correlation(df, block=block).collect()}
    names = sorted(wide.columns)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) == 0:
                assert (a, b) not in got
                continue
            n, corr = got[(a, b)]
            assert n == len(both)
            if n < 2 or both[a].std() == 0 or both[b].std() == 0:
                assert corr is None
            else:
                assert math.isclose(corr, both[a].corr(both[b]), rel_tol=1e-9, abs_tol=1e-12)


def test_anomaly_scores_match_pandas(spark):
    rnd = random.Random(5)
    rows = []
    for t in ["A", "B"]:
        for i in range(120):
            c = 10 + rnd.random()
            rows.append((dt.date(2023, 1, 1) + dt.timedelta(days=i), t, c, c + rnd.random(), c - rnd.random(),
                         c, c, __import__("decimal").Decimal(rnd.randint(1, 10_000)), None, None, "f"))
    df = spark.createDataFrame(rows, S.struct(S.STAGING_DDL))
    got = {(r.ticker, r.price_date): r for r in anomaly_scores(df, lookback=20, min_history=5).collect()}
    pdf = pd.DataFrame(rows, columns=S.STAGING_COLUMNS).sort_values(["ticker", "price_date"])
    for t, g in pdf.groupby("ticker"):
        feat = pd.DataFrame({
            "log_return": np.log(g.close_price / g.close_price.shift(1)),
            "rel_range": (g.high_price - g.low_price) / g.close_price,
            "log_volume": np.log(g.volume.astype(float))})
        zs = []
        for f in feat:
            prior = feat[f].shift(1).rolling(20, min_periods=1)
            z = (feat[f] - prior.mean()) / prior.std()
            z[prior.count() < 5] = np.nan
            zs.append(z.abs())
        score = pd.concat(zs, axis=1).max(axis=1, skipna=True)
        for day, s in zip(g.price_date, score):
            want = None if np.isnan(s) else s
            have = got[(t, day)].anomaly_score
            assert (have is None) == (want is None)
            if want is not None:
                assert math.isclose(have, want, rel_tol=1e-9)


def test_regimes_assign_each_ticker_to_its_nearest_centre(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(24):
        scale = [0.5, 1.0, 3.0][k % 3]
        for i in range(60):
            rows.append((f"T{k:02d}", dt.date(2023, 1, 1) + dt.timedelta(days=i), rnd.gauss(0.1 * (k % 2), scale)))
    fact = spark.createDataFrame(rows, "ticker STRING, price_date DATE, daily_pct_change DOUBLE")
    labelled, (scaler, model) = cluster_regimes(return_profiles(fact), k=3)
    centres = np.array(model.clusterCenters())
    mean, std = np.array(scaler.mean.toArray()), np.array(scaler.std.toArray())
    out = labelled.collect()
    assert len(out) == 24
    for r in out:
        x = (np.array([r[c] for c in PROFILE]) - mean) / std
        assert int(np.argmin(((centres - x) ** 2).sum(axis=1))) == r.regime


def test_correlation_blocks_are_not_copied_for_each_other_block(spark):
    """Pairs of blocks meet without a shuffle that grows with their number."""
    rows = [(f"T{i:02d}", dt.date(2024, 1, 1 + d), float((i * 7 + d * d * 3) % 11)) for i in range(24) for d in range(9)]
    df = spark.createDataFrame(rows, "ticker STRING, price_date DATE, return_pct DOUBLE")
    found = pairwise_correlation(df, block=4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 24 * 23 // 2 and "explode" not in plan and "Generate" not in plan
