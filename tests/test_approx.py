"""Approximate jobs stay within their stated error bounds on real tables."""

import math

import pytest

from tests.compare import duck_rows
from tests.conftest import data_dir
from tickwright.operators.staging import STAGED_ROWS_SQL
from tickwright.plans import reports
from tickwright.plans.warehouse import WAREHOUSE_CTES


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tickers_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duck_rows(f"WITH s AS ({STAGED_ROWS_SQL}) SELECT price_date, count(DISTINCT ticker) "
                           "FROM s GROUP BY 1", root))
    got = dict(tuple(r) for r in reports.approx_distinct_tickers_daily(spark, root).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] >= 0 and abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_tickers_bounds(spark, scale):
    root = data_dir(scale)
    counts = dict(duck_rows(f"WITH s AS ({STAGED_ROWS_SQL}) SELECT ticker, count(*) FROM s GROUP BY 1", root))
    total = sum(counts.values())
    got = dict(tuple(r) for r in reports.approx_heavy_tickers(spark, root).collect())
    for t, n in counts.items():
        if n >= 0.01 * total:
            assert t in got
    for t, est in got.items():
        assert counts[t] >= 0.009 * total and abs(est - counts[t]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_quantiles_rank_bounds(spark, scale):
    root = data_dir(scale)
    rows = duck_rows(f"""WITH {WAREHOUSE_CTES}
        SELECT c.sector, f.daily_pct_change FROM fact f JOIN dim_company c ON f.ticker = c.ticker
         AND f.price_date >= CAST(c.valid_from AS DATE) AND f.price_date < CAST(c.valid_to AS DATE)
        WHERE f.daily_pct_change IS NOT NULL""", root)
    groups = {}
    for sector, v in rows:
        groups.setdefault(sector, []).append(v)
    got = {r.sector: r for r in reports.approx_return_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for sector, values in groups.items():
        values.sort()
        n = len(values)
        r = got[sector]
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n)
