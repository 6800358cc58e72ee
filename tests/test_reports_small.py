"""Hand-built staged rows with exact expected report rows (values invented
for the tests)."""

import datetime as dt
from decimal import Decimal

from tickwright import schemas as S
from tickwright.operators import profiles


def _staging(spark, rows):
    def f(x):
        return None if x is None else float(x)
    full = [(d, t, f(o), f(h), f(lo), f(c), f(a), Decimal(v) if v is not None else None, x, None, "f")
            for d, t, o, h, lo, c, a, v, x in rows]
    return spark.createDataFrame(full, S.struct(S.STAGING_DDL))


D = dt.date


def test_late_arrivals_and_revisions(spark):
    t = dt.datetime
    rows = [(D(2024, 1, 2), "A", 1.0, 1, 1, 10.0, 1, 1, t(2024, 1, 2, 22)),
            (D(2024, 1, 2), "A", 1.0, 1, 1, 11.0, 1, 1, t(2024, 1, 5, 22)),
            (D(2024, 1, 3), "A", 1.0, 1, 1, 10.0, 1, 1, t(2024, 1, 6, 22)),
            (D(2024, 1, 3), "A", 1.0, 1, 1, 10.0, 1, 1, None)]
    df = _staging(spark, rows)
    late = {(r.ticker, r.price_date): r.delay_days for r in profiles.late_arrivals(df).collect()}
    assert late == {("A", D(2024, 1, 3)): 3}
    audit = {r.price_date: (r.deliveries, r.distinct_closes, r.revised)
             for r in profiles.revision_audit(df).collect()}
    assert audit == {D(2024, 1, 2): (2, 2, True), D(2024, 1, 3): (2, 1, False)}


def test_top_movers_rank_by_absolute_move_then_ticker(spark):
    rows = [(D(2024, 1, 2), t, pct) for t, pct in
            [("A", 1.0), ("B", -3.0), ("C", 3.0), ("D", 0.5), ("E", -2.0), ("F", 2.5), ("G", None)]]
    fact = spark.createDataFrame(rows, "price_date DATE, ticker STRING, daily_pct_change DOUBLE")
    got = [(r.rank, r.ticker) for r in profiles.top_movers(fact, 5).orderBy("rank").collect()]
    assert got == [(1, "B"), (2, "C"), (3, "F"), (4, "E"), (5, "A")]
