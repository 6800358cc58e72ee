import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import STAGING_CASES, d, raw_df
from tickwright.operators import staging
from tickwright.operators.quality import raw_not_null_rows


def _keyed(df):
    return {(r.ticker, r.price_date): r for r in df.collect()}


def test_staging_cases(spark):
    out = _keyed(staging.build_staging(raw_df(spark, STAGING_CASES)))
    assert set(out) == {("AAPL", d(2)), ("AAPL", d(3)), ("BRK-B", d(2)), ("", d(2)), ("XOM", d(2))}
    assert out[("AAPL", d(2))].close_price == 104.0
    assert out[("BRK-B", d(2))].close_price == 302.0
    assert out[("XOM", d(2))].close_price == 51.0
    assert out[("XOM", d(2))].source_extracted_at is None


def test_not_null_checks_find_one_row_each(spark):
    rows = raw_not_null_rows(raw_df(spark, STAGING_CASES)).collect()
    assert sorted(r.column_name for r in rows) == ["close", "date", "ticker"]


def test_distinct_tickers_keeps_blank_ticker(spark):
    got = sorted(r.ticker for r in staging.distinct_tickers(raw_df(spark, STAGING_CASES)).collect())
    assert got == ["", "AAPL", "BRK-B", "XOM"]


@settings(max_examples=8, deadline=None)
@given(st.randoms(use_true_random=False), st.lists(st.integers(0, 11), max_size=6))
def test_dedup_ignores_order_and_repeats(spark, rnd: random.Random, repeats):
    rows = list(STAGING_CASES) + [STAGING_CASES[i] for i in repeats]
    rnd.shuffle(rows)
    want = sorted(map(tuple, staging.build_staging(raw_df(spark, STAGING_CASES)).collect()), key=str)
    got = sorted(map(tuple, staging.build_staging(raw_df(spark, rows)).collect()), key=str)
    assert got == want
